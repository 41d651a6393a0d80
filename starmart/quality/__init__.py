"""Data quality checks for delivered files, raw and enriched lines, and the star schema."""
