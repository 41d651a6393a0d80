"""Input sources: Parquet source tables and landing folders of workbooks and CSV files."""
