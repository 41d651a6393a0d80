"""The retail data model: stage and enrich raw invoice lines, then build the star schema."""
