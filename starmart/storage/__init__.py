"""Storage for intermediate results and published snapshots of Parquet tables."""
