"""Incremental table updates from new batches and master data, without a full rebuild."""
