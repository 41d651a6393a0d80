"""Full loads, validation, queries and exports for the persisted warehouse."""
