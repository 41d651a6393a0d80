"""Product relationship mining: market basket analysis and entity resolution for product codes."""
