"""Reports on revenue, products and customers."""
