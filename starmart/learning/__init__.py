"""Models trained on sales and catalog data. Predictive models are evaluated on held-out data."""
