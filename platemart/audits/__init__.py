"""Data quality checks for the listings and the star schema, and reconciliation between them."""
