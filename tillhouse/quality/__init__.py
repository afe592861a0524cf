"""Data quality checks for ingested data and downstream tables."""
