"""Data quality checks, model contracts and load monitoring."""
