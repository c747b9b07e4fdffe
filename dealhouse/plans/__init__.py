"""End-to-end pipelines that combine ingestion, model builds and data quality checks."""
