"""Jobs that ingest delivered extracts into the raw layer and export tables."""
