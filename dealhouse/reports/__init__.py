"""Sales and marketing reports built on the models."""
