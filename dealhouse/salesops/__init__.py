"""Sales operations: owner assignment, amount allocation, audience sampling, and contact and lead deduplication."""
