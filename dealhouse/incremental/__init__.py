"""Incremental tables, updated batch by batch instead of by full refresh."""
