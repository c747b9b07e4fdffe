"""Readers and writers for JSON extracts, CSV, JDBC, Parquet tables and scratch space."""
