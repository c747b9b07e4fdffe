"""SCD Type 2 history tables and point-in-time reports."""
