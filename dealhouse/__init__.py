"""A CRM data warehouse on PySpark: extract loading, a star schema, history, data quality checks and reports."""

__version__ = "0.1.0"
