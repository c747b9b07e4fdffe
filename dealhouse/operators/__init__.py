"""Generic DataFrame operators that are independent of the CRM schema and robust to data skew."""
