"""The staging, intermediate and mart layers of the warehouse."""
