"""Column and DataFrame helpers implemented with built-in Spark functions."""
