"""Data quality checks for input rows that the report would drop, double-count or fail to join."""
