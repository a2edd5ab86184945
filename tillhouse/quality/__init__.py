"""Data quality checks for the source feeds and their impact on the warehouse."""
