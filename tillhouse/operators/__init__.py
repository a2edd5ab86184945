"""DataFrame operators that Spark doesn't provide, composed from its built-in operations.

Each is designed for skewed data, where a single hot key accounts for a large share of the rows.
"""
