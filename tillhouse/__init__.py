"""A Spark retail warehouse that builds history tables, facts, a sales mart and reports from raw feeds."""

__version__ = "0.1.0"
