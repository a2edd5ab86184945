"""Data sources and sinks: feed extracts, date-partitioned CSV, Parquet tables and a database."""
