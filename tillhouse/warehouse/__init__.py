"""The star schema: Silver transforms, two dimensions with staging tables, two facts and the mart."""
