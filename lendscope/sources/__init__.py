"""Data sources: Parquet folders, JDBC databases and their system tables."""
