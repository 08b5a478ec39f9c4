"""Data sinks: published runs, incrementally updated tables and CSV files."""
