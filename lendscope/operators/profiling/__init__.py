"""Safe inspection of any table: masking, sampling, column profiling and referential integrity."""
