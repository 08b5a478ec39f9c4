"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, when, xxhash64

# 2 ** 14 registers give a standard error of 0.8%; small sets are counted almost exactly.
_LOG_REGISTERS = 14


def fingerprint(value: Column) -> Column:
    """Hash any non-null value to a bigint, as sketches accept few types and skip empty strings."""
    return when(value.isNotNull(), xxhash64(value))


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate non-null ids or fingerprints into a HyperLogLog sketch."""
    return hll_sketch_agg(value, _LOG_REGISTERS)
