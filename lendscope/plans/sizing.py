"""Size checks to run before broadcasting or collecting data."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col

MAX_BROADCAST_BYTES = 4 * 1024**2
MAX_BROADCAST_ROWS = 200_000
MAX_REPEATED_BROADCAST_BYTES = 128 * 1024
MAX_REFERENCE_ROWS = 10_000
MAX_FILTER_VALUES = 1000


def get_input_sizes(rows: DataFrame) -> list[int]:
    """Return the size in bytes of each source table. Unknown sizes are reported as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    ]


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_small(rows: DataFrame) -> bool:
    """Check whether the DataFrame's source tables are small enough to broadcast."""
    return sum(get_input_sizes(rows)) <= MAX_BROADCAST_BYTES


def is_broadcastable_count(row_count: int) -> bool:
    """Check whether the row count is within the broadcast limit, assuming narrow rows."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the source tables are small; leave larger ones to a shuffle join."""
    return broadcast(rows) if is_small(rows) else rows


def shuffle_unless_tiny(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast, unless the input is tiny.

    Broadcasts go through the driver. Spark's broadcast threshold applies per join, so an iterative
    job would otherwise send its tables to the driver repeatedly.
    """
    return (
        rows
        if sum(get_input_sizes(rows)) <= MAX_REPEATED_BROADCAST_BYTES
        else rows.hint("merge")
    )


def collect_reference_rows(rows: DataFrame, description: str) -> list[Row]:
    """Collect a small reference table for building expressions.

    Raises ``ValueError`` rather than truncating if it exceeds ``MAX_REFERENCE_ROWS``.
    """
    collected = rows.take(MAX_REFERENCE_ROWS + 1)
    if len(collected) > MAX_REFERENCE_ROWS:
        raise ValueError(f"expected at most {MAX_REFERENCE_ROWS} {description}")
    return collected


def prefilter(rows: DataFrame, columns: Sequence[str], wanted: DataFrame) -> DataFrame:
    """Before a join, keep only the rows where any of ``columns`` has a ``wanted`` value.

    A short value list becomes a predicate that is pushed down to the scan, reducing the shuffle.
    With too many values, all rows are returned and the subsequent join does the filtering.
    """
    values = [value for (value,) in wanted.take(MAX_FILTER_VALUES + 1)]
    if len(values) > MAX_FILTER_VALUES:
        return rows
    return rows.where(
        reduce(operator.or_, (col(name).isin(values) for name in columns))
    )
