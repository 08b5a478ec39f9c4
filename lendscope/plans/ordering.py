"""Ranking and running totals within groups that may be too large for one task.

Only large groups are written to the shared scratch folder, but the folder is required at any input
size, so a missing configuration fails early rather than after the data has grown.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
    when,
)

from lendscope.plans.lineage import materialize
from lendscope.plans.skew import HotKeys, can_be_skewed, find_hot_keys
from lendscope.sources.scratch import get_scratch_root

_RANGE_COLUMN = "_range"
_OFFSET_COLUMN = "_carried"

SortOrder = Sequence[Column | str]


def top_n_per_group(
    rows: DataFrame, group: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies the limit in each map task, so large groups are not shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("place", row_number).where(col("place") <= n)


def first_per_group(
    rows: DataFrame, group: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(rows, group, order, 1).drop("place")


def running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    values: Mapping[str, Column],
    *,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a running total per group for each of the non-null ``values``.

    Regular groups use a plain window, while hot keys are range-partitioned. Pass ``hot``, computed
    from a base table, when detecting hot keys on ``rows`` is too expensive.
    """
    get_scratch_root(rows.sparkSession)
    if hot is None:
        hot = find_hot_keys(rows, group)
    if not hot:
        return _totals_by_window(rows, group, order, values)
    hot_rows, regular_rows = hot.divide(rows, group)
    regular_totals = _totals_by_window(regular_rows, group, order, values)
    return regular_totals.unionByName(_totals_by_ranges(hot_rows, group, order, values))


def running_total(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    value: Column,
    output_col: str,
    *,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a running total for a single value. See ``running_totals``."""
    return running_totals(rows, group, order, {output_col: value}, hot=hot)


def running_total_by_ranges(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Like ``running_total``, for groups such as regions that all grow with the data."""
    return _totals_by_ranges(rows, group, order, {output_col: value})


def number_rows(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    output_col: str,
    *,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a 1-based bigint row number within each group."""
    return running_total(rows, group, order, lit(1), output_col, hot=hot)


def number_rows_in_large_groups(
    rows: DataFrame, group: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Like ``number_rows``, for groups that all grow with the data."""
    get_scratch_root(rows.sparkSession)
    add_totals = _totals_by_ranges if can_be_skewed(rows) else _totals_by_window
    return add_totals(rows, group, order, {output_col: lit(1)})


def _totals_by_window(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    values: Mapping[str, Column],
) -> DataFrame:
    window = (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumns(
        {name: F.sum(value).over(window) for name, value in values.items()}
    )


def _totals_by_ranges(
    rows: DataFrame,
    group: Sequence[str],
    order: SortOrder,
    values: Mapping[str, Column],
) -> DataFrame:
    """Compute running totals per range partition, then add offsets from preceding partitions."""
    # Range boundaries are nondeterministic, so both passes read the same materialized copy.
    partitioned = materialize(
        rows.repartitionByRange(*group, *order).withColumn(
            _RANGE_COLUMN, spark_partition_id()
        )
    )
    range_key = [*group, _RANGE_COLUMN]
    preceding = (
        Window.partitionBy(*group)
        .orderBy(_RANGE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = struct(*(F.sum(name).over(preceding).alias(name) for name in values))
    offsets = (
        partitioned.groupBy(*range_key)
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(struct(*range_key), when(count("*").over(preceding) > 0, prefix_sums))
        .toDF("_piece", _OFFSET_COLUMN)
        .where(col(_OFFSET_COLUMN).isNotNull())
    )
    local_totals = _totals_by_window(partitioned, range_key, order, values)

    def add_offset(name: str) -> Column:
        total = col(name) + coalesce(col(_OFFSET_COLUMN)[name], lit(0))
        return total.cast(local_totals.schema[name].dataType)

    # Only the first group in a range can start in an earlier range, so the broadcast has at most
    # one row per shuffle partition.
    return (
        local_totals.join(
            broadcast(offsets), struct(*range_key) == col("_piece"), "left"
        )
        .withColumns({name: add_offset(name) for name in values})
        .drop("_piece", _RANGE_COLUMN, _OFFSET_COLUMN)
    )
