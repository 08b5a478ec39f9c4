"""Discover single-column foreign keys (inclusion dependencies) from column values alone.

One inverted index per data type maps each value to the columns that contain it (De Marchi et al.,
2002). Values are then counted by column set, and all pairwise overlaps are derived from those
counts. The values are therefore shuffled only once, regardless of the number of column pairs.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_or,
    call_function,
    col,
    explode,
    getbit,
    lit,
    lower,
    sequence,
    stack,
    when,
)

from lendscope.functions.lists import sorted_set
from lendscope.operators.profiling.columns import column_named
from lendscope.plans.concurrency import map_concurrently
from lendscope.plans.lineage import materialize
from lendscope.sources.literals import create_literal_df

COMPARED_TYPES = ("bigint", "string")
COLUMN_PAIR_KEY = ["table_name", "column_name", "parent_table", "parent_column"]

_COLUMNS_SCHEMA = "child int, table_name string, column_name string, value_count bigint"

# Each value stores every bitmask, so above this limit a sparse set of column ids is smaller.
_MAX_MASKS = 8
_MASK_BITS = 64


def discover_references(
    tables: Mapping[str, DataFrame], min_percent: int = 90
) -> DataFrame:
    """Pair each column with every same-type key containing at least ``min_percent`` of its values.

    A key is a column whose values are unique after removing duplicate rows. Nulls are ignored, and
    a column needs at least two distinct values to be paired. ``value_count`` and ``found_count``
    are exact distinct counts.
    """
    columns, indexes = [], []
    for data_type in COMPARED_TYPES:
        if same_type_columns := [
            (t, c)
            for t in tables
            for c, column_type in tables[t].dtypes
            if column_type == data_type
        ]:
            indexes.append(
                _count_values_by_column_set(
                    tables, same_type_columns, first=len(columns)
                )
            )
            columns += same_type_columns
    if not columns:
        raise ValueError("the tables have no column to compare")
    column_ids = _index_columns(columns)

    column_set_counts = materialize(reduce(DataFrame.union, indexes)).withColumn(
        "child", explode("holders")
    )
    value_counts = dict(
        column_set_counts.groupBy("child").agg(F.sum("count")).collect()
    )

    def find_key_ids(name: str) -> list[int]:
        distinct_counts = {
            column: value_counts.get(n, 0) for column, n in column_ids[name].items()
        }
        return [
            column_ids[name][column]
            for column in _find_unique_columns(tables[name], distinct_counts)
        ]

    spark = column_set_counts.sparkSession
    key_ids = lit(sum(map_concurrently(spark, find_key_ids, column_ids), [])).cast(
        "array<int>"
    )
    column_stats = [
        (n, *column, value_counts.get(n, 0)) for n, column in enumerate(columns)
    ]
    children = create_literal_df(spark, column_stats, _COLUMNS_SCHEMA)
    parents = children.drop("value_count").toDF(
        "parent", "parent_table", "parent_column"
    )
    found_count = col("found_count")
    value_count = col("value_count")
    return (
        column_set_counts.withColumn(
            "parent", explode(array_intersect("holders", key_ids))
        )
        .where(col("child") != col("parent"))
        .groupBy("child", "parent")
        .agg(F.sum("count").alias("found_count"))
        .join(children, "child")
        .join(parents, "parent")
        .where((value_count >= 2) & (100 * found_count >= min_percent * value_count))
        .select(
            *COLUMN_PAIR_KEY,
            value_count,
            found_count,
            (found_count / value_count).alias("share"),
        )
    )


def flag_declared_references(
    references: DataFrame, foreign_keys: DataFrame
) -> DataFrame:
    """Add ``is_declared``: whether the pair is a declared foreign key in any snapshot.

    ``foreign_keys`` is the output of ``get_foreign_key_columns``. Matching is case-insensitive.
    """
    declared_pair = array(
        *map(lower, ("table_name", "column_name", "ref_table", "ref_column"))
    )
    declared = foreign_keys.select(declared_pair.alias("declaration")).distinct()
    return (
        references.join(
            declared, array(*map(lower, COLUMN_PAIR_KEY)) == col("declaration"), "left"
        )
        .withColumn("is_declared", col("declaration").isNotNull())
        .drop("declaration")
    )


def _index_columns(columns: Sequence[tuple[str, str]]) -> dict[str, dict[str, int]]:
    """Map each column to its position in ``columns``, grouped by table."""
    column_ids: dict[str, dict[str, int]] = {}
    for column_id, (table, column) in enumerate(columns):
        column_ids.setdefault(table, {})[column] = column_id
    return column_ids


def _count_values_by_column_set(
    tables: Mapping[str, DataFrame], columns: Sequence[tuple[str, str]], first: int
) -> DataFrame:
    """Count distinct values by the set of columns that contain them (``holders``).

    The columns share one type, and their ids start at ``first``. Collecting a set per value forces
    each task to sort all its input. Bitmasks with one bit per column are merged as rows are read,
    so a task holds only one narrow row per distinct value.
    """
    unpivoted = (
        _unpivot_columns(tables[name], column_ids)
        for name, column_ids in _index_columns(columns).items()
    )
    by_value = reduce(DataFrame.union, unpivoted).groupBy("value")
    column_set = sorted_set(first + col("holder")).alias("holders")
    masks = [f"mask_{n}" for n in range(math.ceil(len(columns) / _MASK_BITS))]
    if len(masks) > _MAX_MASKS:
        return by_value.agg(column_set).groupBy("holders").count()

    mask_index = (col("holder") / _MASK_BITS).cast("int")
    bit_offset = col("holder") % _MASK_BITS
    bit = call_function("shiftleft", lit(1).cast("bigint"), bit_offset)
    mask_aggs = (
        bit_or(when(mask_index == n, bit).otherwise(0)).alias(m)
        for n, m in enumerate(masks)
    )
    return (
        by_value.agg(*mask_aggs)
        .groupBy(masks)
        .count()
        .withColumn("holder", explode(sequence(lit(0), lit(len(columns) - 1))))
        .where(getbit(array(masks)[mask_index], bit_offset) == 1)
        .groupBy(*masks, "count")
        .agg(column_set)
        .select("holders", "count")
    )


def _unpivot_columns(table: DataFrame, numbers: Mapping[str, int]) -> DataFrame:
    """Unpivot same-type columns to rows of column id (``holder``) and non-null ``value``."""
    stack_args = [
        arg for name, n in numbers.items() for arg in (lit(n), column_named(name))
    ]
    return table.select(
        stack(lit(len(numbers)), *stack_args).alias("holder", "value")
    ).dropna()


def _find_unique_columns(
    table: DataFrame, distinct_counts: Mapping[str, int]
) -> list[str]:
    """Return the columns whose non-null values are unique after removing duplicate rows."""

    def check_uniqueness(df: DataFrame) -> tuple[int, list[str]]:
        count_exprs = (F.count(column_named(name)) for name in distinct_counts)
        total, *non_null_counts = df.agg(F.count("*"), *count_exprs).first()
        return total, [
            name
            for name, count in zip(distinct_counts, non_null_counts)
            if count == distinct_counts[name]
        ]

    # A unique column with no nulls rules out duplicate rows, so deduplication can be skipped.
    row_count, unique_columns = check_uniqueness(table)
    if any(distinct_counts[name] == row_count for name in unique_columns):
        return unique_columns
    return check_uniqueness(table.distinct())[1]
