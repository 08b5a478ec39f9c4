"""Discover composite foreign keys from column values.

A row references a key if any candidate column is non-null, and matches if all of them equal one
parent row. Adding a column can therefore only lower the match rate, so a level-wise search
(De Marchi et al., 2002) misses nothing: a column list is extended only if it meets the threshold
against the key prefix, and only by a column that meets it against the next key column.

Each level evaluates all its candidates in one join of their distinct values with those of the keys.
"""

import operator
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when
from pyspark.sql.types import IntegralType

from lendscope.operators.profiling.columns import column_named
from lendscope.plans.sizing import shuffle_unless_tiny
from lendscope.sources.literals import create_literal_df

REFERENCES_SCHEMA = """
    table_name string, column_names string, parent_table string, parent_columns string,
    row_count bigint, found_count bigint, share double, coverage double
"""


class _ColumnList(NamedTuple):
    table: str
    names: tuple[str, ...]


class _OverlapStats(NamedTuple):
    """Referencing row count, matched row count and the fraction of parent keys referenced."""

    rows: int
    found: int
    coverage: float


_CandidatePair = tuple[_ColumnList, _ColumnList]


def discover_composite_references(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    keys: Mapping[str, Sequence[str]],
    min_percent: int = 90,
) -> DataFrame:
    """Find column lists where at least ``min_percent`` of referencing rows match one of ``keys``.

    A list consists of distinct columns with the key's types, in key order, and may belong to the
    key's own table. Single-column keys are ignored. Counts are exact and include duplicate rows.
    Small numbers often match a key by chance; such false positives tend to have low ``coverage``,
    the fraction of the parent's fully non-null keys that are referenced.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    column_types = {name: dict(table.dtypes) for name, table in tables.items()}
    composite_keys = {
        _ColumnList(name, tuple(key)) for name, key in keys.items() if len(key) > 1
    }
    unary_candidates = {
        (_ColumnList(table, (column,)), _ColumnList(parent.table, (key_column,)))
        for parent in composite_keys
        for key_column in parent.names
        for table in tables
        for column, data_type in column_types[table].items()
        if data_type == column_types[parent.table][key_column]
    }
    matches = unary_matches = _filter_pairs_by_overlap(
        tables, unary_candidates, min_percent
    )

    def extend_candidate(
        child: _ColumnList, parent: _ColumnList
    ) -> list[_CandidatePair]:
        next_prefix = tuple(keys[parent.table][: len(parent.names) + 1])
        if next_prefix[:-1] != parent.names:
            return []
        return [
            (
                child._replace(names=child.names + column.names),
                parent._replace(names=next_prefix),
            )
            for column, key_column in unary_matches
            if key_column == (parent.table, next_prefix[-1:])
            if column.table == child.table and column.names[0] not in child.names
        ]

    references = []
    while candidates := {
        extended for pair in matches for extended in extend_candidate(*pair)
    }:
        matches = _filter_pairs_by_overlap(tables, candidates, min_percent)
        references += [
            (child.table, ",".join(child.names), parent.table, ",".join(parent.names))
            + (stats.rows, stats.found, stats.found / stats.rows, stats.coverage)
            for (child, parent), stats in matches.items()
            if parent in composite_keys and child != parent
        ]
    return create_literal_df(spark, sorted(references), REFERENCES_SCHEMA)


def _filter_pairs_by_overlap(
    tables: Mapping[str, DataFrame], pairs: Collection[_CandidatePair], min_percent: int
) -> dict[_CandidatePair, _OverlapStats]:
    """Return overlap stats for the child-parent pairs whose match rate reaches ``min_percent``.

    Only aggregated counts are collected to the driver.
    """
    if not pairs:
        return {}
    list_ids = {
        columns: n
        for n, columns in enumerate(
            sorted({columns for pair in pairs for columns in pair})
        )
    }
    values = _unpivot_column_lists(tables, list_ids)
    keys = _unpivot_column_lists(
        tables, {parent: list_ids[parent] for _, parent in pairs}
    )
    join_keys = values.drop("list").columns

    # Parent keys also appear on the child side, so a key's self-match gives its distinct count.
    value_counts = values.groupBy(*join_keys, col("list").alias("child")).count()
    distinct_keys = keys.select(*join_keys, col("list").alias("parent")).distinct()
    overlaps = (
        value_counts.join(shuffle_unless_tiny(distinct_keys), join_keys)
        .groupBy("child", "parent")
        .agg(F.sum("count").alias("found"), count("*").alias("whole_keys"))
    )
    overlap_counts = {(row.child, row.parent): row for row in overlaps.collect()}
    row_counts = _count_referencing_rows(tables, list_ids)

    matches = {}
    for pair in pairs:
        child_id, parent_id = map(list_ids.get, pair)
        overlap = overlap_counts.get((child_id, parent_id))
        if overlap and 100 * overlap.found >= min_percent * row_counts[child_id]:
            coverage = (
                overlap.whole_keys / overlap_counts[parent_id, parent_id].whole_keys
            )
            matches[pair] = _OverlapStats(row_counts[child_id], overlap.found, coverage)
    return matches


def _count_referencing_rows(
    tables: Mapping[str, DataFrame], list_ids: Mapping[_ColumnList, int]
) -> dict[int, int]:
    """Count the rows with at least one non-null value in each column list, keyed by list id."""

    def build_count_struct(columns: _ColumnList) -> Column:
        any_non_null = reduce(
            operator.or_, (column_named(name).isNotNull() for name in columns.names)
        )
        return struct(
            lit(list_ids[columns]).alias("list"), count_if(any_non_null).alias("rows")
        )

    def aggregate_table(name: str) -> DataFrame:
        struct_array = array(
            *(
                build_count_struct(columns)
                for columns in list_ids
                if columns.table == name
            )
        )
        return tables[name].agg(struct_array.alias("counts")).select(inline("counts"))

    table_names = sorted({columns.table for columns in list_ids})
    return dict(reduce(DataFrame.union, map(aggregate_table, table_names)).collect())


def _unpivot_column_lists(
    tables: Mapping[str, DataFrame], list_ids: Mapping[_ColumnList, int]
) -> DataFrame:
    """Unpivot each column list to its ``list`` id and values, skipping rows where any is null.

    Each list position gets a bigint column for integers and a string column for other types, as
    needed. Spark groups such primitive columns in generated code, and integers stay compact.
    """
    defaults = {"bigint": 0, "string": ""}

    def assign_slots(columns: _ColumnList) -> dict[tuple[int, str], Column]:
        data_types = (
            tables[columns.table].schema[name].dataType for name in columns.names
        )
        list_slots = enumerate(
            "bigint" if isinstance(data_type, IntegralType) else "string"
            for data_type in data_types
        )
        return dict(zip(list_slots, map(column_named, columns.names), strict=True))

    values = {columns: assign_slots(columns) for columns in list_ids}
    slots = sorted(
        {slot for values_by_slot in values.values() for slot in values_by_slot}
    )

    def build_value_struct(columns: _ColumnList) -> Column:
        all_non_null = reduce(
            operator.and_, (value.isNotNull() for value in values[columns].values())
        )
        return struct(
            when(all_non_null, list_ids[columns]).alias("list"),
            *(
                values[columns]
                .get((position, data_type), lit(defaults[data_type]))
                .cast(data_type)
                .alias(f"{data_type}_{position}")
                for position, data_type in slots
            ),
        )

    def unpivot_table(name: str) -> DataFrame:
        struct_array = array(
            *(
                build_value_struct(columns)
                for columns in list_ids
                if columns.table == name
            )
        )
        return tables[name].select(inline(struct_array)).where(col("list").isNotNull())

    return reduce(
        DataFrame.union,
        map(unpivot_table, sorted({columns.table for columns in list_ids})),
    )
