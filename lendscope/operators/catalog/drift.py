"""Drift detection between two snapshots of the same database."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    lit,
    sha2,
    size,
    split,
    stack,
    struct,
    transform,
    unhex,
    when,
)

from lendscope.functions.alignment import unmatched_positions
from lendscope.functions.lists import let
from lendscope.functions.text import collapse_white_space
from lendscope.operators.catalog.model import Catalog
from lendscope.plans.lineage import materialize
from lendscope.plans.sizing import broadcast_if_small
from lendscope.plans.skew import salted_join

_SNAPSHOT_PAIR_KEY = ("db_id", "previous_db_id")


def detect_column_drift(catalog: Catalog) -> DataFrame:
    """Return columns that were added, dropped, or changed in type or nullability."""
    object_key = ["table_name", "field_name"]
    state = struct("field_source", "not_null")
    return _differences(catalog, catalog.columns, object_key, state).select(
        *_SNAPSHOT_PAIR_KEY,
        *object_key,
        _added_or_dropped().otherwise("changed").alias("change_kind"),
        col("old.field_source").alias("old_source"),
        col("new.field_source").alias("new_source"),
    )


def routine_drift(catalog: Catalog) -> DataFrame:
    """Return procedures and triggers that were added, dropped, reformatted or changed.

    Sources are compared by the SHA-256 digest of their full text to avoid shuffling the text.
    """
    object_key = ["kind", "object_name"]
    source = coalesce("source_text", lit(""))
    state = struct(
        unhex(sha2(source, 256)).alias("exact"),
        unhex(sha2(collapse_white_space(source), 256)).alias("loose"),
    )
    change_kind = _added_or_dropped().when(
        col("old.loose") == col("new.loose"), "reformatted"
    )
    return _differences(catalog, catalog.routines, object_key, state).select(
        *_SNAPSHOT_PAIR_KEY,
        *object_key,
        change_kind.otherwise("changed").alias("change_kind"),
    )


def diff_routine_sources(catalog: Catalog) -> DataFrame:
    """Compute a minimal line diff for each changed or reformatted procedure and trigger.

    Sources are split on line feeds and lines are compared exactly; a null or empty source has no
    lines. ``removed_at`` and ``added_at`` are 1-based line numbers in the old and new source
    respectively. Dropping those lines from each source leaves the two identical.
    """
    object_key = ["kind", "object_name"]
    modified = routine_drift(catalog).where(
        col("change_kind").isin("changed", "reformatted")
    )
    sides = stack(lit(2), "db_id", lit(True), "previous_db_id", lit(False))
    modified_keys = materialize(
        modified.select(
            *_SNAPSHOT_PAIR_KEY, *object_key, sides.alias("snapshot", "is_new")
        )
    )
    sources = catalog.routines.withColumnRenamed("db_id", "snapshot")

    def aggregate_lines(condition: Column) -> Column:
        source = F.max(when(condition, col("source_text")))
        return when(source != "", split(source, "\n")).otherwise(array())

    def get_lines_at(side: str, positions: Column) -> Column:
        return let(
            col(side),
            lambda lines: transform(positions, lambda pos: element_at(lines, pos)),
        )

    removed = col("unmatched")[0]
    added = col("unmatched")[1]
    return (
        sources.join(broadcast_if_small(modified_keys), ["snapshot", *object_key])
        .groupBy(*_SNAPSHOT_PAIR_KEY, *object_key)
        .agg(
            aggregate_lines(~col("is_new")).alias("old"),
            aggregate_lines(col("is_new")).alias("new"),
        )
        .withColumn("unmatched", unmatched_positions(col("old"), col("new")))
        .select(
            *_SNAPSHOT_PAIR_KEY,
            *object_key,
            (size("old") - size(removed)).alias("kept_count"),
            size(removed).alias("removed_count"),
            size(added).alias("added_count"),
            removed.alias("removed_at"),
            get_lines_at("old", removed).alias("removed_lines"),
            added.alias("added_at"),
            get_lines_at("new", added).alias("added_lines"),
        )
    )


def _differences(
    catalog: Catalog, objects: DataFrame, object_key: Sequence[str], state: Column
) -> DataFrame:
    """Return ``old`` and ``new`` state (null if absent) for objects that differ in a snapshot pair."""
    sides = stack(lit(2), "db_id", lit(True), "previous_db_id", lit(False))
    pair_sides = catalog.snapshot_pairs.select(
        *_SNAPSHOT_PAIR_KEY, sides.alias("snapshot", "is_new")
    )
    states = objects.select(
        col("db_id").alias("snapshot"), *object_key, state.alias("state")
    )
    return (
        salted_join(states, pair_sides, ["snapshot"], spread_by=object_key[-1])
        .groupBy(*_SNAPSHOT_PAIR_KEY, *object_key)
        .agg(
            F.max(when(~col("is_new"), col("state"))).alias("old"),
            F.max(when(col("is_new"), col("state"))).alias("new"),
        )
        .where(~col("old").eqNullSafe(col("new")))
    )


def _added_or_dropped() -> Column:
    return when(col("old").isNull(), "added").when(col("new").isNull(), "dropped")
