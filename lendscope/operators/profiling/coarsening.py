"""Generalize quasi-identifier columns so that they no longer identify individuals.

A masked copy still contains dates of birth, which combined with citizenship often identify a single
client. Each row keeps the most specific values it shares with enough other rows (k-anonymity by
local recoding). Rows in undersized groups are generalized one step at a time, always in the column
with the most remaining distinct values (Sweeney, "Datafly", 1998).

All steps run on counts of distinct value combinations, which are joined back to the table once at
the end.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, floor, lit, posexplode, struct
from pyspark.sql.types import DataType, NumericType

from lendscope.operators.profiling.columns import column_named
from lendscope.operators.profiling.masking import DATE_TYPES
from lendscope.plans.lineage import materialize, materialize_counting
from lendscope.plans.skew import lookup_join, salted_join

SUPPRESSED_VALUE = "*"

_MAX_RANGE_DIGITS = 9


def k_anonymize(
    table: DataFrame, columns: Sequence[str], min_rows: int = 5
) -> DataFrame:
    """Generalize ``columns`` to strings so that at least ``min_rows`` rows share each combination.

    Dates generalize to month, year and decade, and numbers to ranges of 10, 100 and so on. As a
    last resort, any value is suppressed as ``*``. Null is treated as a regular value. No rows are
    dropped, so the fully suppressed group may be smaller than ``min_rows``. Duplicate rows count
    toward group size, so the table should have one row per person. Other columns are unchanged and
    may still identify someone.
    """
    if not columns or min_rows < 1:
        raise ValueError("at least one column and one row are needed")
    aliases = {name: f"c{position}" for position, name in enumerate(columns)}
    original = struct(*(column_named(name).alias(aliases[name]) for name in aliases))
    rows = table.select(original.alias("original"), struct("*").alias("row"))
    pending = materialize(rows.groupBy("original").count())
    hierarchies = [
        _build_generalization_levels(
            col("original")[aliases[name]], table.schema[name].dataType
        )
        for name in aliases
    ]

    resolved = []
    is_undersized = col("crowd").isNull()
    for generalized_values in _iter_generalization_steps(pending, hierarchies):
        generalized = pending.select(
            "original", "count", generalized_values.alias("shown")
        )
        group_sizes = generalized.groupBy("shown").agg(F.sum("count").alias("crowd"))
        valid_groups = group_sizes.where(col("crowd") >= min_rows)
        with_group_sizes, (pending_count,) = materialize_counting(
            salted_join(
                generalized, valid_groups, ["shown"], "left", spread_by="original"
            ),
            is_undersized,
        )
        resolved.append(with_group_sizes.where(~is_undersized))
        pending = with_group_sizes.where(is_undersized)
        if not pending_count:
            break

    value_mapping = materialize(
        reduce(DataFrame.union, resolved, pending).select("original", "shown")
    )
    output_columns = {name: col("row")[name] for name in table.columns}
    output_columns |= {
        name: col("shown")[position] for position, name in enumerate(aliases)
    }
    joined = lookup_join(rows, value_mapping, ["original"], spread_by="row")
    return joined.select(*output_columns.values()).toDF(*output_columns)


def _build_generalization_levels(value: Column, data_type: DataType) -> list[Column]:
    """Return increasingly general string forms of a value, each derivable from the previous one."""
    levels = []
    if isinstance(data_type, DATE_TYPES):
        day = value.cast("date").cast("string")
        levels = [
            day,
            day.substr(1, 7),
            day.substr(1, 4),
            concat(day.substr(1, 3), lit("0s")),
        ]
    elif isinstance(data_type, NumericType):
        for digits in range(1, _MAX_RANGE_DIGITS + 1):
            low = floor(value.try_cast("decimal(36,6)"), lit(-digits))
            bounds = concat(
                low.cast("string"), lit(", "), (low + 10**digits).cast("string")
            )
            levels.append(concat(lit("["), bounds, lit(")")))
    return [value.cast("string"), *levels]


def _iter_generalization_steps(
    combinations: DataFrame, hierarchies: Sequence[Sequence[Column]]
) -> Iterator[Column]:
    """Yield a row's generalized values at each step, from original to fully suppressed.

    Levels that do not reduce a column's distinct count are skipped.
    """
    all_levels = array(*(array(*levels) for levels in hierarchies))
    cardinalities = (
        combinations.select(posexplode(all_levels).alias("position", "texts"))
        .select("position", posexplode("texts").alias("level", "text"))
        .distinct()
        .groupBy("position", "level")
        .count()
        .groupBy("position", "count")
        .agg(F.min("level").alias("level"))
    )
    ranked_levels = sorted(
        cardinalities.collect(), key=lambda row: (-row["count"], row.position)
    )
    remaining_levels = [
        [
            *(levels[row.level] for row in ranked_levels if row.position == position),
            lit(SUPPRESSED_VALUE),
        ]
        for position, levels in enumerate(hierarchies)
    ]
    yield array(*(levels[0] for levels in remaining_levels))
    for row in ranked_levels:
        del remaining_levels[row.position][0]
        yield array(*(levels[0] for levels in remaining_levels))
