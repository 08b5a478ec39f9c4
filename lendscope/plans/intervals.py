"""Join and overlay date intervals without exploding them into one row per day.

A period runs from ``first_day`` to ``last_day``, both inclusive day numbers. A timeline is a key's
array of non-overlapping ``periods``, each with a ``value``. Its length is bounded by the number of
calendar days, regardless of the input row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    collect_list,
    explode_outer,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    length,
    lit,
    sort_array,
    struct,
    zip_with,
)

from lendscope.functions.lists import let
from lendscope.functions.nulls import holds
from lendscope.plans.skew import HotKeys, find_hot_keys, salted_join

PERIOD_COLUMNS = ["first_day", "last_day"]

# Sentinel day numbers that sort before and after every date.
_EVER, _FOREVER = -(2**30), 2**30


def merge_periods(periods: Column) -> Column:
    """Merge overlapping or adjacent periods into a sorted array. Each period must be non-empty."""

    def merge_bounds(bounds: Column) -> Column:
        # With sorted bounds, a gap occurs where a start is more than a day after the previous end.
        starts, ends = bounds.firsts, bounds.lasts
        merged_starts = F.filter(
            starts, lambda day, i: ~holds(day <= get(ends, i - 1) + 1)
        )
        merged_ends = F.filter(
            ends, lambda day, i: ~holds(get(starts, i + 1) <= day + 1)
        )
        return zip_with(merged_starts, merged_ends, period)

    starts, ends = (sort_array(periods[bound]) for bound in PERIOD_COLUMNS)
    return let(struct(starts.alias("firsts"), ends.alias("lasts")), merge_bounds)


def period(first_day: Column, last_day: Column) -> Column:
    return struct(first_day.alias("first_day"), last_day.alias("last_day"))


def overlap_join(
    facts: DataFrame,
    timelines: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Split each fact's period into its overlaps with its key's timeline, adding each ``value``.

    In a left join, a fact with no overlap keeps its original period and gets a null value.
    """
    start, end = map(col, PERIOD_COLUMNS)
    overlapping = F.filter(
        "periods", lambda p: (p.first_day <= end) & (p.last_day >= start)
    )
    explode = explode_outer if how == "left" else F.explode
    clipped = {
        "first_day": greatest(start, "overlap.first_day"),
        "last_day": least(end, "overlap.last_day"),
        "value": col("overlap.value"),
    }
    return (
        salted_join(facts, timelines, key, how, spread_by=spread_by, hot=hot)
        .withColumn("overlap", explode(overlapping))
        .withColumns(clipped)
        .drop("periods", "overlap")
    )


def build_priority_timeline(intervals: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build a timeline per key from the ``value`` with the highest ``priority`` on each day.

    The timeline spans all time, with null values in the gaps, and adjacent periods never have
    equal values. ``intervals`` is read several times.
    """
    day_window = Window.partitionBy(*key).orderBy("first_day")

    def build_timelines(changes: DataFrame) -> DataFrame:
        last_day = lead("first_day", 1, _FOREVER).over(day_window) - 1
        periods = collect_list(struct(*PERIOD_COLUMNS, "value")).alias("periods")
        return changes.withColumn("last_day", last_day).groupBy(*key).agg(periods)

    bounds = array(lit(_EVER), "first_day", col("last_day") + 1)
    split_points = intervals.select(
        *key, F.explode(bounds).alias("first_day")
    ).distinct()
    top_priority = F.max(struct("priority", "value")).alias("claim")
    candidates = (
        _split_into_power_of_two_periods(intervals)
        .groupBy(*key, *PERIOD_COLUMNS)
        .agg(top_priority)
    )
    segments = build_timelines(split_points.withColumn("value", col("first_day")))
    overlaps = overlap_join(
        candidates, segments, key, spread_by="claim", hot=find_hot_keys(intervals, key)
    )
    is_change = ~col("value").eqNullSafe(lag("value").over(day_window))
    return build_timelines(
        overlaps.withColumn("first_day", col("value"))
        .unionByName(split_points, allowMissingColumns=True)
        .groupBy(*key, "first_day")
        .agg(F.max("claim")["value"].alias("value"))
        .withColumn("is_change", is_change | (col("first_day") == _EVER))
        .where("is_change")
    )


def _split_into_power_of_two_periods(intervals: DataFrame) -> DataFrame:
    """Cover each period with up to two possibly overlapping periods of power-of-two length.

    This bounds the distinct periods that start or end on any day, however many rows a key has.
    """
    start, end = map(col, PERIOD_COLUMNS)
    span = call_function("shiftleft", lit(1), length(F.bin(end - start + 1)) - 1) - 1
    subperiods = array_distinct(
        array(period(start, start + span), period(end - span, end))
    )
    return intervals.select(
        *intervals.drop(*PERIOD_COLUMNS).columns, inline(subperiods)
    )
