"""First-come, first-served matching within a window of days, without a Cartesian product.

Rows with the same key and day differ only in sort order, so daily counts are enough to determine
which range of the sorted offers is assigned to each day's requests. Requests and offers are then
numbered and equi-joined on their position in that order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    get,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from lendscope.functions.lists import let
from lendscope.functions.nulls import or_zero
from lendscope.plans.lineage import materialize
from lendscope.plans.ordering import SortOrder, number_rows
from lendscope.plans.skew import find_hot_keys, salted_join


def match_greedily(
    requests: DataFrame,
    offers: DataFrame,
    key: Sequence[str],
    request_order: SortOrder,
    max_days: int,
) -> DataFrame:
    """Match each request to the earliest free offer with the same key, 0 to ``max_days`` later.

    Both inputs have an integer ``day``. Requests have a ``request_id`` and are processed by day,
    then ``request_order``. Offers have an ``offer_id``, which breaks ties, and an ``is_free`` flag.
    Returns each ``request_id``, its number of ``candidates`` (free or not), and the ``offer_id``
    and ``days_later`` of its match, or nulls if unmatched. Rows with a null key or day are dropped.
    """
    day_key = [*key, "day"]
    requests = requests.dropna(subset=day_key)
    offers = offers.dropna(subset=day_key)
    daily_offsets = materialize(_compute_daily_offsets(requests, offers, key, max_days))

    def assign_positions(
        df: DataFrame, order: SortOrder, id_col: str, offset_col: str
    ) -> DataFrame:
        hot_keys = find_hot_keys(df, day_key)
        numbered = number_rows(df, day_key, [*order, id_col], "number", hot=hot_keys)
        joined = salted_join(
            numbered, daily_offsets, day_key, spread_by=id_col, hot=hot_keys
        )
        return joined.withColumn("place", col(offset_col) + col("number"))

    free_offers = assign_positions(offers.where("is_free"), [], "offer_id", "earlier")
    free_offers = free_offers.select(
        *key, "place", "offer_id", col("day").alias("offer_day")
    )
    days_later = col("offer_day") - col("day")
    return (
        assign_positions(requests, request_order, "request_id", "gone")
        .join(free_offers, [*key, "place"], "left")
        .select(
            "request_id",
            "candidates",
            when(days_later <= max_days, col("offer_id")).alias("offer_id"),
            when(days_later <= max_days, days_later).alias("days_later"),
        )
    )


def _compute_daily_offsets(
    requests: DataFrame, offers: DataFrame, key: Sequence[str], max_days: int
) -> DataFrame:
    """Compute offsets into the sorted free offers for each key and day.

    ``earlier`` counts the free offers from previous days, and ``gone`` counts those matched or
    expired by the start of the day. The result has at most one row per key and calendar day,
    regardless of the number of requests and offers.
    """
    count_cols = ("asked", "offered", "free")
    request_counts = requests.select(*key, "day", lit(1), lit(0), lit(0))
    offer_counts = offers.select(
        *key, "day", lit(0), lit(1), col("is_free").cast("int")
    )
    day_window = Window.partitionBy(*key).orderBy("day")
    daily_stats = struct(
        "day",
        "asked",
        (F.sum("free").over(day_window) - col("free")).alias("earlier"),
        F.sum("free").over(day_window.rangeBetween(0, max_days)).alias("in_reach"),
        F.sum("offered").over(day_window.rangeBetween(0, max_days)).alias("candidates"),
    )

    def append_end_offset(acc: Column, day: Column) -> Column:
        uncapped_end = greatest(try_element_at(acc, lit(-1)), day.earlier) + day.asked
        return array_append(acc, least(uncapped_end, day.earlier + day.in_reach))

    def compute_start_offsets(end_offsets: Column) -> Column:
        def add_start_offset(day: Column, index: Column) -> Column:
            return day.withField(
                "gone", greatest(or_zero(get(end_offsets, index - 1)), day.earlier)
            )

        return transform("days", add_start_offset)

    return (
        request_counts.union(offer_counts)
        .toDF(*key, "day", *count_cols)
        .groupBy(*key, "day")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .select(*key, daily_stats.alias("figures"))
        .groupBy(*key)
        .agg(sort_array(collect_list("figures")).alias("days"))
        .withColumn(
            "gone", aggregate("days", array().cast("array<bigint>"), append_end_offset)
        )
        .select(*key, inline(let(col("gone"), compute_start_offsets)))
    )
