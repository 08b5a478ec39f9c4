"""Exact Jaccard set similarity join using prefix filtering.

When all sets use one global element order, rarest first, two similar sets must share an element in
their prefixes (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
Only the prefixes are joined, which avoids generating candidate pairs from frequent elements.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    call_function,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from lendscope.plans.lineage import materialize
from lendscope.plans.skew import lookup_join, salted_join


def find_similar_sets(
    sets: DataFrame,
    left: DataFrame,
    right: DataFrame,
    scope: Sequence[str],
    min_percent: int,
) -> DataFrame:
    """Find ``(left_id, right_id)`` pairs per scope with ``similarity`` of at least ``min_percent``.

    ``sets`` is a materialized table of ``set_id`` and distinct ``elements``. ``left`` and ``right``
    hold distinct rows of the ``scope`` columns and a ``set_id``. Empty sets never match. Hashes
    only generate candidate pairs, which are verified against the actual elements, so there are no
    false positives or false negatives.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be above 0 and at most 100")
    prefixes = materialize(_extract_prefix_tokens(sets, min_percent))

    def join_prefixes(set_ids: DataFrame, side: str) -> DataFrame:
        joined = lookup_join(set_ids, prefixes, ["set_id"], spread_by=scope[0])
        renames = {
            "set_id": f"{side}_id",
            "size": f"{side}_size",
            "rest": f"{side}_rest",
        }
        return joined.select(*scope, "token", *renames).withColumnsRenamed(renames)

    # Positional filter: the shorter suffix from the first shared element bounds the overlap.
    max_overlap = least("left_rest", "right_rest")
    total_size = col("left_size") + col("right_size")
    join_key = [*scope, "token"]
    candidates = materialize(
        salted_join(
            join_prefixes(left, "left"),
            join_prefixes(right, "right"),
            join_key,
            spread_by="left_id",
        )
        .where(100 * max_overlap >= min_percent * (total_size - max_overlap))
        .select(*scope, "left_id", "right_id")
        .distinct()
    )
    for side, other_side in (("left", "right"), ("right", "left")):
        elements = sets.select("set_id", "elements").toDF(f"{side}_id", side)
        candidates = lookup_join(
            candidates, elements, [f"{side}_id"], spread_by=f"{other_side}_id"
        )
    overlap = col("shared")
    union_size = F.size("left") - overlap + F.size("right")
    return (
        candidates.withColumn(
            "shared", F.size(array_intersect("left", "right")).cast("bigint")
        )
        .where(100 * overlap >= min_percent * union_size)
        .select(
            *scope, "left_id", "right_id", (overlap / union_size).alias("similarity")
        )
    )


def _extract_prefix_tokens(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return each set's rarest elements as ``token`` hashes, with the suffix length in ``rest``."""
    tokens = materialize(
        sets.select("set_id", explode("elements").alias("element")).select(
            "set_id", xxhash64("element").alias("token")
        )
    )
    sorted_tokens = sort_array(collect_list(struct("count", "token")))["token"]
    size = col("size")
    prefix_length = size - call_function("div", min_percent * size + 99, lit(100)) + 1
    prefix = F.slice("tokens", 1, prefix_length.cast("int"))
    return (
        salted_join(
            tokens, tokens.groupBy("token").count(), ["token"], spread_by="set_id"
        )
        .groupBy("set_id")
        .agg(sorted_tokens.alias("tokens"), count("*").alias("size"))
        .select("set_id", size, posexplode(prefix).alias("index", "token"))
        .select("set_id", size, "token", (size - col("index")).alias("rest"))
    )
