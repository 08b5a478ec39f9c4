"""Weighted source mixing by systematic sampling (Madow, 1949), using DataFrame operations.

Within a source, a running total of expected copy counts, shifted by one random offset, assigns each
document an interval. The document is sampled once per integer in that interval. Documents are
sorted by size, so a source's word count differs from its target by less than its longest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from lendscope.llm.corpus import ROW_KEY, select_with_row_key, text_or_empty, row_struct
from lendscope.plans.lineage import materialize, materialize_counting
from lendscope.plans.ordering import running_total_by_ranges
from lendscope.plans.sizing import is_broadcastable_count
from lendscope.plans.skew import find_heavy_keys, salted_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Decimal sums are exact, so the result does not depend on how a source is range-partitioned.
_DECIMAL_SCALE = 12
_COPIES_TYPE = f"decimal(18, {_DECIMAL_SCALE})"


@dataclass(frozen=True)
class Mixture:
    """Configuration for how many words to sample from each source.

    ``weights`` is either a mapping by source name (unlisted sources get 0) or a sequence cycled over
    the sources in code point order, nulls last. The total target is ``budget`` times the corpus word
    count. Each source is capped at ``max_epochs`` times its own word count, and the excess is
    redistributed by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "a mixture needs weights, and none of its numbers may be negative"
            )


def plan_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute how many ``copies`` of each row to sample. ``docs`` must have a ``source`` column.

    Also returns ``doc_id``, ``text_hash``, ``source``, the text's ``size`` in words, and its
    source's ``source_size`` and ``target``. Ties in size are broken deterministically by hash.

    Null and empty texts have size 0, and sources with no words are not sampled. Null is treated as
    a separate source. Duplicate rows are counted separately, and texts are never truncated. Extra
    columns and rows without an id are ignored, and empty input produces empty output.
    """
    word_count = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size")
    )
    doc_sizes_df, (row_count,) = materialize_counting(
        select_with_row_key(docs, _null_safe_source_key(), word_count), lit(True)
    )
    targets_df, source_count = _source_targets(doc_sizes_df, mixture)
    if is_broadcastable_count(source_count):
        joined_df = doc_sizes_df.join(broadcast(targets_df), "origin")
    else:
        hot_keys = find_heavy_keys(doc_sizes_df, ["origin"], row_count)
        joined_df = salted_join(
            doc_sizes_df, targets_df, ["origin"], spread_by="doc_id", hot=hot_keys
        )

    seed = lit(mixture.seed)
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    joined_df = joined_df.withColumn(
        "expected", least(rate, lit(mixture.max_epochs)).cast(_COPIES_TYPE)
    )
    order_by = ["size", xxhash64("doc_id", seed), *ROW_KEY]
    cumulative_df = running_total_by_ranges(
        joined_df, ["origin"], order_by, col("expected"), "reach"
    )
    offset = (
        pmod(xxhash64("origin", seed), lit(10**_DECIMAL_SCALE)) / 10**_DECIMAL_SCALE
    ).cast(_COPIES_TYPE)
    end = col("reach") + offset
    copies = (floor(end) - floor(end - col("expected"))).cast("int").alias("copies")
    return cumulative_df.select(
        *ROW_KEY, "origin.source", "size", "source_size", "target", copies
    )


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each document, with all its columns, as many times as ``plan_mixture`` specifies.

    Rows with the same id, text and source are treated as duplicates, and one is used for all copies.
    """
    join_keys = [*ROW_KEY, "origin"]
    copies_df = (
        plan_mixture(docs, mixture)
        .where(col("copies") > 0)
        .groupBy(*ROW_KEY, _null_safe_source_key())
        .agg(F.sum("copies").alias("copies"))
    )
    return (
        select_with_row_key(docs, _null_safe_source_key(), row_struct())
        .join(copies_df, join_keys)
        .dropDuplicates(join_keys)
        .select("row", explode(sequence(lit(1), "copies")))
        .select("row.*")
    )


def _null_safe_source_key() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _source_targets(doc_sizes_df: DataFrame, mixture: Mixture) -> tuple[DataFrame, int]:
    """Return each source's ``source_size`` and ``target``, along with the number of sources."""
    source_sizes_df = doc_sizes_df.groupBy("origin").agg(
        F.sum("size").alias("source_size")
    )
    sources_df = materialize(_with_weights(source_sizes_df, mixture.weights))
    weight = col("weight")
    cap = col("source_size") * mixture.max_epochs
    source_count, total_words, uncapped_weight = sources_df.agg(
        count("*"), F.sum("source_size"), F.sum(weight)
    ).first()
    words_per_weight = 0.0
    capped_count = 0
    capped_words = 0
    while uncapped_weight:
        words_per_weight = max(
            words_per_weight,
            (mixture.budget * total_words - capped_words) / float(uncapped_weight),
        )
        is_capped = weight * words_per_weight > cap
        new_capped_count, capped_words, uncapped_weight = sources_df.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if new_capped_count == capped_count:
            break
        capped_count = new_capped_count
    target = least(weight * words_per_weight, cap.cast("double")).alias("target")
    return sources_df.select("origin", "source_size", target), source_count


def _with_weights(
    sources_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    source = col("origin.source")
    if isinstance(weights, Mapping):
        cases = (when(source.eqNullSafe(name), float(w)) for name, w in weights.items())
        weight = coalesce(*cases, lit(0.0))
    else:
        single_group_df = materialize(sources_df.withColumn("corpus", lit(0)))
        sources_df = running_total_by_ranges(
            single_group_df, ["corpus"], [source.asc_nulls_last()], lit(1), "place"
        )
        weight = lit([float(w) for w in weights])[(col("place") - 1) % len(weights)]
    return sources_df.select(
        "origin", "source_size", weight.cast("decimal(28, 12)").alias("weight")
    )
