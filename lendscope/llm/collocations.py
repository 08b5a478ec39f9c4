"""Mine collocations: phrases whose words occur together far more often than separately."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    make_valid_utf8,
    max_by,
    posexplode,
    sequence,
    size,
    split,
    struct,
)

from lendscope.llm.corpus import valid_text
from lendscope.llm.language_id import UNDETERMINED
from lendscope.llm.phrase_counts import count_phrases
from lendscope.plans.lineage import materialize
from lendscope.plans.ordering import running_total_by_ranges
from lendscope.plans.skew import lookup_join

# Fixed-point scale: scores are Dice coefficients in millionths.
SCALE = 10**6

_PHRASE_KEY = ["lang", "phrase"]


def mine_collocations(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    subsumed_percent: int = 80,
    *,
    bucket_bytes: int = 16 * 1024**2,
) -> DataFrame:
    """Find phrases of 2 to ``max_words`` words occurring at least ``min_count`` times per language.

    ASCII letters are lowercased and text is tokenized on spaces and tabs. Phrases never span
    punctuation or line breaks; occurrences may overlap. A ``phrase`` that occurs ``count`` times
    is scored by its lowest-scoring two-way split, taking the first on ties. Given the frequencies
    ``left_count`` and ``right_count`` of the two parts, ``score`` is
    floor(SCALE * 2 * count / (left_count + right_count)). A phrase is dropped if a single longer
    frequent phrase accounts for at least ``subsumed_percent`` percent of its occurrences. ``rank``
    orders phrases within a language by score, count and UTF-8 text, and ``words`` is the
    language's total word count.

    Null text is treated as empty and a null language as ``und``. Rows are not deduplicated or
    truncated. Other columns are ignored, and empty input gives empty output. ``docs`` is scanned
    three times and should be a stored table, so that row order is also stable across task retries.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("a phrase has at least two words and occurs at least once")
    lang = make_valid_utf8(coalesce(col("lang").cast("string"), lit(UNDETERMINED)))
    texts = docs.select(lang.alias("lang"), valid_text())
    counts = count_phrases(texts, max_words, min_count, bucket_bytes)
    is_unigram = ~col("phrase").contains(" ")
    word_totals = materialize(
        counts.where(is_unigram).groupBy("lang").agg(F.sum("count").alias("words"))
    )
    frequent = materialize(counts.where(col("count") >= min_count))
    candidates = frequent.where(~is_unigram).withColumn("tokens", split("phrase", " "))

    is_subsumed = 100 * _as_decimal(
        "enclosing_count"
    ) >= subsumed_percent * _as_decimal("count")
    collocations = (
        _find_weakest_splits(candidates, frequent)
        .join(_max_superphrase_counts(candidates, max_words), _PHRASE_KEY, "left")
        .where(col("enclosing_count").isNull() | ~is_subsumed)
    )
    order = [desc("score"), desc("count"), "phrase"]
    ranked = running_total_by_ranges(collocations, ["lang"], order, lit(1), "rank")
    return lookup_join(ranked, word_totals, ["lang"], spread_by="phrase").select(
        "lang", "rank", "phrase", "count", "left_count", "right_count", "words", "score"
    )


def _find_weakest_splits(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    """Return the lowest-scoring split of each candidate phrase.

    Both parts of a frequent phrase are also frequent, so the count lookup always matches.
    """
    split_pos = col("cut")
    num_tokens = size("tokens")
    subphrases = array(
        _subphrase(lit(1), split_pos), _subphrase(split_pos + 1, num_tokens - split_pos)
    )
    parts = candidates.withColumn(
        "cut", explode(sequence(lit(1), num_tokens - 1))
    ).select(*_PHRASE_KEY, "count", "cut", posexplode(subphrases).alias("side", "part"))
    part_counts = frequent.select(*_PHRASE_KEY, "count").toDF(
        "lang", "part", "part_count"
    )
    sides = {"left_count": 0, "right_count": 1}
    parts_total = _as_decimal("left_count") + _as_decimal("right_count")
    score = call_function("div", 2 * SCALE * _as_decimal("count"), parts_total).alias(
        "score"
    )
    return (
        lookup_join(parts, part_counts, ["lang", "part"], spread_by="phrase")
        .groupBy(*_PHRASE_KEY, "count", "cut")
        .agg(
            *(max_by("part_count", col("side") == s).alias(n) for n, s in sides.items())
        )
        .groupBy(*_PHRASE_KEY, "count")
        .agg(F.min(struct(score, "cut", *sides)).alias("weakest"))
        .select(*_PHRASE_KEY, "count", "weakest.*")
    )


def _max_superphrase_counts(candidates: DataFrame, max_words: int) -> DataFrame:
    """For each subphrase, return the highest count among the longer phrases that contain it."""
    start = col("start")
    length = col("length")
    num_tokens = size("tokens")
    return (
        candidates.withColumn("length", explode(lit(list(range(2, max_words + 1)))))
        .where(length < num_tokens)
        .withColumn("start", explode(sequence(lit(1), num_tokens - length + 1)))
        .groupBy("lang", _subphrase(start, length).alias("phrase"))
        .agg(F.max("count").alias("enclosing_count"))
    )


def _subphrase(start: Column, length: Column) -> Column:
    return array_join(F.slice("tokens", start, length), " ")


def _as_decimal(col_name: str) -> Column:
    """Cast a count column to decimal, since products of counts can overflow 64 bits."""
    return col(col_name).cast("decimal(20)")
