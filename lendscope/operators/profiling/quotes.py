"""Detect and mask values from sensitive columns that leak into unmasked free text.

Names cannot be detected by pattern, but client names are already in the database. Sensitive values
and free text are therefore tokenized into terms the same way and matched with an equi-join. A term
is case-insensitive, has at least ``MIN_TERM_LENGTH`` letters and digits, and is one of:

- a bigram (two adjacent words, in either order), so longer phrases are covered by their bigrams;
- a word with that many consecutive digits, such as the serial part of a contract number;
- a single-word value.

Duplicate texts are tokenized once, each word yields at most two terms, and no task needs the full
list of terms.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    struct,
    unhex,
    when,
    zip_with,
)

from lendscope.functions.permutations import permuted_texts
from lendscope.operators.profiling.columns import column_named, unpivot_tables
from lendscope.operators.profiling.masking import decode_text_blob
from lendscope.plans.lineage import materialize
from lendscope.plans.sizing import is_small
from lendscope.plans.skew import find_hot_keys_after_split, lookup_join, salted_join

MIN_TERM_LENGTH = 6
LEAK_KEY = ["table_name", "column_name", "hidden_table", "hidden_column"]

_COLUMN_KEY = ["table_name", "column_name"]
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def build_sensitive_terms(sensitive_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Materialize each ``term`` with every ``hidden_table`` and ``hidden_column`` containing it."""
    term = col("term")
    return materialize(
        _extract_terms(_unpivot_text_values(sensitive_tables))
        .where(
            col("is_alone")
            | term.contains(" ")
            | term.rlike(f"[0-9]{{{MIN_TERM_LENGTH}}}")
        )
        .select(term, *_COLUMN_KEY)
        .toDF("term", "hidden_table", "hidden_column")
        .distinct()
    )


def count_leaks(
    unmasked_tables: Mapping[str, DataFrame], known: DataFrame
) -> DataFrame:
    """Count leaks for each unmasked column and each sensitive column that leaks into it.

    Of the column's ``value_count`` non-empty rows, ``quoting_rows`` contain a term from the
    sensitive column, across ``quoting_texts`` distinct values. Duplicate rows are counted, and the
    output contains no data values.
    """
    texts = _get_distinct_texts(unmasked_tables)
    non_empty_counts = texts.groupBy(*_COLUMN_KEY).agg(
        F.sum("count").alias("value_count")
    )
    return (
        _match_sensitive_terms(texts, known)
        .select(*LEAK_KEY, "digest", "count")
        .distinct()
        .groupBy(*LEAK_KEY)
        .agg(F.sum("count").alias("quoting_rows"), count("*").alias("quoting_texts"))
        .join(non_empty_counts, _COLUMN_KEY)
        .select(*LEAK_KEY, "value_count", "quoting_rows", "quoting_texts")
    )


def mask_leaked_terms(
    table: DataFrame, columns: Sequence[str], known: DataFrame, secret: str
) -> DataFrame:
    """Permute every word in the text ``columns`` that is part of a ``known`` sensitive term.

    Everything else is preserved, including nulls and separators. Each word is masked independently,
    so the result differs from masking it as part of a longer value. Only columns that contain leaks
    are joined to the matches.
    """
    texts = _get_distinct_texts({"": table.select(*map(column_named, columns))})
    leaks = materialize(
        _match_sensitive_terms(texts, known)
        .withColumn("place", explode(sequence("place", col("place") + col("further"))))
        .groupBy("column_name", "digest")
        .agg(collect_set("place").alias("places"))
    )
    for (name,) in sorted(leaks.select("column_name").distinct().collect()):
        rows = table.select(struct("*").alias("row"), _hash_text(column_named(name)))
        column_leaks = leaks.where(col("column_name") == name)
        projection = {column: col("row")[column] for column in table.columns}
        masked = _permute_words(
            decode_text_blob(projection[name]), col("places"), secret
        )
        projection[name] = when(col("places").isNull(), projection[name]).otherwise(
            masked
        )
        joined = lookup_join(rows, column_leaks, ["digest"], "left", spread_by="row")
        table = joined.select(*projection.values()).toDF(*projection)
    return table


def _unpivot_text_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    cells = unpivot_tables(
        tables, lambda table: table.columns, "string", decode_text_blob
    )
    return cells.where(col("value") != "")


def _get_distinct_texts(tables: Mapping[str, DataFrame]) -> DataFrame:
    value_counts = _unpivot_text_values(tables).groupBy(*_COLUMN_KEY, "value").count()
    return materialize(value_counts.select("*", _hash_text(col("value"))))


def _hash_text(text: Column) -> Column:
    """Hash the text so that each of its term rows carries a digest instead of the full value."""
    return unhex(sha2(decode_text_blob(text), 256)).alias("digest")


def _match_sensitive_terms(texts: DataFrame, known: DataFrame) -> DataFrame:
    terms = _extract_terms(texts)
    if is_small(known):
        return terms.join(broadcast(known), "term")
    # Hot terms tend to be markup and boilerplate, so drop the unmatched ones before the shuffle.
    hot_keys = find_hot_keys_after_split(texts, _extract_terms, ["term"])
    candidates = hot_keys.without_unmatched(terms, known, ["term"])
    return salted_join(candidates, known, ["term"], spread_by="digest", hot=hot_keys)


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _extract_terms(texts: DataFrame) -> DataFrame:
    """Explode each ``value`` into one ``term`` row per word or bigram that is long enough.

    ``place`` is the position of the term's first word, ``further`` is the number of additional
    words, and ``is_alone`` flags single-word values. Higher-order functions are avoided so that
    Spark can use codegen for the per-word expressions.
    """
    other_columns = [name for name in texts.columns if name != "value"]
    words = col("words")
    word_pairs = arrays_zip(
        words.alias("word"), F.slice(words, 2, size(words)).alias("next")
    )
    word, next_word = col("word"), col("next")
    bigram = concat_ws(" ", least(word, next_word), greatest(word, next_word))
    terms = array(
        when(length(word) >= MIN_TERM_LENGTH, word),
        when(length(word) + length(next_word) >= MIN_TERM_LENGTH, bigram),
    )
    return (
        texts.select(*other_columns, _tokenize(col("value")).alias("words"))
        .withColumn("is_alone", size(words) == 1)
        .select(
            *other_columns, "is_alone", posexplode(word_pairs).alias("place", "both")
        )
        .withColumns({name: lower(col("both")[name]) for name in ("word", "next")})
        .select(
            *other_columns,
            "is_alone",
            "place",
            posexplode(terms).alias("further", "term"),
        )
        .where(col("term").isNotNull())
    )


def _permute_words(text: Column, positions: Column, secret: str) -> Column:
    words = permuted_texts(
        when(positions.isNotNull(), _tokenize(text)), secret, positions
    )
    separators = split(text, _WORD_PATTERN)
    return array_join(
        zip_with(separators, words, lambda sep, word: concat_ws("", sep, word)), ""
    )
