"""Helpers shared by all operators for reading a table of documents.

A document is a row with an integer ``doc_id`` and a ``text``. Rows with a null id are dropped
because results cannot reference them. Other columns never appear under their own names in an
operator's intermediate DataFrames, so they cannot cause name collisions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
    xxhash64,
)

# Distinguishes rows with the same id but different text, so each joins back to its own result.
ROW_KEY = ["doc_id", "text_hash"]


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def utf8_text() -> Column:
    """Return ``text`` as binary for byte-level operators, without validating the UTF-8."""
    return text_or_empty().cast("binary").alias("text")


def valid_text() -> Column:
    """Return ``text`` for character-level operators, replacing invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(text_or_empty()).alias("text")


def select_with_doc_id(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``doc_id`` followed by ``columns``, dropping rows with a null id."""
    doc_id = col("doc_id").cast("bigint")
    return docs.where(doc_id.isNotNull()).select(doc_id.alias("doc_id"), *columns)


def select_with_row_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Like ``select_with_doc_id``, but select all ``ROW_KEY`` columns."""
    return select_with_doc_id(
        docs, xxhash64(text_or_empty()).alias("text_hash"), *columns
    )


def row_struct() -> Column:
    """Pack all columns into a struct named ``row``. Unpack it with ``select("row.*")``."""
    return struct("*").alias("row")


def deduplicate_by_key(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keep one ``row`` per key, choosing the one with the smallest hash."""
    return df.groupBy(key_cols).agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
