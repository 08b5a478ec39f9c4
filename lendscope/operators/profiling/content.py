"""Detect sensitive columns from their values, regardless of column name."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import StringType

from lendscope.functions.identifiers import identifier_format_checks, without_separators
from lendscope.operators.profiling.columns import unpivot_tables
from lendscope.operators.profiling.masking import EXPORT_MASK, MaskPolicy
from lendscope.sources.literals import create_literal_df

_COLUMN_KEY = ["table_name", "column_name"]
_COLUMNS_SCHEMA = "table_name string, column_name string, is_masked boolean"


def scan_content(
    tables: Mapping[str, DataFrame], policy: MaskPolicy = EXPORT_MASK
) -> DataFrame:
    """Count the values in each string column that match each identifier format.

    A column is ``flagged`` if at least half of its non-empty values match, and ``missed_by_name``
    if it is flagged but not masked by ``policy``. Each table is scanned once, and only counts are
    shuffled.
    """
    format_checks = identifier_format_checks(col("value"))
    counts = (
        unpivot_tables(tables, _get_text_columns, "string", without_separators)
        .where(col("value") != "")
        .groupBy(*_COLUMN_KEY)
        .agg(
            count("*").alias("value_count"),
            *(count_if(format_checks[name]).alias(name) for name in format_checks),
        )
    )
    columns = [
        (t, c, policy.is_sensitive(c))
        for t in tables
        for c in _get_text_columns(tables[t])
    ]
    match_count = col("match_count")
    is_flagged = (match_count > 0) & (2 * match_count >= col("value_count"))
    return (
        create_literal_df(counts.sparkSession, columns, _COLUMNS_SCHEMA)
        .join(counts, _COLUMN_KEY, "left")
        .fillna(0)
        .unpivot(
            [*_COLUMN_KEY, "value_count", "is_masked"],
            list(format_checks),
            "shape",
            "match_count",
        )
        .select(
            *_COLUMN_KEY,
            "shape",
            "value_count",
            "match_count",
            is_flagged.alias("flagged"),
            (is_flagged & ~col("is_masked")).alias("missed_by_name"),
        )
    )


def extend_policy_by_content(policy: MaskPolicy, table: DataFrame) -> MaskPolicy:
    """Return a copy of ``policy`` that also masks the columns flagged by scanning ``table``."""
    missed_columns = scan_content({"": table}, policy).where("missed_by_name").collect()
    return replace(
        policy,
        always=(*policy.always, *(row.column_name.lower() for row in missed_columns)),
    )


def _get_text_columns(table: DataFrame) -> list[str]:
    return [
        field.name for field in table.schema if isinstance(field.dataType, StringType)
    ]
