"""Dump a table's latest rows as tagged lines of text."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    posexplode,
    sort_array,
    struct,
    substring,
    substring_index,
    when,
)
from pyspark.sql.types import BinaryType, StructField

from lendscope.functions.column_names import recency_score_of
from lendscope.operators.profiling.columns import column_named, get_scalar_fields
from lendscope.operators.profiling.masking import (
    DATE_TYPES,
    DUMP_MASK,
    MaskPolicy,
    decode_text_blob,
)

# The dump's line format.
CELL_SEPARATOR = "|"
MAX_CELL_LENGTH = 300
NULL_CELL = "<NULL>"
BLOB_CELL = "<BLOB>"
MASKED_CELL = "*** MASKED ***"

DUMP_SCHEMA = "table_name string, seq int, row_type string, row_text string"


def choose_sort_column(
    table: DataFrame, key_columns: Sequence[str]
) -> tuple[str | None, str]:
    """Return the best column for sorting by recency, and the reason: date, key or none."""
    date_columns = [
        field.name for field in table.schema if isinstance(field.dataType, DATE_TYPES)
    ]
    if date_columns:
        return max(date_columns, key=recency_score_of), "date"
    return (key_columns[0], "key") if key_columns else (None, "none")


def get_latest_rows(table: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the top ``limit`` rows by ``order_by``, descending with nulls last.

    If ``order_by`` is empty, the rows are arbitrary.
    """
    sort_exprs = [column_named(name).desc_nulls_last() for name in order_by]
    return (table.orderBy(*sort_exprs) if order_by else table).limit(limit)


def dump_table(
    name: str,
    table: DataFrame,
    key_columns: Sequence[str],
    limit: int,
    policy: MaskPolicy = DUMP_MASK,
    text_blobs: Collection[str] = (),
) -> DataFrame:
    """Return a HEADER line, a SORTBY line and one DATA line for each of the latest rows.

    Rows are sorted by their unmasked values, with ties broken by ``key_columns`` descending.
    """
    fields = get_scalar_fields(table)
    sort_column, reason = choose_sort_column(table, key_columns)
    order_by = [sort_column, *key_columns] if sort_column else []
    header_lines = [
        CELL_SEPARATOR.join(field.name for field in fields),
        f"{sort_column} DESC ({reason})" if sort_column else f"({reason})",
    ]
    sortable_line = struct(
        *(column_named(column).alias(f"rank_{n}") for n, column in enumerate(order_by)),
        concat_ws(
            CELL_SEPARATOR, *(_format_cell(f, policy, text_blobs) for f in fields)
        ).alias("text"),
    )
    # collect_list is bounded: it receives at most `limit` rows.
    lines = concat(
        lit(header_lines), sort_array(collect_list(sortable_line), asc=False)["text"]
    )
    row_type = when(col("seq") == 0, "HEADER").when(col("seq") == 1, "SORTBY")
    return (
        get_latest_rows(table, order_by, limit)
        .agg(lines.alias("lines"))
        .select(posexplode("lines").alias("seq", "row_text"))
        .select(
            lit(name).alias("table_name"),
            "seq",
            row_type.otherwise("DATA").alias("row_type"),
            "row_text",
        )
    )


def _format_cell(
    field: StructField, policy: MaskPolicy, text_blobs: Collection[str]
) -> Column:
    if policy.is_sensitive(field.name):
        return lit(MASKED_CELL)
    value = column_named(field.name)
    if isinstance(field.dataType, BinaryType):
        if field.name not in text_blobs:
            return lit(BLOB_CELL)
        value = decode_text_blob(value)
    text = value.cast("string")
    if isinstance(field.dataType, DATE_TYPES):
        text = substring_index(text, ".", 1)
    return coalesce(substring(text, 1, MAX_CELL_LENGTH), lit(NULL_CELL))
