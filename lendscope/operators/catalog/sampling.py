"""Data sampling plans built from a catalog: table selection, sort order and columns to mask."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_last,
    lit,
    upper,
)

from lendscope.functions.column_names import (
    DUMP_KEYWORDS,
    EXPORT_KEYWORDS,
    recency_score,
)
from lendscope.functions.field_types import is_text_blob, is_type
from lendscope.functions.text import contains_any
from lendscope.operators.catalog.model import BUILDER_PREFIX, TABLE, Catalog
from lendscope.operators.catalog.structure import get_primary_key_segments
from lendscope.plans.ordering import first_per_group
from lendscope.plans.skew import salted_join


def select_tables(
    catalog: Catalog, prefix: str = "", names: Sequence[str] = ()
) -> DataFrame:
    """Filter user tables by prefix and name (case-insensitive), excluding screen builder tables."""
    upper_name = upper("table_name")
    selected = catalog.user_tables.where(
        ~col("table_name").startswith(BUILDER_PREFIX)
        & upper_name.startswith(prefix.upper())
    )
    return (
        selected.where(upper_name.isin([name.upper() for name in names]))
        if names
        else selected
    )


def plan_sampling(catalog: Catalog, tables: DataFrame) -> DataFrame:
    """Choose the sort column for sampling each table's latest rows.

    Use the highest-scoring date column, else the first primary key column, else null.
    """
    date_columns = _filter_columns_by_type(
        catalog, is_type("DATE", "TIMESTAMP")
    ).select(
        *TABLE,
        "field_name",
        "field_position",
        lit("date").alias("reason"),
        recency_score(col("field_name")).alias("score"),
    )
    pk_columns = get_primary_key_segments(catalog).withColumn("reason", lit("key"))
    sort_columns = first_per_group(
        date_columns.unionByName(pk_columns, allowMissingColumns=True),
        TABLE,
        [
            desc_nulls_last("score"),
            *map(asc_nulls_last, ("field_position", "field_name")),
        ],
    )
    return tables.join(sort_columns, TABLE, "left").select(
        *TABLE,
        col("field_name").alias("sort_column"),
        coalesce("reason", lit("none")).alias("reason"),
        "score",
    )


def scan_sensitive_columns(catalog: Catalog) -> DataFrame:
    """Flag whether each column's name suggests sensitive data, for each keyword list."""
    return catalog.columns.select(
        *TABLE,
        "field_name",
        contains_any(col("field_name"), EXPORT_KEYWORDS).alias("export_sensitive"),
        contains_any(col("field_name"), DUMP_KEYWORDS).alias("dump_sensitive"),
    )


def find_text_blob_columns(catalog: Catalog) -> DataFrame:
    """Find BLOB columns that store text and can therefore be displayed in a sample."""
    return _filter_columns_by_type(catalog, is_text_blob()).select(*TABLE, "field_name")


def _filter_columns_by_type(catalog: Catalog, condition: Column) -> DataFrame:
    types = catalog.types.where(condition)
    join_key = ["db_id", "field_source"]
    return salted_join(
        catalog.columns, types, join_key, "left_semi", spread_by="table_name"
    )
