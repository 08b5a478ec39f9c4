"""Read system tables from a database or from ``sys_rows`` into the ``catalog_rows`` schema."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, trim, when
from pyspark.sql.types import StringType, StructField, StructType

from lendscope.sources.schemas import SCHEMAS
from lendscope.sources.tables import TableSource

SYSTEM_PREFIX = "RDB$"

# Maps (catalog row kind, system table) to {catalog column: system column}.
SYSTEM_TABLES = {
    ("relation", "RELATIONS"): {
        "object_name": "RELATION_NAME",
        "system_flag": "SYSTEM_FLAG",
        "view_blr": "VIEW_BLR",
        "source_text": "VIEW_SOURCE",
    },
    ("relation_field", "RELATION_FIELDS"): {
        "object_name": "RELATION_NAME",
        "field_name": "FIELD_NAME",
        "field_source": "FIELD_SOURCE",
        "field_position": "FIELD_POSITION",
        "null_flag": "NULL_FLAG",
        "default_source": "DEFAULT_SOURCE",
        "description": "DESCRIPTION",
    },
    ("field", "FIELDS"): {
        "object_name": "FIELD_NAME",
        "field_type": "FIELD_TYPE",
        "field_sub_type": "FIELD_SUB_TYPE",
        "field_length": "FIELD_LENGTH",
        "field_precision": "FIELD_PRECISION",
        "field_scale": "FIELD_SCALE",
        "char_len": "CHARACTER_LENGTH",
    },
    ("constraint", "RELATION_CONSTRAINTS"): {
        "object_name": "CONSTRAINT_NAME",
        "relation_name": "RELATION_NAME",
        "constraint_type": "CONSTRAINT_TYPE",
        "index_name": "INDEX_NAME",
    },
    ("ref_constraint", "REF_CONSTRAINTS"): {
        "object_name": "CONSTRAINT_NAME",
        "const_name_uq": "CONST_NAME_UQ",
    },
    ("index", "INDICES"): {
        "object_name": "INDEX_NAME",
        "relation_name": "RELATION_NAME",
        "unique_flag": "UNIQUE_FLAG",
        "foreign_key": "FOREIGN_KEY",
        "system_flag": "SYSTEM_FLAG",
    },
    ("segment", "INDEX_SEGMENTS"): {
        "object_name": "INDEX_NAME",
        "field_name": "FIELD_NAME",
        "field_position": "FIELD_POSITION",
    },
    ("procedure", "PROCEDURES"): {
        "object_name": "PROCEDURE_NAME",
        "source_text": "PROCEDURE_SOURCE",
    },
    ("trigger", "TRIGGERS"): {
        "object_name": "TRIGGER_NAME",
        "relation_name": "RELATION_NAME",
        "system_flag": "SYSTEM_FLAG",
        "source_text": "TRIGGER_SOURCE",
    },
}

# sys_rows uses the lowercased system column names, with this exception.
_SHORT_NAMES = {"CHARACTER_LENGTH": "char_len"}

# Catalog columns sourced from text blobs. All other string columns hold space-padded names.
_TEXT_COLUMNS = ("source_text", "default_source", "description")


def read_system_tables(
    source: TableSource, db_id: int, previous_db_id: int | None = None
) -> DataFrame:
    """Read a database's system tables as snapshot ``db_id``, which follows ``previous_db_id``."""
    header_df = source.spark.range(1).select(
        lit(previous_db_id).alias("previous_db_id")
    )
    table_dfs = (
        source.read(SYSTEM_PREFIX + table).select(
            lit(kind).alias("kind"),
            *(
                col(SYSTEM_PREFIX + column).alias(name)
                for name, column in columns.items()
            ),
        )
        for (kind, table), columns in SYSTEM_TABLES.items()
    )
    header_df, *table_dfs = (
        df.withColumn("db_id", lit(db_id)) for df in (header_df, *table_dfs)
    )
    return reduce(
        DataFrame.union, map(_to_catalog_rows, [_to_header_rows(header_df), *table_dfs])
    )


def read_system_rows(sys_rows: DataFrame) -> DataFrame:
    """Convert ``sys_rows`` to catalog rows with one header per snapshot, dropping unknown tables."""
    table = col("sys_table")
    cases = defaultdict(list)
    for (kind, _), columns in SYSTEM_TABLES.items():
        matches_kind = table == f"sys_{kind}"
        cases["kind"].append(when(matches_kind, kind))
        for name, column in columns.items():
            source_column = _SHORT_NAMES.get(column, column.lower())
            cases[name].append(when(matches_kind, col(source_column)))
    entries_df = sys_rows.select(
        "db_id", *(coalesce(*exprs).alias(n) for n, exprs in cases.items())
    )
    headers_df = _to_header_rows(sys_rows.select("db_id").distinct())
    return _to_catalog_rows(entries_df.dropna(subset="kind")).union(
        _to_catalog_rows(headers_df)
    )


def _to_header_rows(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumns({"kind": lit("snapshot"), "object_name": col("db_id")})


def _to_catalog_rows(rows: DataFrame) -> DataFrame:
    """Conform rows to the ``catalog_rows`` schema, trimming names and decoding text blobs."""

    def conform_column(field: StructField) -> Column:
        column = (col(field.name) if field.name in columns else lit(None)).cast(
            field.dataType
        )
        if field.name in _TEXT_COLUMNS:
            return make_valid_utf8(column)
        return trim(column) if isinstance(field.dataType, StringType) else column

    columns = rows.columns
    schema = StructType.fromDDL(SCHEMAS["catalog_rows"])
    return rows.select(*(conform_column(field).alias(field.name) for field in schema))
