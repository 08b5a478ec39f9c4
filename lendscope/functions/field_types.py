"""Map the numeric type codes in a database's system tables to SQL type names."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    nullif,
    when,
)

# Catalog type codes.
TYPE_NAMES = {
    7: "SMALLINT",
    8: "INTEGER",
    9: "QUAD",
    10: "FLOAT",
    11: "D_FLOAT",
    12: "DATE",
    13: "TIME",
    14: "CHAR",
    16: "BIGINT",
    23: "BOOLEAN",
    27: "DOUBLE PRECISION",
    35: "TIMESTAMP",
    37: "VARCHAR",
    261: "BLOB",
}
# Subtypes that mark an integer type as fixed-point, and the default precision per integer type.
FIXED_POINT_NAMES = {1: "NUMERIC", 2: "DECIMAL"}
DEFAULT_PRECISIONS = {7: 4, 8: 9, 16: 18}
# BLOB subtypes.
BLOB_SUBTYPE_NAMES = {0: "BINARY", 1: "TEXT"}


def is_type(*names: str) -> Column:
    """Check whether ``field_type`` is the code of one of the named types."""
    return col("field_type").isin(
        [code for code, name in TYPE_NAMES.items() if name in names]
    )


def is_text_blob() -> Column:
    text_sub_types = [
        sub_type for sub_type, name in BLOB_SUBTYPE_NAMES.items() if name == "TEXT"
    ]
    return is_type("BLOB") & col("field_sub_type").isin(text_sub_types)


def declared_type_name() -> Column:
    """Return the type name as written in DDL, or null if a required attribute is missing."""
    return _type_name(
        size=col,
        printed=lambda number: number.cast("string"),
        blob_note=lit(""),
        unknown=concat(lit("TYPE_"), col("field_type").cast("string")),
    )


def exported_type_name() -> Column:
    """Return the type name in the metadata export format.

    A size of 0 counts as missing, missing values render as 'None', and BLOBs get a subtype label.
    """

    def format_number(number: Column) -> Column:
        return coalesce(number.cast("string"), lit("None"))

    sub_type = col("field_sub_type")
    sub_type_name = coalesce(
        _decode(sub_type, BLOB_SUBTYPE_NAMES), format_number(sub_type)
    )
    return _type_name(
        size=lambda name: nullif(name, lit(0)),
        printed=format_number,
        blob_note=format_string(" (%s)", sub_type_name),
        unknown=format_string("UNKNOWN(%s)", format_number(col("field_type"))),
    )


def _type_name(
    size: Callable[[str], Column],
    printed: Callable[[Column], Column],
    blob_note: Column,
    unknown: Column,
) -> Column:
    code = col("field_type")
    sub_type = col("field_sub_type")
    base_name = _decode(code, TYPE_NAMES)
    precision = coalesce(size("field_precision"), _decode(code, DEFAULT_PRECISIONS))
    scale = -coalesce("field_scale", lit(0))
    length = printed(coalesce(size("char_len"), "field_length"))
    return (
        when(
            code.isin(*DEFAULT_PRECISIONS) & sub_type.isin(*FIXED_POINT_NAMES),
            format_string(
                "%s(%d,%d)", _decode(sub_type, FIXED_POINT_NAMES), precision, scale
            ),
        )
        .when(is_type("CHAR", "VARCHAR"), concat(base_name, lit("("), length, lit(")")))
        .when(
            is_type("BLOB"), concat(lit("BLOB SUB_TYPE "), printed(sub_type), blob_note)
        )
        .otherwise(coalesce(base_name, unknown))
    )


def _decode(code: Column, mapping: Mapping[int, object]) -> Column:
    return coalesce(*(when(code == key, value) for key, value in mapping.items()))
