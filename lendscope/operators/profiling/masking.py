"""Mask columns whose names suggest personal or financial data.

Name-based masking is a convenience, not anonymisation: review a masked copy before sharing it.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    least,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    repeat,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from lendscope.functions.column_names import (
    DUMP_KEYWORDS,
    EXPORT_KEYWORDS,
    name_contains_any,
)
from lendscope.operators.profiling.columns import column_named, get_scalar_fields

MAX_ASTERISKS = 8
MASKED_BLOB = "***"

DATE_TYPES = (DateType, TimestampType, TimestampNTZType)


@dataclass(frozen=True)
class MaskPolicy:
    """Rules for classifying columns as sensitive by name.

    Short keywords can cause false positives, so ``always`` and ``never`` accept lowercase column
    names as overrides. Sensitive dates stay unmasked unless ``hide_dates`` sets them to null.
    """

    keywords: tuple[str, ...] = ()
    always: tuple[str, ...] = ()
    never: tuple[str, ...] = ()
    hide_dates: bool = False

    def is_sensitive(self, name: str) -> bool:
        if name.lower() in self.never:
            return False
        return name.lower() in self.always or name_contains_any(name, self.keywords)


NO_MASK = MaskPolicy()
EXPORT_MASK = MaskPolicy(EXPORT_KEYWORDS)
DUMP_MASK = MaskPolicy(DUMP_KEYWORDS)


def mask_table(
    table: DataFrame, policy: MaskPolicy = EXPORT_MASK, text_blobs: Collection[str] = ()
) -> DataFrame:
    """Select scalar columns, masking sensitive ones by type and rendering other blobs as text."""

    def render_column(field: StructField) -> Column:
        value = column_named(field.name)
        if policy.is_sensitive(field.name):
            return when(value.isNotNull(), _mask_value(value, field.dataType, policy))
        if not isinstance(field.dataType, BinaryType):
            return value
        if field.name in text_blobs:
            return decode_text_blob(value)
        size = octet_length(value).cast("string")
        return concat(lit("<BLOB BINARY, "), size, lit(" bytes>"))

    return table.select(
        *(render_column(field).alias(field.name) for field in get_scalar_fields(table))
    )


def decode_text_blob(blob: Column) -> Column:
    """Decode UTF-8 bytes, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(blob.cast("string"))


def _mask_value(value: Column, data_type: DataType, policy: MaskPolicy) -> Column:
    if isinstance(data_type, StringType):
        return repeat(lit("*"), least(length(value), lit(MAX_ASTERISKS)))
    if isinstance(data_type, NumericType | BooleanType):
        return lit(0).cast(data_type)
    if isinstance(data_type, DATE_TYPES):
        return lit(None).cast(data_type) if policy.hide_dates else value
    return lit(MASKED_BLOB)
