"""Column helpers for tables whose schema is not known in advance."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from lendscope.functions.nulls import or_zero
from lendscope.functions.sketches import distinct_sketch, fingerprint

# Map-side sketches are first merged into this many buckets, so no single task merges them all.
_SKETCH_MERGE_BUCKETS = 256


def column_named(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def get_scalar_fields(table: DataFrame) -> list[StructField]:
    """Return the schema fields that are not arrays, maps or structs."""
    return [
        f
        for f in table.schema
        if not isinstance(f.dataType, ArrayType | MapType | StructType)
    ]


def unpivot_tables(
    tables: Mapping[str, DataFrame],
    get_columns: Callable[[DataFrame], Sequence[str]],
    value_type: str,
    transform: Callable[[Column], Column] = lambda value: value,
) -> DataFrame:
    """Unpivot tables to ``table_name``, ``column_name`` and ``value``, scanning each once."""

    def unpivot_table(name: str, table: DataFrame) -> DataFrame:
        structs = (
            struct(
                lit(column),
                transform(column_named(column)).cast(value_type).alias("value"),
            )
            for column in get_columns(table)
        )
        struct_array = array(*structs).cast(
            f"array<struct<column_name string, value {value_type}>>"
        )
        return table.select(lit(name).alias("table_name"), inline(struct_array))

    return reduce(
        DataFrame.union, (unpivot_table(name, table) for name, table in tables.items())
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and approximate distinct counts per scalar column in one scan per table."""
    profiles = (
        _profile_table(table).select(lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def _profile_table(table: DataFrame) -> DataFrame:
    names = [field.name for field in get_scalar_fields(table)]
    aliases = [f"c{position}" for position in range(len(names))]
    bucket = spark_partition_id() % _SKETCH_MERGE_BUCKETS
    bucket_stats = (
        table.select(bucket, *(fingerprint(column_named(name)) for name in names))
        .toDF("lane", *aliases)
        .groupBy("lane")
        .agg(
            count("*").alias("rows"),
            *(count(alias).alias(f"{alias}_filled") for alias in aliases),
            *(distinct_sketch(alias).alias(alias) for alias in aliases),
        )
    )
    totals = bucket_stats.agg(
        or_zero(F.sum("rows")).alias("row_count"),
        lit(names).alias("column_name"),
        array(*(F.sum(f"{alias}_filled") for alias in aliases)).alias("filled"),
        array(*map(hll_union_agg, aliases)).alias("sketch"),
    )
    column_stats = inline(arrays_zip("column_name", "filled", "sketch"))
    return totals.select("row_count", column_stats).select(
        "column_name",
        "row_count",
        (col("row_count") - or_zero("filled")).alias("null_count"),
        hll_sketch_estimate("sketch").alias("distinct_estimate"),
    )
