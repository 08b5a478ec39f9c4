"""Publish system tables as the catalog that all catalog jobs read."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from lendscope.operators.catalog.model import Catalog
from lendscope.plans.lineage import materialize
from lendscope.plans.skew import salted_join
from lendscope.sinks.runs import publish, write_all
from lendscope.sinks.stored import StoredTable, partition_by_id_range
from lendscope.sources.schemas import SCHEMAS
from lendscope.sources.tables import SUFFIX

CATALOG_KEY = ["db_id", "kind", "object_name", "field_name"]


def stored_catalog(spark: SparkSession, output: str) -> StoredTable:
    """Return the catalog table maintained by captures, with snapshots spread across partitions."""
    partition = partition_by_id_range("db_id", bits=0)
    return StoredTable(
        spark, f"{output}/catalog_rows", SCHEMAS["catalog_rows"], partition
    )


def capture_catalog(system_rows: DataFrame, output: str) -> DataFrame:
    """Upsert whole snapshots into the stored catalog by ``db_id`` and return the updated catalog.

    Only affected partitions are read and rewritten. Rows are validated as in ``write_catalog``,
    and quarantined rows are published as ``set_aside`` in a new run under ``output``.
    """
    valid_df, quarantined_df = _split_valid_and_quarantined(system_rows)
    table = stored_catalog(system_rows.sparkSession, output)
    snapshots = valid_df.where(col("kind") == "snapshot")
    affected_partitions = table.partitions_met(snapshots)
    existing_df = table.read(affected_partitions)
    retained_df = salted_join(
        existing_df, snapshots, ["db_id"], "left_anti", spread_by="object_name"
    )
    table.replace(valid_df.unionByName(retained_df), affected_partitions)
    publish(quarantined_df, output, "set_aside")
    return table.read()


def write_catalog(system_rows: DataFrame, folder: str) -> DataFrame:
    """Write valid rows to ``catalog_rows`` and quarantined rows to ``set_aside`` under ``folder``.

    Exact duplicates are removed. Rows with a null object name are quarantined, as are all
    conflicting rows for the same object.
    """
    valid_df, quarantined_df = _split_valid_and_quarantined(system_rows)
    table = f"catalog_rows{SUFFIX}"
    return write_all(
        valid_df.sparkSession, {table: valid_df, "set_aside": quarantined_df}, folder
    )[table]


def captured_structure(system_rows: DataFrame) -> Catalog:
    """Return the catalog that a capture would publish, excluding procedures and triggers."""
    structure_df = system_rows.where(~col("kind").isin("procedure", "trigger"))
    return Catalog(
        materialize(_deduplicate_and_validate(structure_df).where("is_sound"))
    )


def _split_valid_and_quarantined(system_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    flagged_df = materialize(_deduplicate_and_validate(system_rows))
    is_valid = col("is_sound")
    return flagged_df.where(is_valid).drop("is_sound"), flagged_df.where(
        ~is_valid
    ).drop("is_sound")


def _deduplicate_and_validate(system_rows: DataFrame) -> DataFrame:
    """Deduplicate rows and flag valid ones as ``is_sound``, shuffling their text only once."""
    # Names repeat only with different padding. Salt null names with a row hash to avoid skew.
    has_name = col("object_name").isNotNull()
    partition_cols = [*CATALOG_KEY, "spread"]
    return (
        system_rows.withColumn("spread", when(~has_name, F.hash(*system_rows.columns)))
        .repartition(*partition_cols)
        .distinct()
        .withColumn(
            "is_sound",
            has_name & (count("*").over(Window.partitionBy(*partition_cols)) == 1),
        )
        .drop("spread")
    )
