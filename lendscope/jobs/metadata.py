"""Export schema metadata from database snapshots, without table data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from lendscope.functions.field_types import exported_type_name
from lendscope.operators.catalog import structure
from lendscope.operators.catalog.documentation import parse_pages
from lendscope.operators.catalog.model import TABLE, Catalog
from lendscope.operators.catalog.report import describe_relations
from lendscope.sinks.runs import new_run, publish, write_all, write_parquet

DOCUMENTED_KINDS = ("table", "procedure", "function")


def export_metadata(catalog: Catalog, output: str) -> DataFrame:
    """Publish relations, columns, keys, indexes and source code, and return a summary."""
    with new_run(catalog.rows.sparkSession, output) as run:
        return write_metadata(catalog, run.path)


def write_metadata(catalog: Catalog, folder: str) -> DataFrame:
    """Write the ``export_metadata`` datasets to ``folder`` and return their summary."""
    datasets = {
        "relations": catalog.user_relations,
        "columns": structure.build_column_inventory(catalog, exported_type_name()),
        "primary_keys": structure.primary_keys(catalog),
        "foreign_keys": structure.get_foreign_key_definitions(catalog),
        "indexes": structure.get_index_definitions(catalog),
        "sources": structure.build_source_inventory(catalog),
    }
    stored_dfs = write_all(catalog.rows.sparkSession, datasets, folder)
    return structure.summarise_relations(
        stored_dfs["relations"],
        stored_dfs["columns"],
        stored_dfs["primary_keys"],
        stored_dfs["foreign_keys"],
        stored_dfs["indexes"],
    )


def export_schema_report(catalog: Catalog, output: str) -> DataFrame:
    """Publish a Markdown schema report as per-relation ``sections`` and per-snapshot text files."""
    with new_run(catalog.rows.sparkSession, output) as run:
        return write_schema_report(catalog, run.path)


def write_schema_report(catalog: Catalog, folder: str) -> DataFrame:
    """Write the ``export_schema_report`` datasets to ``folder`` and return the sections."""
    sections = write_parquet(describe_relations(catalog), f"{folder}/sections")
    sorted_sections = sections.orderBy(*TABLE).select("db_id", "markdown")
    sorted_sections.write.partitionBy("db_id").text(f"{folder}/report", lineSep="\n\n")
    return sections


def export_page_records(catalog: Catalog, output: str) -> DataFrame:
    """Publish parsed pages partitioned by object kind, with unlisted kinds under ``other``."""
    kind = col("object_kind")
    section = when(kind.isin(*DOCUMENTED_KINDS), kind).otherwise("other")
    records = parse_pages(catalog).withColumn("section", section)
    return publish(records, output, "records", split_by="section").drop("section")
