"""Export database catalogs, schemas, source code, masked samples and row counts in a single run."""

import logging
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, collect_set, lower
from pyspark.sql.types import BinaryType

from lendscope.jobs.capture import write_catalog
from lendscope.jobs.metadata import write_metadata, write_schema_report
from lendscope.jobs.snapshot import (
    READ_ERRORS,
    ManifestEntry,
    SamplingConfig,
    folder_name,
    sample_table,
    write_row_counts,
)
from lendscope.operators.catalog.model import TABLE, Catalog
from lendscope.operators.catalog.sampling import find_text_blob_columns
from lendscope.operators.profiling.columns import get_scalar_fields
from lendscope.plans.concurrency import map_concurrently
from lendscope.sinks.runs import new_run, write_parquet
from lendscope.sources.literals import create_literal_df
from lendscope.sources.tables import TableSource

log = logging.getLogger(__name__)

# Snapshots that declare the same text BLOB columns for a table share one sample.
_SAMPLE_KEY = ["data_table", "text_blobs"]
_LAYOUT_SCHEMA = "data_table string, blobs array<string>, masked_columns array<string>"
_OUTCOME_SCHEMA = """
    data_table string, text_blobs array<string>, rows_written bigint, rows_total bigint,
    sample_folder string, error string
"""


def export_database(
    source: TableSource,
    system_rows: DataFrame,
    tables: Sequence[str],
    output: str,
    sampling: SamplingConfig,
) -> DataFrame:
    """Publish the full export as a single run and return a manifest of all tables and views.

    Schema metadata covers every relation, but only those named in ``tables`` (case-insensitive)
    are sampled. The catalog determines which binary columns contain text. An unreadable table is
    recorded with its ``error`` and does not abort the export.
    """
    spark = source.spark
    with new_run(spark, output) as run:
        catalog = Catalog(write_catalog(system_rows, run.path))
        steps = (
            lambda: write_metadata(catalog, run.path),
            lambda: _write_samples(source, catalog, tables, run.path, sampling),
            lambda: write_schema_report(catalog, run.path),
        )
        relations, samples, _ = map_concurrently(spark, lambda step: step(), steps)
        return write_parquet(
            relations.join(samples, TABLE, "left"), f"{run.path}/manifest"
        )


def _write_samples(
    source: TableSource,
    catalog: Catalog,
    tables: Sequence[str],
    folder: str,
    sampling: SamplingConfig,
) -> DataFrame:
    """Write a sample of each catalog table that has data and return the per-table results."""
    spark = source.spark
    column_metadata = create_literal_df(
        spark,
        [_classify_columns(source, name, sampling) for name in tables],
        _LAYOUT_SCHEMA,
    )
    declared_blobs = find_text_blob_columns(catalog).groupBy(*TABLE)
    declared_blobs = declared_blobs.agg(
        collect_set(lower("field_name")).alias("declared")
    )
    text_blobs = F.filter("blobs", lambda blob: array_contains("declared", lower(blob)))
    selected_tables = (
        catalog.user_tables.join(
            column_metadata, lower("table_name") == lower("data_table")
        )
        .join(declared_blobs, TABLE, "left")
        .withColumn("text_blobs", text_blobs)
    )

    sample_specs, sample_counts = [], Counter()
    for name, blobs in sorted(selected_tables.select(_SAMPLE_KEY).distinct().collect()):
        sample_counts[name] += 1
        suffix = f"~{sample_counts[name]}" if sample_counts[name] > 1 else ""
        sample_specs.append((name, blobs, f"data/{folder_name(name)}{suffix}"))

    def write_sample(spec: tuple[str, list[str], str]) -> ManifestEntry:
        name, blobs, path = spec
        return sample_table(source, name, f"{folder}/{path}", sampling, blobs)

    entries = map_concurrently(spark, write_sample, sample_specs)
    if sampling.count_rows:
        write_row_counts(spark, entries, folder)
    outcomes = [
        (name, blobs, entry.rows_written, entry.rows_total, path, entry.error)
        for (name, blobs, path), entry in zip(sample_specs, entries, strict=True)
    ]
    return selected_tables.join(
        create_literal_df(spark, outcomes, _OUTCOME_SCHEMA), _SAMPLE_KEY
    ).select(
        *TABLE,
        "text_blobs",
        "masked_columns",
        "rows_written",
        "rows_total",
        "sample_folder",
        "error",
    )


def _classify_columns(
    source: TableSource, name: str, sampling: SamplingConfig
) -> tuple[str, list[str], list[str]]:
    """Return (table name, binary columns, sensitive columns), with empty lists on a read error."""
    try:
        fields = get_scalar_fields(source.read(name))
    except READ_ERRORS:
        log.warning("the columns of table %s could not be read", name)
        fields = []
    binary_columns = [
        field.name for field in fields if isinstance(field.dataType, BinaryType)
    ]
    return (
        name,
        binary_columns,
        [f.name for f in fields if sampling.policy.is_sensitive(f.name)],
    )
