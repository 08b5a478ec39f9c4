"""Export samples, row counts and dumps for a set of tables."""

import logging
import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from lendscope.jobs.declarations import read_declarations
from lendscope.operators.catalog.model import BUILDER_PREFIX
from lendscope.operators.profiling.content import extend_policy_by_content
from lendscope.operators.profiling.dump import DUMP_SCHEMA, dump_table
from lendscope.operators.profiling.masking import (
    DUMP_MASK,
    EXPORT_MASK,
    MaskPolicy,
    mask_table,
)
from lendscope.plans.concurrency import map_concurrently
from lendscope.sinks.csv_files import read_csv, write_csv
from lendscope.sinks.runs import new_run, write_parquet
from lendscope.sources.literals import create_literal_df
from lendscope.sources.tables import TableSource

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = "table_name string, rows_written bigint, rows_total bigint, failed boolean, error string"

READ_ERRORS = (PySparkException, Py4JJavaError)

# A schema can have thousands of tables, too many to union in a single query plan.
TABLES_PER_PLAN = 32


class ManifestEntry(NamedTuple):
    table_name: str
    rows_written: int = 0
    rows_total: int | None = None
    failed: bool = False
    error: str | None = None


def select_tables(
    source: TableSource, names: Sequence[str] = (), prefix: str = ""
) -> list[str]:
    """Return the table names matching ``names`` and ``prefix``, ignoring case.

    If ``names`` is empty, all tables except the screen builder's are considered. Names that match
    no table are kept so they can be reported as missing.
    """
    available_tables = source.names()
    if names:
        resolved_names = (
            [t for t in available_tables if t.lower() == name.lower()] or [name]
            for name in names
        )
        selected_tables = {table for matches in resolved_names for table in matches}
    else:
        selected_tables = {
            table
            for table in available_tables
            if not table.upper().startswith(BUILDER_PREFIX)
        }
    return sorted(
        table for table in selected_tables if table.lower().startswith(prefix.lower())
    )


@dataclass(frozen=True)
class SamplingConfig:
    """Table export options. ``max_rows=None`` exports all rows; ``data=False`` exports none.

    With ``scan_content``, a full table scan first detects sensitive columns that ``policy`` misses.
    """

    max_rows: int | None = 1000
    policy: MaskPolicy = EXPORT_MASK
    count_rows: bool = True
    data: bool = True
    scan_content: bool = False


def export_snapshot(
    source: TableSource, tables: Sequence[str], output: str, sampling: SamplingConfig
) -> DataFrame:
    """Publish a masked CSV sample and the row count of each table, and return the manifest.

    A table that cannot be read is recorded as failed, and the others are still exported.
    """
    spark = source.spark
    available_tables = set(source.names())
    text_blobs = read_declarations(source, tables).text_blobs

    def export_table(name: str, folder: str) -> ManifestEntry:
        if name not in available_tables:
            return _failed_entry(name, "no such table")
        path = f"{folder}/data/{folder_name(name)}"
        return sample_table(source, name, path, sampling, text_blobs.get(name, ()))

    with new_run(spark, output) as run:
        entries = map_concurrently(
            spark, lambda name: export_table(name, run.path), sorted(tables)
        )
        if sampling.count_rows:
            write_row_counts(spark, entries, run.path)
        manifest = create_literal_df(spark, entries, MANIFEST_SCHEMA).coalesce(1)
        return write_parquet(manifest, f"{run.path}/manifest")


def sample_table(
    source: TableSource,
    name: str,
    path: str,
    sampling: SamplingConfig,
    text_blobs: Collection[str],
) -> ManifestEntry:
    """Write a table's masked CSV sample and count its rows, keeping the sample if counting fails."""
    entry = ManifestEntry(name)
    limit = sampling.max_rows
    policy = sampling.policy
    if sampling.data:
        try:
            rows = (
                source.read(name) if limit is None else source.first_rows(name, limit)
            )
            if sampling.scan_content:
                policy = extend_policy_by_content(policy, source.read(name))
            masked_df = mask_table(rows, policy, text_blobs)
            write_csv(masked_df, path)
            entry = entry._replace(
                rows_written=read_csv(source.spark, path, masked_df.schema).count()
            )
        except READ_ERRORS as error:
            return _failed_entry(name, _summarize_error(error))
    try:
        return entry._replace(
            rows_total=source.row_count(name) if sampling.count_rows else None
        )
    except READ_ERRORS as error:
        log.warning("table %s was not counted: %s", name, _summarize_error(error))
        return entry._replace(failed=not sampling.data, error=_summarize_error(error))


def write_row_counts(
    spark: SparkSession, entries: Iterable[ManifestEntry], folder: str
) -> None:
    """Write row counts as TSV, one line per table, sorted by table name."""
    counts = sorted({entry.table_name: entry.rows_total for entry in entries}.items())
    counts_df = create_literal_df(
        spark, counts, "table_name string, rows_total bigint"
    ).coalesce(1)
    counts_df.write.csv(f"{folder}/row_counts", sep="\t")


def export_dump(
    source: TableSource,
    tables: Sequence[str],
    output: str,
    *,
    max_rows: int = 100,
    policy: MaskPolicy = DUMP_MASK,
) -> DataFrame:
    """Publish the latest rows of each table as a single dataset of tagged lines."""
    spark = source.spark
    declarations = read_declarations(source, tables)

    def build_dump(name: str) -> DataFrame:
        table = source.read(name)
        key_columns = declarations.keys.get(name) or source.key(name)
        return dump_table(
            name,
            table,
            key_columns,
            max_rows,
            policy,
            declarations.text_blobs.get(name, ()),
        )

    empty_df = create_literal_df(spark, [], DUMP_SCHEMA)
    with new_run(spark, output) as run:
        for start in range(0, max(len(tables), 1), TABLES_PER_PLAN):
            dumps = map(build_dump, tables[start : start + TABLES_PER_PLAN])
            lines = reduce(DataFrame.unionByName, dumps, empty_df)
            lines.write.parquet(f"{run.path}/dump", mode="append")
        return spark.read.schema(DUMP_SCHEMA).parquet(f"{run.path}/dump")


def _failed_entry(table: str, message: str) -> ManifestEntry:
    log.warning("table %s was not exported: %s", table, message)
    return ManifestEntry(table, failed=True, error=message)


def _summarize_error(error: Exception) -> str:
    return " ".join(str(error).splitlines()[:2])


def folder_name(table: str) -> str:
    """Return the table name with path-unsafe characters percent-encoded."""
    return re.sub(r"[^\w$-]", lambda match: f"%{ord(match[0]):02X}", table)
