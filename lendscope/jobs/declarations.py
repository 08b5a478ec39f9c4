"""Read key constraints and text BLOB declarations from a source's catalog."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, desc, lit, lower

from lendscope.operators.catalog.model import TABLE, Catalog
from lendscope.operators.catalog.sampling import find_text_blob_columns
from lendscope.operators.catalog.structure import (
    get_foreign_key_definitions,
    primary_keys,
)
from lendscope.operators.profiling.declared_subset import Constraints, ForeignKey
from lendscope.plans.lineage import materialize
from lendscope.plans.ordering import first_per_group
from lendscope.sources.jdbc import Database
from lendscope.sources.literals import create_literal_df
from lendscope.sources.schemas import SCHEMAS, TEXT_BLOBS
from lendscope.sources.system_tables import read_system_rows
from lendscope.sources.tables import TableSource


@dataclass(frozen=True)
class Declarations:
    """Declared column names by table, cased as in the data. Omitted tables have no declarations."""

    text_blobs: Mapping[str, Sequence[str]]
    keys: Mapping[str, Sequence[str]]


def read_declarations(source: TableSource, tables: Sequence[str]) -> Declarations:
    """Read declarations from ``sys_rows``, if present, for tables without a built-in schema.

    Name matching is case-insensitive. If a table appears in several snapshots, the last is used.
    """
    available_tables = source.names()
    unknown_tables = [
        name for name in tables if name in available_tables and name not in SCHEMAS
    ]
    if not unknown_tables or "sys_rows" not in available_tables:
        return Declarations(TEXT_BLOBS, {})

    catalog, resolved_tables = _resolve_catalog_tables(source, unknown_tables)
    blob_names = collect_set("field_name").alias("blobs")
    blobs = find_text_blob_columns(catalog).groupBy(*TABLE).agg(blob_names)
    declarations = resolved_tables.join(blobs, TABLE, "left").join(
        primary_keys(catalog), TABLE, "left"
    )
    text_blobs, keys = dict(TEXT_BLOBS), {}
    for row in declarations.collect():
        column_lookup = {
            name.lower(): name for name in source.read(row.data_table).columns
        }
        text_blobs[row.data_table], keys[row.data_table] = (
            [
                column_lookup[name.lower()]
                for name in names or ()
                if name.lower() in column_lookup
            ]
            for names in (row.blobs, row.pk_columns)
        )
    return Declarations(text_blobs, keys)


def read_constraints(source: TableSource) -> Constraints:
    """Read primary and foreign keys from JDBC metadata or a folder's ``sys_rows``.

    Keys that refer to a table or column missing from the source are skipped.
    """
    tables = source.names()
    if isinstance(source, Database):
        foreign_keys = [
            ForeignKey(name, columns, target, ref_columns)
            for name in tables
            for target, column_pairs in source.foreign_keys(name)
            for columns, ref_columns in [zip(*column_pairs)]
            if target in tables
        ]
        return Constraints(
            {name: tuple(source.key(name)) for name in tables}, foreign_keys
        )
    return (
        _catalog_constraints(source, tables)
        if "sys_rows" in tables
        else Constraints({}, [])
    )


def _catalog_constraints(source: TableSource, tables: Sequence[str]) -> Constraints:
    def resolve_columns(
        table: str | None, columns: Sequence[str | None]
    ) -> tuple[str, ...]:
        column_lookup = (
            {name.lower(): name for name in source.read(table).columns} if table else {}
        )
        resolved_columns = tuple(
            column_lookup.get((name or "").lower()) for name in columns
        )
        return resolved_columns if all(resolved_columns) else ()

    catalog, resolved_tables = _resolve_catalog_tables(source, tables)
    primary_key_rows = resolved_tables.join(primary_keys(catalog), TABLE).collect()
    keys = {
        row.data_table: resolve_columns(row.data_table, row.pk_columns)
        for row in primary_key_rows
    }
    table_lookup = {name.lower(): name for name in tables}
    foreign_keys = set()
    for row in resolved_tables.join(
        get_foreign_key_definitions(catalog), TABLE
    ).collect():
        target = table_lookup.get((row.ref_table or "").lower())
        columns, ref_columns = resolve_columns(
            row.data_table, row.key_columns
        ), resolve_columns(target, row.ref_columns)
        if columns and ref_columns:
            foreign_keys.add(ForeignKey(row.data_table, columns, target, ref_columns))
    return Constraints(keys, sorted(foreign_keys))


def _resolve_catalog_tables(
    source: TableSource, tables: Sequence[str]
) -> tuple[Catalog, DataFrame]:
    """Return the catalog and, for each ``data_table``, its entry in the last snapshot that has it."""
    catalog_rows = read_system_rows(source.read("sys_rows")).withColumn(
        "source_text", lit("")
    )
    catalog = Catalog(materialize(catalog_rows.distinct()))
    requested_tables = create_literal_df(source.spark, zip(tables), "data_table string")
    matched_tables = catalog.user_tables.join(
        requested_tables, lower("table_name") == lower("data_table")
    )
    return catalog, first_per_group(
        matched_tables, ["data_table"], [desc("db_id"), "table_name"]
    )
