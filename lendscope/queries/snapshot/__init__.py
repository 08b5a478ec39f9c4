"""Entry points that sample, copy and profile tables.

Where a function works on any table, ``data_dir`` may be a JDBC URL instead of a folder.
"""

import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, xxhash64

from lendscope.jobs.capture import captured_structure
from lendscope.jobs.database_export import export_database
from lendscope.jobs.declarations import read_declarations
from lendscope.jobs.integrity import check_references
from lendscope.jobs.safe_copies import (
    export_consistent_sample,
    export_declared_sample,
    export_joinable_copy,
    export_scrubbed_copy,
    find_leaked_values,
)
from lendscope.jobs.snapshot import (
    SamplingConfig,
    select_tables,
    export_dump,
    export_snapshot,
)
from lendscope.operators.catalog.structure import get_foreign_key_columns
from lendscope.operators.profiling.coarsening import k_anonymize
from lendscope.operators.profiling.columns import (
    column_named,
    profile_columns,
    get_scalar_fields,
)
from lendscope.operators.profiling.composite_references import (
    discover_composite_references,
)
from lendscope.operators.profiling.content import scan_content
from lendscope.operators.profiling.declared_subset import ForeignKey
from lendscope.operators.profiling.inclusions import (
    discover_references,
    flag_declared_references,
)
from lendscope.operators.profiling.integrity import Reference
from lendscope.operators.profiling.joinable_masks import (
    IDENTIFIER_COLUMNS,
    JoinableMasks,
)
from lendscope.operators.profiling.keys import discover_keys, suggested_key
from lendscope.operators.profiling.masking import (
    DUMP_MASK,
    EXPORT_MASK,
    NO_MASK,
    mask_table,
)
from lendscope.operators.profiling.subset import (
    PRESERVED_REFERENCES,
    OWNERSHIP_REFERENCES,
)
from lendscope.plans.concurrency import map_concurrently
from lendscope.queries.inputs import open_database, open_source, load_system_rows
from lendscope.sinks.csv_files import read_csv, write_csv
from lendscope.sinks.runs import new_run, publish
from lendscope.sources.scratch import create_scratch_folder
from lendscope.sources.tables import TableFolder, TableSource

log = logging.getLogger(__name__)

MASK_KEY_VARIABLE = "LENDSCOPE_MASK_KEY"
TRIAL_KEY = "trial-key"

# Default tables for each job when the source is the lender's own database. For any other source,
# or when given an empty list, the job processes all tables.
DATA_TABLES = tuple(
    "accounts assignments contact_changes debt_lines gateway_messages loans lookups operations"
    " participants persons postings".split()
)
DUMPED_TABLES = tuple(
    "accounts assignments loans operations participants persons postings".split()
)
PROFILED_TABLES = ("postings", "operations", "gateway_messages", "loans", "accounts")
MASKED_TABLES = tuple(
    "persons loans participants assignments contact_changes phones accounts postings".split()
)
TEXT_TABLES = tuple(
    "accounts assignments contact_changes gateway_messages loan_accounts loans lookups operations"
    " persons phones".split()
)
LINKED_TABLES = (*DATA_TABLES, "loan_accounts", "opening_debts", "phones")
UNKEYED_TABLES = tuple(
    "contact_changes debt_lines gateway_messages loan_accounts opening_debts phones".split()
)

# Unmasked attributes that someone who knows a client could use to re-identify them.
QUASI_IDENTIFIERS = ("birth_date", "citizenship", "stay_status")

JOURNAL_COLUMNS = tuple(
    "operation_id parent_id loan_id op_date op_type subtype is_deleted memo".split()
)


def _resolve_table_names(
    source: TableSource,
    requested: Sequence[str] | None,
    defaults: Sequence[str],
    prefix: str = "",
) -> list[str]:
    if requested is None:
        requested = defaults if set(defaults) <= set(source.names()) else ()
    return select_tables(source, requested, prefix)


def _read_selected_tables(
    source: TableSource, requested: Sequence[str] | None, defaults: Sequence[str]
) -> dict[str, DataFrame]:
    return {
        name: source.read(name)
        for name in _resolve_table_names(source, requested, defaults)
    }


def _get_text_blob_columns(source: TableSource, table: str) -> Sequence[str]:
    return read_declarations(source, [table]).text_blobs.get(table, ())


def _select_seed_rows(
    table: DataFrame, seed_ids: Sequence[int], one_in: int
) -> DataFrame:
    return table.where(table[0].isin(*seed_ids) if seed_ids else table[0] % one_in == 0)


def _resolve_mask_secret(key: str | None, output: str | None) -> str:
    secret = key or os.getenv(MASK_KEY_VARIABLE) or TRIAL_KEY
    if output and secret == TRIAL_KEY:
        log.warning(
            "anyone can undo masks made with the trial key; set %s", MASK_KEY_VARIABLE
        )
    return secret


def _build_masks(
    source: TableSource,
    secret: str,
    columns: Sequence[str],
    *,
    free_text: bool,
    quotes: bool,
) -> JoinableMasks:
    """Build joinable masks that also cover identifiers embedded in text if ``quotes`` is set.

    Identifiers are looked up in the whole source, since text may mention a row that is not exported.
    """
    masks = JoinableMasks(secret, columns, in_free_text=free_text)
    return (
        masks.knowing(_read_selected_tables(source, None, TEXT_TABLES))
        if quotes
        else masks
    )


def snapshot_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    tables: Sequence[str] = (),
    max_rows: int = 1000,
    mask: bool = True,
    count_rows: bool = True,
    samples: bool = True,
    by_content: bool = False,
) -> DataFrame:
    """Publish a masked CSV sample and a row count of every table, and return the manifest."""
    source = open_source(spark, data_dir)
    sampling = SamplingConfig(
        max_rows, EXPORT_MASK if mask else NO_MASK, count_rows, samples, by_content
    )
    table_names = select_tables(source, tables)
    return export_snapshot(
        source, table_names, output or create_scratch_folder(spark), sampling
    )


def database_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    tables: Sequence[str] | None = None,
    max_rows: int = 1000,
    mask: bool = True,
    count_rows: bool = True,
    samples: bool = True,
    by_content: bool = False,
    db_id: int = 1,
) -> DataFrame:
    """Publish schema, source code, masked samples and row counts in one run; return the manifest."""
    source = open_source(spark, data_dir)
    manifest = export_database(
        source,
        load_system_rows(source, db_id, None),
        _resolve_table_names(source, tables, DATA_TABLES),
        output or create_scratch_folder(spark),
        SamplingConfig(
            max_rows, EXPORT_MASK if mask else NO_MASK, count_rows, samples, by_content
        ),
    )
    return manifest.drop("sample_folder", "error").withColumnRenamed(
        "table_name", "relation_name"
    )


def freshest_rows_dump(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    tables: Sequence[str] | None = None,
    prefix: str = "",
    max_rows: int = 100,
    mask: bool = True,
) -> DataFrame:
    """Publish the latest rows of each table as masked, tagged lines of text."""
    source = open_source(spark, data_dir)
    return export_dump(
        source,
        _resolve_table_names(source, tables, DUMPED_TABLES, prefix),
        output or create_scratch_folder(spark),
        max_rows=max_rows,
        policy=DUMP_MASK if mask else NO_MASK,
    )


def masked_person_copy(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    table: str = "persons",
) -> DataFrame:
    """Publish a full table with sensitive columns masked by type and blobs rendered as text."""
    source = open_source(spark, data_dir)
    masked_df = mask_table(
        source.read(table), EXPORT_MASK, _get_text_blob_columns(source, table)
    )
    return publish(masked_df, output or create_scratch_folder(spark), "rows")


def coarsened_person_copy(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    table: str = "persons",
    columns: Sequence[str] = QUASI_IDENTIFIERS,
    min_rows: int = 5,
) -> DataFrame:
    """Publish a masked table with quasi-identifiers generalized for k-anonymity (k = ``min_rows``)."""
    source = open_source(spark, data_dir)
    masked_df = mask_table(
        source.read(table), EXPORT_MASK, _get_text_blob_columns(source, table)
    )
    return publish(
        k_anonymize(masked_df, columns, min_rows),
        output or create_scratch_folder(spark),
        "rows",
    )


def operation_csv_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    table: str = "operations",
    columns: Sequence[str] = JOURNAL_COLUMNS,
) -> DataFrame:
    """Publish a full table as CSV, unmasked, and return the rows read back from the files."""
    source = open_source(spark, data_dir)
    selected_df = source.read(table).select(*columns or ["*"])
    export_df = mask_table(selected_df, NO_MASK, _get_text_blob_columns(source, table))
    with new_run(spark, output or create_scratch_folder(spark)) as run:
        write_csv(export_df, f"{run.path}/rows")
        return read_csv(spark, f"{run.path}/rows", export_df.schema)


def database_table_copy(
    spark: SparkSession,
    url: str,
    *,
    output: str | None = None,
    table: str = "LOANS",
    split_by: str | None = None,
    connections: int = 8,
) -> DataFrame:
    """Copy a full table from a JDBC database to Parquet and return the copy."""
    df = open_database(spark, url, connections).read(table, split_by)
    return publish(df, output or create_scratch_folder(spark), "rows")


def column_profile(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] | None = None
) -> DataFrame:
    """Compute row, null and approximate distinct counts for each column of the large tables."""
    return profile_columns(
        _read_selected_tables(open_source(spark, data_dir), tables, PROFILED_TABLES)
    )


def reference_integrity_check(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count referential integrity violations and publish the violating rows for review."""
    return check_references(
        TableFolder(spark, data_dir), output or create_scratch_folder(spark)
    )


def consistent_sample_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    seed_table: str = "loans",
    seeds: Sequence[int] = (),
    one_in: int = 20,
    ownerships: Sequence[str] = tuple(map(str, OWNERSHIP_REFERENCES)),
    references: Sequence[str] = tuple(map(str, PRESERVED_REFERENCES)),
) -> DataFrame:
    """Publish a masked sample of loans with their child rows and all referenced rows.

    Loans are selected by the ids in ``seeds``, or else sampled at a rate of 1 in ``one_in``.
    """
    source = open_source(spark, data_dir)
    return export_consistent_sample(
        source,
        seed_table,
        _select_seed_rows(source.read(seed_table), seeds, one_in),
        output or create_scratch_folder(spark),
        [Reference.parse(text) for text in ownerships],
        [Reference.parse(text) for text in references],
    )


def joinable_masked_copy(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    key: str | None = None,
    tables: Sequence[str] | None = None,
    columns: Sequence[str] = IDENTIFIER_COLUMNS,
    free_text: bool = False,
) -> DataFrame:
    """Publish tables with keyed, join-preserving masks on identifiers; return the masks used."""
    source = open_source(spark, data_dir)
    masks = JoinableMasks(
        _resolve_mask_secret(key, output), columns, in_free_text=free_text
    )
    table_names = _resolve_table_names(source, tables, MASKED_TABLES)
    return export_joinable_copy(
        source, table_names, masks, output or create_scratch_folder(spark)
    )


def scrubbed_masked_copy(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    key: str | None = None,
    tables: Sequence[str] | None = None,
    columns: Sequence[str] = IDENTIFIER_COLUMNS,
) -> DataFrame:
    """Publish a joinable copy that also masks names and numbers embedded in titles and notes."""
    source = open_source(spark, data_dir)
    masks = _build_masks(
        source, _resolve_mask_secret(key, output), columns, free_text=True, quotes=True
    )
    table_names = _resolve_table_names(source, tables, LINKED_TABLES)
    return export_scrubbed_copy(
        source, table_names, masks, output or create_scratch_folder(spark)
    )


def masked_consistent_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    key: str | None = None,
    seeds: Sequence[int] = (),
    one_in: int = 20,
    columns: Sequence[str] = (*IDENTIFIER_COLUMNS, "loan_id"),
    free_text: bool = True,
    quotes: bool = False,
) -> DataFrame:
    """Publish a consistent sample of loans with keyed masks on loan, client and account ids."""
    source = open_source(spark, data_dir)
    masks = _build_masks(
        source,
        _resolve_mask_secret(key, output),
        columns,
        free_text=free_text,
        quotes=quotes,
    )
    loans = _select_seed_rows(source.read("loans"), seeds, one_in)
    output = output or create_scratch_folder(spark)
    return export_consistent_sample(source, "loans", loans, output, masks=masks)


def declared_sample_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    key: str | None = None,
    seed_table: str = "loans",
    where: str | None = None,
    one_in: int = 20,
    columns: Sequence[str] = (),
    free_text: bool = True,
    quotes: bool = False,
    references: Sequence[str] = (),
) -> DataFrame:
    """Publish a masked sample of any database, preserving all declared foreign key constraints."""
    source = open_source(spark, data_dir)
    undeclared_keys = [ForeignKey.parse(text) for text in references]
    masks = _build_masks(
        source,
        _resolve_mask_secret(key, output),
        columns,
        free_text=free_text,
        quotes=quotes,
    )
    hash_columns = (
        column_named(field.name) for field in get_scalar_fields(source.read(seed_table))
    )
    is_seed = expr(where) if where else xxhash64(*hash_columns) % one_in == 0
    output = output or create_scratch_folder(spark)
    return export_declared_sample(
        source, seed_table, is_seed, masks, output, undeclared_keys
    )


def sensitive_content_scan(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] | None = None
) -> DataFrame:
    """Find text columns with identifier-like values and report whether name-based masks cover them."""
    return scan_content(
        _read_selected_tables(open_source(spark, data_dir), tables, TEXT_TABLES)
    )


def quoted_identifier_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] | None = None,
    columns: Sequence[str] = IDENTIFIER_COLUMNS,
) -> DataFrame:
    """Find unmasked columns that leak names or numbers masked in another column."""
    source = open_source(spark, data_dir)
    masks = _build_masks(source, TRIAL_KEY, columns, free_text=False, quotes=True)
    return find_leaked_values(
        source, _read_selected_tables(source, tables, TEXT_TABLES), masks
    )


def reference_discovery(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] | None = None,
    min_percent: int = 90,
) -> DataFrame:
    """Infer foreign keys from column values and flag those declared in the catalog."""
    source = open_source(spark, data_dir)
    references_df = discover_references(
        _read_selected_tables(source, tables, LINKED_TABLES), min_percent
    )
    if isinstance(source, TableFolder) and "sys_rows" not in source.names():
        return references_df.withColumn("is_declared", lit(False))
    catalog = captured_structure(load_system_rows(source, 1, None))
    return flag_declared_references(references_df, get_foreign_key_columns(catalog))


def composite_reference_discovery(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] | None = None,
    parents: Sequence[str] | None = None,
    min_percent: int = 90,
) -> DataFrame:
    """Infer foreign keys that reference the composite keys suggested by ``key_discovery``."""
    source = open_source(spark, data_dir)
    parent_tables = _read_selected_tables(source, parents, UNKEYED_TABLES)
    keys = dict(
        zip(
            parent_tables,
            map_concurrently(spark, suggested_key, parent_tables.values()),
            strict=True,
        )
    )
    candidate_tables = (
        _read_selected_tables(source, tables, LINKED_TABLES) | parent_tables
    )
    return discover_composite_references(spark, candidate_tables, keys, min_percent)


def key_discovery(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] | None = None
) -> DataFrame:
    """Find each table's candidate keys (minimal unique column sets) and suggest a primary key."""
    return discover_keys(
        spark,
        _read_selected_tables(open_source(spark, data_dir), tables, UNKEYED_TABLES),
    )
