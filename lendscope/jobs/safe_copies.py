"""Export masked copies for developers and analysts while preserving referential integrity."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, count_if, lit, struct, when

from lendscope.functions.permutations import permuted_id
from lendscope.jobs.declarations import read_constraints, read_declarations
from lendscope.jobs.snapshot import folder_name
from lendscope.operators.profiling.columns import column_named
from lendscope.operators.profiling.declared_subset import (
    ForeignKey,
    normalize_key,
    compute_foreign_key_subset,
)
from lendscope.operators.profiling.integrity import Reference
from lendscope.operators.profiling.joinable_masks import (
    TYPE_ONLY_MASKS,
    JoinableMasks,
    is_permutable,
)
from lendscope.operators.profiling.quotes import LEAK_KEY, count_leaks
from lendscope.operators.profiling.subset import (
    PRESERVED_REFERENCES,
    OWNERSHIP_REFERENCES,
    compute_consistent_subset,
)
from lendscope.plans.concurrency import map_concurrently
from lendscope.plans.lineage import materialize
from lendscope.plans.sieve import sieved
from lendscope.plans.sizing import is_small
from lendscope.plans.skew import find_hot_keys, salted_join
from lendscope.sinks.csv_files import read_csv, write_csv
from lendscope.sinks.runs import new_run, write_parquet
from lendscope.sources.tables import SUFFIX, TableSource

_ROW_KEY = ["table_name", "row_id"]
_INCLUSION_REASONS = ("seed", "owned", "referenced")


def export_consistent_sample(
    source: TableSource,
    seed_table: str,
    seeds: DataFrame,
    output: str,
    ownerships: Sequence[Reference] = OWNERSHIP_REFERENCES,
    references: Sequence[Reference] = PRESERVED_REFERENCES,
    masks: JoinableMasks = TYPE_ONLY_MASKS,
) -> DataFrame:
    """Publish the rows selected by ``compute_consistent_subset`` as a masked CSV folder per table.

    Join keys and columns ending in ``_id`` are unchanged unless ``masks`` permutes them, which it
    must do on both sides of a reference. Returns the published manifest: each sampled ID as
    written, its inclusion reason, and the number of records read back.
    """
    spark = source.spark
    read_table = cache(source.read)
    all_references = [*ownerships, *references]
    tables = sorted(
        {
            seed_table,
            *(name for ref in all_references for name in (ref.table, ref.target)),
        }
    )
    join_keys = {endpoint for ref in all_references for endpoint in (ref[:2], ref[2:])}
    join_keys |= {(name, read_table(name).columns[0]) for name in tables}
    if broken_references := [
        ref
        for ref in all_references
        if masks.permutes(ref.column) != masks.permutes(ref.key)
    ]:
        raise ValueError(f"masking one end only would break {broken_references[0]}")
    subset_ids = materialize(
        compute_consistent_subset(read_table, seed_table, seeds, ownerships, references)
    )
    text_blobs = read_declarations(source, tables).text_blobs

    def export_table(name: str, folder: str) -> DataFrame:
        table = read_table(name)
        path = f"{folder}/data/{folder_name(name)}"
        rows = table.select(
            table[0].cast("bigint").alias("row_id"), struct("*").alias("row")
        )
        ids = subset_ids.where(col("table_name") == name)
        sampled_df = _join_sample_ids(rows, ids, "left_semi").select("row.*")
        key_columns = [
            c
            for c in table.columns
            if (name, c) in join_keys or c.lower().endswith("_id")
        ]
        stored_df = _write_masked(
            sampled_df, masks, key_columns, text_blobs.get(name, ()), path
        )
        return stored_df.select(lit(name), stored_df[0].cast("bigint")).toDF(*_ROW_KEY)

    with new_run(spark, output) as run:
        written_ids = map_concurrently(
            spark, lambda name: export_table(name, run.path), tables
        )
        counts = reduce(DataFrame.union, written_ids).groupBy(_ROW_KEY).count()
        permuted_tables = [
            name for name in tables if masks.permutes(read_table(name).columns[0])
        ]
        masked_id = when(
            subset_ids.table_name.isin(permuted_tables),
            permuted_id(subset_ids.row_id, masks.secret),
        )
        masked_subset_ids = subset_ids.withColumn(
            "row_id", coalesce(masked_id, "row_id")
        )
        manifest = masked_subset_ids.join(counts, _ROW_KEY).withColumnRenamed(
            "count", "rows_written"
        )
        return write_parquet(manifest, f"{run.path}/manifest")


def export_declared_sample(
    source: TableSource,
    seed_table: str,
    is_seed: Column,
    masks: JoinableMasks,
    output: str,
    extra_foreign_keys: Sequence[ForeignKey] = (),
) -> DataFrame:
    """Publish the rows selected by ``compute_foreign_key_subset`` as a masked CSV folder per table.

    ``extra_foreign_keys`` are treated as if the source had declared them.

    Key columns are never redacted. Sensitive integer or string keys are permuted along with all
    columns linked to them by foreign keys, preserving uniqueness and referential integrity. Returns
    the published manifest: each sampled table's row counts by inclusion reason and the number of
    records read back.
    """
    spark, read_table, constraints = (
        source.spark,
        cache(source.read),
        read_constraints(source),
    )
    foreign_keys = list(dict.fromkeys([*constraints.foreign_keys, *extra_foreign_keys]))
    constraints = replace(constraints, foreign_keys=foreign_keys)
    tables = {}
    for name in constraints.tables_around(seed_table):
        normalized_keys = {
            column: normalize_key(read_table(name), column)
            for column in constraints.key_columns(name)
        }
        tables[name] = read_table(name).withColumns(normalized_keys)
    sensitive_keys = {
        column
        for name, table in tables.items()
        for column in constraints.key_columns(name)
        if masks.policy.is_sensitive(column) and is_permutable(table.schema[column])
    }
    masks = replace(
        masks, columns=constraints.linked_with({*masks.columns, *sensitive_keys})
    )
    seeds = read_table(seed_table).where(is_seed)
    subset_ids = materialize(
        compute_foreign_key_subset(read_table, constraints, seed_table, seeds)
    )
    text_blobs = read_declarations(source, list(tables)).text_blobs

    def export_table(name: str, folder: str) -> DataFrame:
        table = tables[name]
        path = f"{folder}/data/{folder_name(name)}"
        rows = table.select(constraints.row_id(name, table), struct("*")).toDF(
            "row_id", "row"
        )
        ids = subset_ids.where(col("table_name") == name)
        sampled_df = _join_sample_ids(rows, ids, "inner")
        key_columns = constraints.key_columns(name)
        blobs = text_blobs.get(name, ())
        stored_df = _write_masked(
            sampled_df.select("row.*"), masks, key_columns, blobs, path
        )
        written_markers = stored_df.select(lit(name), lit("written"))
        return sampled_df.select("table_name", "reason").union(written_markers)

    reason_by_column = {f"{reason}_rows": reason for reason in _INCLUSION_REASONS} | {
        "rows_written": "written"
    }
    count_exprs = (
        count_if(col("reason") == reason).alias(name)
        for name, reason in reason_by_column.items()
    )
    with new_run(spark, output) as run:
        reason_dfs = map_concurrently(
            spark, lambda name: export_table(name, run.path), tables
        )
        manifest = (
            reduce(DataFrame.union, reason_dfs).groupBy("table_name").agg(*count_exprs)
        )
        return write_parquet(manifest, f"{run.path}/manifest")


def export_joinable_copy(
    source: TableSource, tables: Sequence[str], masks: JoinableMasks, output: str
) -> DataFrame:
    """Publish full masked tables to a folder that other jobs can read; return ``masks.pairs``.

    Neither the secret nor the original-to-masked value pairs are written.
    """
    source_dfs = {name: source.read(name) for name in tables}
    return masks.pairs(source_dfs, _publish_copies(source, source_dfs, masks, output))


def find_leaked_values(
    source: TableSource, tables: Mapping[str, DataFrame], masks: JoinableMasks
) -> DataFrame:
    """Count leaks of the sensitive values in ``masks.known`` in source tables or their copies."""
    if masks.known is None:
        raise ValueError("these masks know no values to look for")
    text_blobs = read_declarations(source, list(tables)).text_blobs

    def select_readable_text(name: str) -> DataFrame:
        columns = masks.readable_texts(source.read(name), text_blobs.get(name, ()))
        return tables[name].select(*map(column_named, columns))

    return count_leaks(
        {name: select_readable_text(name) for name in tables}, masks.known
    )


def export_scrubbed_copy(
    source: TableSource, tables: Sequence[str], masks: JoinableMasks, output: str
) -> DataFrame:
    """Publish full masked tables scrubbed of ``masks.known`` values; return the source leak counts.

    ``remaining_rows`` is the leak count in the written files. It is nonzero if a masked value
    collides with another known value, or a leaked value uses an alphabet that is not masked.
    """
    source_dfs = {name: source.read(name) for name in tables}
    leaks_before = find_leaked_values(source, source_dfs, masks)
    leaks_after = find_leaked_values(
        source, _publish_copies(source, source_dfs, masks, output), masks
    )
    remaining_leaks = leaks_after.select(
        *LEAK_KEY, col("quoting_rows").alias("remaining_rows")
    )
    return leaks_before.join(remaining_leaks, LEAK_KEY, "left").fillna(
        {"remaining_rows": 0}
    )


def _publish_copies(
    source: TableSource,
    source_dfs: Mapping[str, DataFrame],
    masks: JoinableMasks,
    output: str,
) -> dict[str, DataFrame]:
    spark = source.spark
    text_blobs = read_declarations(source, list(source_dfs)).text_blobs

    def export_table(name: str, folder: str) -> DataFrame:
        masked_df = masks.copy(source_dfs[name], text_blobs.get(name, ()))
        return write_parquet(masked_df, f"{folder}/{folder_name(name)}{SUFFIX}")

    with new_run(spark, output) as run:
        stored_dfs = map_concurrently(
            spark, lambda name: export_table(name, run.path), source_dfs
        )
    return dict(zip(source_dfs, stored_dfs, strict=True))


def _join_sample_ids(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join table rows to the sampled IDs, keeping the shuffle close to the size of the sample."""
    if is_small(ids):
        return rows.join(broadcast(ids), "row_id", how)
    candidate_rows = sieved(rows, ids, "row_id", ids.count())
    hot_keys = find_hot_keys(rows, ["row_id"])
    return salted_join(
        candidate_rows, ids, ["row_id"], how, spread_by="row", hot=hot_keys
    )


def _write_masked(
    rows: DataFrame,
    masks: JoinableMasks,
    key_columns: Collection[str],
    text_blobs: Collection[str],
    path: str,
) -> DataFrame:
    """Write masked rows as CSV and read them back. ``key_columns`` are masked only if permuted."""
    policy = replace(
        masks.policy, never=(*masks.policy.never, *map(str.lower, key_columns))
    )
    masked_df = replace(masks, policy=policy).copy(rows, text_blobs)
    write_csv(masked_df, path)
    return read_csv(rows.sparkSession, path, masked_df.schema)
