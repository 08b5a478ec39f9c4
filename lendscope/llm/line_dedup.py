"""Cross-document line deduplication, using an index that supports inserts and deletes.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased; the index stores 128 bits
of its SHA-256. Exact tables track the reference count of every key. Sharded cuckoo filters hold
only the keys found in two or more documents, so most lines skip the join with the exact tables. A
key is added to its filter when a second document references it and removed when only one remains,
which makes every insertion reversible.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    sort_array,
    when,
    xxhash64,
)

from lendscope.llm.arrays import is_run_start
from lendscope.llm.corpus import (
    ROW_KEY,
    select_with_doc_id,
    select_with_row_key,
    utf8_text,
    row_struct,
)
from lendscope.llm.cuckoo import CuckooFilter
from lendscope.plans.lineage import materialize, materialize_counting
from lendscope.plans.sizing import broadcast_if_small, get_shuffle_partitions
from lendscope.plans.skew import find_heavy_keys, lookup_join, salted_join
from lendscope.sinks.runs import get_latest_run, new_run, write_all
from lendscope.sources.literals import create_literal_df

LINES_PER_SHARD = 500_000

# Each update adds a join to every later read, so the tables are compacted after this many.
MAX_LAYERS = 4

_TABLE_SCHEMAS = {
    "references": "doc_id long, text_hash long, line int, key binary",
    "counts": "key binary, references long, first_id long, last_id long",
    "filters": "shard int, tags binary",
}


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of document lines. Updates return a new index and leave this one valid.

    ``references`` has one row per line whose key has at least ``min_chars`` code points, ``counts``
    one per key, and ``filters`` one per shard. Null and empty texts count as one empty line. Rows
    with the same id are one document, so duplicate rows are not deduplicated against each other.
    Extra columns and rows without an id are ignored, and empty input is a no-op.

    An update writes the filters and a delta layer over the exact tables for the affected keys.
    Small updates scan the exact tables but do not shuffle or rewrite them.
    """

    min_chars: int
    shards: int
    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    line_count: int = 0
    layers: int = 0

    @classmethod
    def empty(cls, spark: SparkSession, shards: int, min_chars: int = 10) -> Self:
        """Create an empty index. It is resharded automatically as it grows."""
        tables = {
            name: create_literal_df(spark, [], schema)
            for name, schema in _TABLE_SCHEMAS.items()
        }
        return cls(min_chars, shards, **tables)

    @classmethod
    def build(cls, docs: DataFrame, min_chars: int = 10) -> Self:
        """Build an index of ``docs``, with the shard count sized to the input."""
        lines_df, (line_count,) = materialize_counting(
            _explode_line_keys(docs, min_chars), lit(True)
        )
        shards = max(
            get_shuffle_partitions(docs), math.ceil(line_count / LINES_PER_SHARD)
        )
        empty_index = cls.empty(docs.sparkSession, shards, min_chars)
        counts_df, filters_df = empty_index._tally(
            lines_df, empty_index.counts.select("*", _was_shared())
        )
        return cls(min_chars, shards, lines_df, counts_df, filters_df, line_count)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest index saved in ``folder``."""
        run = get_latest_run(spark, folder)
        if run is None:
            raise FileNotFoundError(f"no line index was saved in {folder}")
        tables = {
            name: spark.read.schema(schema).parquet(f"{run.path}/{name}")
            for name, schema in _TABLE_SCHEMAS.items()
        }
        return cls(**run.notes, **tables)

    def save(self, folder: str) -> None:
        """Publish the index as a new run in ``folder``, leaving earlier versions unchanged."""
        spark = self.counts.sparkSession
        with new_run(spark, folder) as run:
            write_all(
                spark, {name: getattr(self, name) for name in _TABLE_SCHEMAS}, run.path
            )
            run.notes.update(
                min_chars=self.min_chars, shards=self.shards, line_count=self.line_count
            )

    def insert(self, docs: DataFrame) -> Self:
        """Add documents, skipping ids already indexed. To replace a document, delete it first."""
        ids_df = broadcast_if_small(_materialize_distinct(select_with_doc_id(docs)))
        existing_ids_df = (
            self.references.join(ids_df, "doc_id", "left_semi")
            .select("doc_id")
            .distinct()
        )
        lines_df, (num_inserted,) = materialize_counting(
            _explode_line_keys(docs, self.min_chars).join(
                existing_ids_df, "doc_id", "left_anti"
            ),
            lit(True),
        )
        if not num_inserted:
            return self
        affected_keys_df = _materialize_distinct(lines_df.select("key"))
        previous_df = self._counts_of(affected_keys_df).select("*", _was_shared())
        index = self._holding(
            self.references.unionByName(lines_df), self.line_count + num_inserted
        )
        return index._recounted(affected_keys_df, lines_df, previous_df)

    def delete(self, docs: DataFrame) -> Self:
        """Remove documents by ``doc_id``. The smallest remaining id containing a line keeps it."""
        ids_df = broadcast_if_small(_materialize_distinct(select_with_doc_id(docs)))
        deleted_df, (num_deleted,) = materialize_counting(
            self.references.join(ids_df, "doc_id", "left_semi").select("key"), lit(True)
        )
        if not num_deleted:
            return self
        affected_keys_df = _materialize_distinct(deleted_df)
        previous_df = self._counts_of(affected_keys_df).select("key", _was_shared())
        remaining_df = self.references.join(ids_df, "doc_id", "left_anti")
        lines_df = lookup_join(
            remaining_df, affected_keys_df, ["key"], "left_semi", spread_by="doc_id"
        )
        return self._holding(remaining_df, self.line_count - num_deleted)._recounted(
            affected_keys_df, lines_df, previous_df
        )

    def repeated_lines(self, docs: DataFrame | None = None) -> DataFrame:
        """Return each indexed row that has lines to drop, with their 0-based numbers in ``dropped``.

        If ``docs`` is given, only those documents are looked up; they must already be indexed.
        """
        lines_df = (
            self.references
            if docs is None
            else materialize(_explode_line_keys(docs, self.min_chars))
        )
        hot_keys = find_heavy_keys(lines_df, ["key"], lines_df.count())
        # Hot keys would skew their shards, so they bypass the filters and join the exact table.
        is_hot = hot_keys.holds(["key"])
        candidates_df = (
            self._sharded(lines_df.where(~is_hot))
            .unionByName(self.filters, allowMissingColumns=True)
            .repartition("shard")
            .sortWithinPartitions(
                2 * col("shard") + col("tags").isNull().cast("bigint")
            )
            .mapInArrow(_probe_filters, _TABLE_SCHEMAS["references"])
            .unionByName(lines_df.where(is_hot))
        )
        shared_df = self.counts.where(_is_shared())
        return (
            salted_join(
                candidates_df, shared_df, ["key"], spread_by="doc_id", hot=hot_keys
            )
            .where(col("doc_id") > col("first_id"))
            .groupBy(*ROW_KEY)
            .agg(sort_array(collect_set("line")).alias("dropped"))
        )

    def _counts_of(self, keys_df: DataFrame) -> DataFrame:
        return self.counts.join(broadcast_if_small(keys_df), "key", "left_semi")

    def _holding(self, references: DataFrame, line_count: int) -> Self:
        """Return a copy with new references, resharding with headroom if they exceed capacity."""
        index = replace(self, references=references, line_count=line_count)
        if line_count <= 2 * self.shards * LINES_PER_SHARD:
            return index
        empty_filters_df = self.filters.limit(0)
        index = replace(
            index,
            shards=math.ceil(line_count / LINES_PER_SHARD),
            filters=empty_filters_df,
        )
        inserts_df = self.counts.where(_is_shared()).select(
            "key", lit(False).alias("was_shared")
        )
        return replace(index, filters=index._filters_after(inserts_df))

    def _recounted(
        self, affected_keys_df: DataFrame, lines_df: DataFrame, previous_df: DataFrame
    ) -> Self:
        """Return a copy with the counts and filters updated for the affected keys."""
        updated_df, filters_df = self._tally(lines_df, previous_df)
        unchanged_df = self.counts.join(
            broadcast_if_small(affected_keys_df), "key", "left_anti"
        )
        tables = {
            "references": self.references,
            "counts": unchanged_df.unionByName(updated_df),
        }
        if self.layers < MAX_LAYERS:
            return replace(self, **tables, filters=filters_df, layers=self.layers + 1)
        compacted = {name: materialize(df) for name, df in tables.items()}
        return replace(self, **compacted, filters=filters_df, layers=0)

    def _tally(
        self, lines_df: DataFrame, previous_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Add lines to the previous counts and update filters where a key's shared status changes."""
        id_cols = (col("doc_id").alias(name) for name in ("first_id", "last_id"))
        counts_df = materialize(
            lines_df.select("key", lit(1).alias("references"), *id_cols)
            .unionByName(previous_df, allowMissingColumns=True)
            .groupBy("key")
            .agg(
                F.sum("references").alias("references"),
                F.min("first_id").alias("first_id"),
                F.max("last_id").alias("last_id"),
                (count_if("was_shared") > 0).alias("was_shared"),
            )
        )
        changes = counts_df.where(_is_shared() != col("was_shared")).select(
            "key", "was_shared"
        )
        referenced_df = counts_df.where(col("references") > 0).drop("was_shared")
        return referenced_df, self._filters_after(changes)

    def _filters_after(self, changes: DataFrame) -> DataFrame:
        """Return the filters with each changed key deleted if ``was_shared``, otherwise inserted."""
        return materialize(
            self._sharded(changes)
            .groupBy("shard")
            .cogroup(self.filters.groupBy("shard"))
            .applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"])
        )

    def _sharded(self, rows: DataFrame) -> DataFrame:
        shard = pmod(F.hash("key"), lit(self.shards))
        return rows.withColumns({"shard": shard, "hash": xxhash64("key")})


def dedup_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the document with the smallest id.

    Lines with keys under ``min_chars`` code points, or repeated only within one document, are kept.
    See ``remove_lines`` for the output schema and ``LineIndex`` for edge cases.
    """
    return remove_lines(docs, LineIndex.build(docs, min_chars).repeated_lines())


def remove_lines(docs: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Remove the lines reported by ``LineIndex.repeated_lines`` from documents of any length.

    Returns one row per input row with an id: ``doc_id``, the remaining ``text``, ``n_lines`` before
    removal, ``n_dropped``, and the original input as the struct ``row``. Null text stays null, and
    text with every line removed becomes empty.
    """

    @arrow_udf("binary")
    def drop_lines_udf(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        results = (
            _drop_lines(text.as_py(), line_numbers.as_py())
            for text, line_numbers in zip(texts, dropped)
        )
        return pa.array(results, pa.binary())

    text = col("row.text").cast("string")
    dropped = col("dropped")
    deduped_text = drop_lines_udf(
        when(dropped.isNotNull(), text.cast("binary")), dropped
    ).cast("string")
    num_newlines = octet_length(text) - octet_length(F.replace(text, lit("\n")))
    return (
        select_with_row_key(docs, row_struct())
        .join(duplicates_df, ROW_KEY, "left")
        .select(
            "doc_id",
            coalesce(deduped_text, text).alias("text"),
            (coalesce(num_newlines, lit(0)) + 1).cast("bigint").alias("n_lines"),
            coalesce(array_size(dropped), lit(0)).cast("bigint").alias("n_dropped"),
            "row",
        )
    )


def _is_shared() -> Column:
    return coalesce(col("first_id") < col("last_id"), lit(False))


def _was_shared() -> Column:
    return _is_shared().alias("was_shared")


def _materialize_distinct(rows: DataFrame) -> DataFrame:
    """Materialize the distinct rows so that their size is known."""
    return materialize(rows.distinct())


def _explode_line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    @arrow_udf("array<binary>")
    def line_keys_udf(texts: pa.Array) -> pa.Array:
        lines_per_doc = (text.as_py().lower().split(b"\n") for text in texts)
        keys = (
            [_line_key(line.strip(), min_chars) for line in lines]
            for lines in lines_per_doc
        )
        return pa.array(keys, pa.list_(pa.binary()))

    keys_df = select_with_row_key(docs, line_keys_udf(utf8_text()).alias("keys"))
    return keys_df.select(
        *ROW_KEY, posexplode_outer("keys").alias("line", "key")
    ).dropna()


def _line_key(line: bytes, min_chars: int) -> bytes | None:
    is_long_enough = (
        len(line) >= 4 * min_chars or len(line.decode(errors="replace")) >= min_chars
    )
    return hashlib.sha256(line).digest()[:16] if is_long_enough else None


def _drop_lines(text: bytes | None, line_numbers: list[int] | None) -> bytes | None:
    if text is None:
        return None
    to_drop = set(line_numbers)
    return b"\n".join(
        line for i, line in enumerate(text.split(b"\n")) if i not in to_drop
    )


def _update_filter(
    key: tuple[pa.Scalar, ...], changes: pa.Table, stored: pa.Table
) -> pa.Table:
    hashes = changes["hash"].to_numpy()
    is_delete = changes["was_shared"].to_numpy()
    if len(stored):
        cuckoo = CuckooFilter.from_bytes(stored["tags"][0].as_py())
    else:
        cuckoo = CuckooFilter.sized_for(len(hashes))
    cuckoo.delete(np.sort(hashes[is_delete]))
    cuckoo.insert(np.sort(hashes[~is_delete]))
    return pa.table({"shard": pa.array([key[0]]), "tags": [cuckoo.to_bytes()]})


def _probe_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the lines that match their shard's filter.

    Each filter must precede its shard's lines, which are streamed and need not fit in memory.
    """
    shard = cuckoo = None
    for batch in batches:
        shards = batch["shard"].to_numpy()
        for start, end in pairwise([*np.flatnonzero(is_run_start(shards)), len(batch)]):
            rows = batch[start:end]
            if (tags := rows["tags"][0]).is_valid:
                shard = shards[start]
                cuckoo = CuckooFilter.from_bytes(tags.as_py())
                rows = rows[1:]
            if shards[start] == shard:
                is_candidate = cuckoo.contains(rows["hash"].to_numpy())
                yield rows.drop_columns(["shard", "hash", "tags"]).filter(is_candidate)
