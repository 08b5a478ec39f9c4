"""Exact deduplication, aggregated in three stages so that no task receives all copies of a text.

1. Duplicates are combined locally within each input batch.
2. Batch representatives are grouped by digest and a salt derived from their input partition.
3. The remaining representatives, at most one per salt, are grouped by digest.

The digest is only used to co-locate texts. Every stage compares the full content, so hash
collisions never merge different texts.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode_outer,
    length,
    sha2,
    size,
    spark_partition_id,
    struct,
    unhex,
)

from lendscope.llm.arrays import slices_by_bytes
from lendscope.llm.corpus import select_with_doc_id, text_or_empty, utf8_text
from lendscope.plans.sizing import get_shuffle_partitions

WHITE_SPACE = " \t\n\v\f\r"

_BATCH_BYTES = 16 * 1024**2
_LOCAL_GROUP_SCHEMA = "content binary, n_chars int, winner long, members array<long>"


def sha256(content: Column) -> Column:
    return unhex(sha2(content, 256))


def exact_duplicate_groups(
    docs: DataFrame,
    ignored_chars: str = WHITE_SPACE,
    salts: int | None = None,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Group texts that are identical after removing the ASCII characters in ``ignored_chars``.

    Returns one row per row of ``docs`` with ``doc_id``, ``keep_id``, ``group_size`` and the
    ``digest`` of the normalized text. The row to keep is the one with the most code points before
    normalization, with ties broken by smallest id. ``salts`` defaults to the number of shuffle
    partitions.

    Null, empty and blank texts are treated as equal. Repeated rows are each counted and get
    identical results. Texts are compared in full regardless of length. Rows with a null id and all
    other columns are ignored, and empty input gives empty output.
    """
    ignored_bytes = ignored_chars.encode("ascii")

    def combine_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices_by_bytes(batch["text"], _BATCH_BYTES):
                yield _group_batch_duplicates(batch[row_slice], ignored_bytes)

    salt = spark_partition_id() % (salts or get_shuffle_partitions(docs))
    sort_key = struct(
        (-col("n_chars")).alias("shortness"), col("winner").alias("doc_id")
    )
    local_groups = (
        select_with_doc_id(docs, length(text_or_empty()).alias("n_chars"), utf8_text())
        .mapInArrow(combine_locally, _LOCAL_GROUP_SCHEMA)
        .withColumns({"digest": digest(col("content")), "salt": salt})
        .repartition("digest", "salt")
    )
    # Both branches over the salted groups reuse the same shuffle files.
    salted_key = ["digest", "salt", "content"]
    members = local_groups.select(
        "digest",
        "salt",
        F.min(sort_key).over(Window.partitionBy(*salted_key)).alias("salt_winner"),
        "members",
    )
    content_window = Window.partitionBy("digest", "content")
    group_results = (
        local_groups.groupBy(*salted_key)
        .agg(F.min(sort_key).alias("salt_winner"), F.sum(size("members")).alias("size"))
        .select(
            struct("digest", "salt", "salt_winner").alias("salted_group"),
            F.min("salt_winner").over(content_window)["doc_id"].alias("keep_id"),
            F.sum("size").over(content_window).alias("group_size"),
        )
    )
    return (
        members.select(
            struct("digest", "salt", "salt_winner").alias("salted_group"), "members"
        )
        .join(group_results, "salted_group")
        .select(
            explode_outer("members").alias("doc_id"),
            "keep_id",
            "group_size",
            "salted_group.digest",
        )
    )


def _group_batch_duplicates(
    batch: pa.RecordBatch, ignored_bytes: bytes
) -> pa.RecordBatch:
    groups: dict[bytes, list[tuple[int, int]]] = {}
    for doc_id, n_chars, text in zip(*batch.columns):
        content = text.as_py().translate(None, ignored_bytes)
        groups.setdefault(content, []).append((-n_chars.as_py(), doc_id.as_py()))
    representatives = [min(rows) for rows in groups.values()]
    return pa.record_batch(
        {
            "content": list(groups),
            "n_chars": pa.array(
                [-neg_length for neg_length, _ in representatives], pa.int32()
            ),
            "winner": [doc_id for _, doc_id in representatives],
            "members": [[doc_id for _, doc_id in rows] for rows in groups.values()],
        }
    )
