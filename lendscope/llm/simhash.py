"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from lendscope.llm.corpus import (
    ROW_KEY,
    select_with_row_key,
    deduplicate_by_key,
    utf8_text,
    row_struct,
)
from lendscope.llm.hamming import spanning_links
from lendscope.llm.pigeonhole import BITS, bit_matrix, cheapest_partitions
from lendscope.plans.graphs import connected_components
from lendscope.plans.lineage import materialize_counting
from lendscope.plans.skew import find_heavy_keys, salted_join

SEED = 42

# Process shingles in batches small enough that the 16-bit counters cannot overflow.
_SHINGLE_BATCH_SIZE = 60_000


def simhash(text_bytes: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a non-null binary text column, as a signed long.

    Text is split on ASCII whitespace and only A-Z is lowercased. A bit is set if it is set in the
    XXH64 hash of more than half the shingles. A text with fewer than ``shingle_words`` words is a
    single shingle, and a text with no words hashes to 0.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return compute_fingerprints(text_bytes)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    partitions: int | None = None,
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns one row per input row with ``doc_id``, ``text_hash``, ``fingerprint`` and
    ``component_id``, the smallest id in its group. ``partitions`` is the number of bit partitions:
    fewer means more probes but fewer false-positive candidates. It does not affect the result and
    by default is chosen from the number of distinct fingerprints.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Duplicate rows
    get identical results. Texts are never truncated. Rows with a null id and extra columns are
    ignored. Empty input gives empty output.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    fingerprint = simhash(utf8_text(), shingle_words).alias("fingerprint")
    rows, (row_count,) = materialize_counting(
        select_with_row_key(docs, fingerprint), lit(True)
    )
    distinct, (distinct_count,) = materialize_counting(
        rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), lit(True)
    )
    if partitions is None:
        partitions = cheapest_partitions(distinct_count, max_distance)
    edges = spanning_links(
        distinct.select("fingerprint"), distinct_count, max_distance, partitions
    )
    labels = connected_components(edges.withColumn("graph", lit(0)))
    labelled = distinct.join(labels, col("fingerprint") == col("node"), "left").select(
        "fingerprint",
        "first_id",
        coalesce("component", "fingerprint").alias("component"),
    )
    group_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    hot_components = find_heavy_keys(labels, ["component"], distinct_count)
    groups = salted_join(
        labelled, group_ids, ["component"], spread_by="fingerprint", hot=hot_components
    )
    hot_fingerprints = find_heavy_keys(rows, ["fingerprint"], row_count)
    return salted_join(
        rows, groups, ["fingerprint"], spread_by="doc_id", hot=hot_fingerprints
    ).select(*ROW_KEY, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    See ``group_near_duplicates`` for edge cases. Rows with the same id and text are deduplicated
    by keeping the one with the lowest hash over all columns, so the result is deterministic.
    """
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    canonical_docs = groups.where(col("doc_id") == col("component_id"))
    retained = select_with_row_key(docs, row_struct()).join(
        canonical_docs, ROW_KEY, "left_semi"
    )
    return deduplicate_by_key(retained, ROW_KEY).select("row.*")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED))
    hashes = np.fromiter(hashes, np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bit_counts += bit_matrix(hashes[start : start + _SHINGLE_BATCH_SIZE]).sum(
            0, dtype=np.uint16
        )
    return (
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8").item()
    )
