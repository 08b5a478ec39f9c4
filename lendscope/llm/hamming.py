"""Link 64-bit fingerprints within a Hamming distance by probing an index and verifying candidates."""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    first,
    get,
    lit,
    pmod,
    sequence,
    split,
    when,
    xxhash64,
)

from lendscope.llm.pigeonhole import (
    BITS,
    PARTITION_SHIFT,
    ProbePlanner,
    bit_matrix,
    flip_masks,
    group_correlated_bits,
    histograms,
)
from lendscope.plans.lineage import materialize, materialize_counting
from lendscope.plans.sizing import get_shuffle_partitions
from lendscope.plans.skew import find_heavy_keys, lookup_join, salted_join

# Fingerprints that share a key are verified in tiles of about this many per side.
TILE_SIDE = 2048

# Target number of probe fingerprints and index keys per lookup task.
SHARD_PROBES = 1_000_000
SHARD_KEYS = 500_000

_MAX_BUFFERED_PAIRS = 500_000


def spanning_links(
    fingerprints: DataFrame, count: int, max_distance: int, bit_partitions: int
) -> DataFrame:
    """Return ``(src, dst)`` edges that connect fingerprints within ``max_distance`` bits.

    The edges have exactly the same connected components as the full set of matching pairs.
    ``fingerprints`` must be a materialized column of ``count`` distinct values. A dense cluster
    yields about one edge per member per task, rather than one per pair.
    """
    if not 2 <= bit_partitions <= BITS or max_distance < 0:
        raise ValueError("need 2 to 64 partitions and a distance of at least 0")
    if not count:
        return fingerprints.select("fingerprint", "fingerprint").toDF("src", "dst")
    planner = plan_probes(fingerprints, count, max_distance, bit_partitions)
    index, (entry_count,) = materialize_counting(
        _build_index(fingerprints, planner), lit(True)
    )
    num_shards = max(
        count // SHARD_KEYS, get_shuffle_partitions(index) // (2 * bit_partitions)
    )
    shard_bits = min(num_shards.bit_length(), BITS // bit_partitions)
    probes = _find_candidate_keys(
        index, shard_bits, math.ceil(BITS / bit_partitions), max_distance
    )
    hits, (hit_count,) = materialize_counting(probes, lit(True))
    members = index.select("key", "fingerprint", lit(False))
    probes_and_members = hits.withColumn("is_probe", lit(True)).union(members)
    tiles = _build_tiles(probes_and_members, hit_count + entry_count)
    return tiles.mapInArrow(
        partial(_verify_candidates, max_distance), "src long, dst long"
    )


def plan_probes(
    fingerprints: DataFrame, count: int, max_distance: int, bit_partitions: int
) -> ProbePlanner:
    """Partition the bits and build a value histogram for each partition over all fingerprints."""

    def count_cooccurrences(bits: np.ndarray) -> np.ndarray:
        return bits.T.astype(float) @ bits

    cooccurrences = _sum_batch_counts(fingerprints, count_cooccurrences)
    groups = group_correlated_bits(cooccurrences, count, bit_partitions)
    counts = _sum_batch_counts(fingerprints, partial(histograms, groups=groups))
    return ProbePlanner(groups, counts, max_distance)


def _sum_batch_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the results of ``count_fn`` over all batches. Their shape must not depend on the data."""
    zeros = count_fn(np.zeros((0, BITS), np.uint8))

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_counts = (
            count_fn(bit_matrix(batch["fingerprint"].to_numpy())) for batch in batches
        )
        counts = sum(batch_counts, zeros).ravel().astype(np.int64)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = fingerprints.mapInArrow(aggregate_batches, "cell long, count long")
    cell, count = partial_counts.groupBy("cell").sum("count").toArrow().columns
    total = zeros.copy()
    total.flat[cell.to_numpy()] = count.to_numpy()
    return total


def _build_index(fingerprints: DataFrame, planner: ProbePlanner) -> DataFrame:
    """Return one row per fingerprint and bit partition, with its ``key`` and ``threshold``."""

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for keys, thresholds in zip(
                planner.keys(values), planner.thresholds(values)
            ):
                yield pa.record_batch(
                    {"key": keys, "fingerprint": values, "threshold": thresholds}
                )

    return fingerprints.mapInArrow(
        index_batches, "key long, fingerprint long, threshold long"
    )


def _find_candidate_keys(
    index: DataFrame, shard_bits: int, key_bits: int, max_distance: int
) -> DataFrame:
    """Find keys within each fingerprint's thresholds that may hold a smaller matching fingerprint.

    The index is sharded by the low bits of its keys. Each fingerprint is replicated once to every
    shard within its threshold and the remaining bits are flipped locally, so most probes never
    become rows. Oversized shards are split across a grid of tasks.
    """
    key = col("key")
    is_probe = col("varying").isNull()
    threshold = col("threshold")
    mask = col("flip")
    shard_masks = [
        flip_masks(shard_bits, distance) for distance in range(max_distance + 1)
    ]
    num_masks = get(lit(list(accumulate(map(len, shard_masks)))), threshold.cast("int"))
    probes = (
        index.where(threshold >= 0)
        .withColumn(
            "flip",
            explode(
                F.slice(_long_array_literal(np.concatenate(shard_masks)), 1, num_masks)
            ),
        )
        .withColumns(
            {"key": key.bitwiseXOR(mask), "threshold": threshold - bit_count(mask)}
        )
        .drop("flip")
    )
    summaries = index.groupBy("key").agg(
        F.min("fingerprint").alias("fingerprint"),
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying"),
    )
    shard = key.bitwiseAND(-1 << PARTITION_SHIFT | (1 << shard_bits) - 1)
    probes_and_keys = probes.unionByName(materialize(summaries), True).withColumn(
        "shard", shard
    )
    grid_sizes = probes_and_keys.groupBy("shard").agg(
        ceil(count_if(is_probe) / SHARD_PROBES).alias("rows"),
        ceil(count_if(~is_probe) / SHARD_KEYS).alias("columns"),
    )
    grid_sizes = materialize(grid_sizes.where(col("rows") * col("columns") > 0))

    def hash_or_replicate(is_hashed: Column, count: str) -> Column:
        bucket = array(pmod(xxhash64("fingerprint"), count))
        return explode(
            when(is_hashed, bucket).otherwise(sequence(lit(0), col(count) - 1))
        )

    def probe_cell(cell: pa.Table) -> pa.Table:
        return _probe_shard(cell, shard_bits, key_bits, max_distance)

    return (
        lookup_join(probes_and_keys, grid_sizes, ["shard"], spread_by="fingerprint")
        .withColumn("row", hash_or_replicate(is_probe, "rows"))
        .withColumn("column", hash_or_replicate(~is_probe, "columns"))
        .drop("rows", "columns")
        .groupBy("shard", "row", "column")
        .applyInArrow(probe_cell, "key long, fingerprint long")
    )


def _probe_shard(
    cell: pa.Table, shard_bits: int, key_bits: int, max_distance: int
) -> pa.Table:
    """Return the candidate ``(key, fingerprint)`` pairs in one grid cell of a shard.

    Keys are pruned using the bits on which all their members agree, which give a lower bound on
    the distance to any member.
    """
    summaries = cell.filter(cell["varying"].is_valid()).sort_by("key")
    probes = cell.filter(cell["varying"].is_null()).sort_by("key")
    index_keys, min_values, varying_bits = (
        summaries[c].to_numpy() for c in ("key", "fingerprint", "varying")
    )
    candidates = [np.empty((2, 0), np.int64)]
    for distance in range(max_distance + 1 if len(index_keys) else 0):
        probes = probes.filter(probes["threshold"].to_numpy() >= distance)
        if not len(probes):
            break
        probe_keys = probes["key"].to_numpy()
        probe_values = probes["fingerprint"].to_numpy()
        for mask in flip_masks(key_bits - shard_bits, distance) << shard_bits:
            idx = np.searchsorted(index_keys, probe_keys ^ mask).clip(
                max=len(index_keys) - 1
            )
            is_hit = index_keys[idx] == probe_keys ^ mask
            idx, hits = idx[is_hit], probe_values[is_hit]
            diff_bits = ((hits ^ min_values[idx]) & ~varying_bits[idx]).view(np.uint64)
            is_candidate = (min_values[idx] < hits) & (
                np.bitwise_count(diff_bits) <= max_distance
            )
            candidates.append(np.stack([index_keys[idx], hits])[:, is_candidate])
    return pa.table(list(np.hstack(candidates)), names=["key", "fingerprint"])


def _long_array_literal(values: np.ndarray) -> Column:
    """Build a constant ``array<bigint>`` of any length from a single string literal."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _build_tiles(probes_and_members: DataFrame, count: int) -> DataFrame:
    """Tile each probed key's ``probes`` and ``members`` into lists of up to about ``TILE_SIDE``."""
    is_probe = col("is_probe")
    fingerprints = col("fingerprints")

    def col_by_side(probe_col: str, member_col: str) -> Column:
        return when(is_probe, col(probe_col)).otherwise(col(member_col))

    grid_sizes = (
        probes_and_members.groupBy("key")
        .agg(*(ceil(count_if(side) / TILE_SIDE) for side in (is_probe, ~is_probe)))
        .toDF("key", "rows", "columns")
        .where(col("rows") > 0)
    )
    hot_keys = find_heavy_keys(probes_and_members, ["key"], count)
    bucket = pmod(xxhash64("fingerprint"), col_by_side("rows", "columns")).alias("own")
    return (
        salted_join(
            probes_and_members,
            grid_sizes,
            ["key"],
            spread_by="fingerprint",
            hot=hot_keys,
        )
        .groupBy("key", "rows", "columns", "is_probe", bucket)
        .agg(collect_list("fingerprint").alias("fingerprints"))
        .withColumn(
            "other", explode(sequence(lit(0), col_by_side("columns", "rows") - 1))
        )
        .groupBy("key", col_by_side("own", "other"), col_by_side("other", "own"))
        .agg(
            first(when(is_probe, fingerprints), ignorenulls=True).alias("probes"),
            first(when(~is_probe, fingerprints), ignorenulls=True).alias("members"),
        )
        .select("probes", "members")
    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pairs, buffer_size = [], 0
    for batch in batches:
        for tile in zip(batch["probes"], batch["members"]):
            probes, members = (side.values.to_numpy() for side in tile)
            distances = np.bitwise_count((probes[:, None] ^ members).view(np.uint64))
            rows, columns = _spanning_edges(distances <= max_distance)
            pairs.append(np.stack([probes[rows], members[columns]]))
            buffer_size += len(rows) + 1
            if buffer_size > _MAX_BUFFERED_PAIRS:
                yield _to_star_edges(np.hstack(pairs))
                pairs, buffer_size = [], 0
    if pairs:
        yield _to_star_edges(np.hstack(pairs))


def _spanning_edges(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse subset of a tile's edges that preserves its connected components.

    For a dense tile, keep the first edge of each row and column, plus the edges between the
    resulting trees.
    """
    height, width = adjacency.shape
    if np.count_nonzero(adjacency) <= height + width:
        return np.nonzero(adjacency)
    rows = np.append(np.arange(height), adjacency.argmax(axis=0))
    columns = np.append(adjacency.argmax(axis=1), np.arange(width))
    rows, columns = np.stack([rows, columns])[:, adjacency[rows, columns]]
    roots = _component_roots(np.stack([rows, height + columns]), height + width)
    keep_mask = adjacency & (roots[:height, None] != roots[height:])
    keep_mask[rows, columns] = True
    return np.nonzero(keep_mask)


def _to_star_edges(pairs: np.ndarray) -> pa.RecordBatch:
    """Replace pairs with one edge from each node to the smallest node in its component."""
    nodes, node_idx = np.unique(pairs.ravel(), return_inverse=True)
    roots = nodes[_component_roots(node_idx.reshape(pairs.shape), len(nodes))]
    return pa.record_batch({"src": nodes[nodes != roots], "dst": roots[nodes != roots]})


def _component_roots(edges: np.ndarray, count: int) -> np.ndarray:
    """Label each of ``count`` nodes with the smallest node in its component. ``edges`` is 2 x N."""
    roots = np.arange(count)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots
