"""Exact inner-product search with the threshold algorithm (Fagin, Lotem and Naor, 2001).

Queries and candidates are hash-partitioned into blocks. For each pair of blocks, the candidates are
sorted once per dimension, and each query scans those lists until no unseen candidate can enter its
top k. Candidate blocks are searched in passes of increasing size, with each query's current k-th
score as a lower bound. As a result, later scans terminate earlier, and the number of partial
results to merge grows with the number of passes rather than the number of blocks.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from lendscope.plans.lineage import materialize
from lendscope.plans.ordering import top_n_per_group
from lendscope.plans.sizing import get_shuffle_partitions

_INT64_INFO = np.iinfo(np.int64)
_INITIAL_DEPTH = 4
_MIN_QUERIES_PER_BLOCK = 8

# The first pass searches one block per task; each later pass multiplies the total searched by this.
_GROWTH_FACTOR = 8


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Quantize components to ``floor(scale * x)``; return null if any is null, infinite or NaN."""
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(
        is_finite, transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block_values: int = 500_000
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. A query never matches its own id, and
    ties are broken by the smaller ``vec_id``. Each block holds about ``block_values`` components.

    Rows with a null id, vector or component are dropped. Shorter vectors, including empty ones, are
    zero-padded. Duplicate ids count once, with their highest score. Scores are clamped to the
    int64 range. Extra columns are ignored; if either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    (query_count, query_values), (_, candidate_values) = _count_rows_and_values(
        queries
    ), _count_rows_and_values(candidates)
    candidate_block_count = math.ceil(candidate_values / block_values)
    candidates = candidates.withColumn("column", _assign_block(candidate_block_count))

    def search_blocks(queries_df: DataFrame, blocks: range) -> DataFrame:
        min_query_blocks = min(
            get_shuffle_partitions(queries_df) // len(blocks),
            query_count // _MIN_QUERIES_PER_BLOCK,
        )
        query_block_count = max(
            min_query_blocks, math.ceil(query_values / block_values)
        )
        pass_candidates_df = candidates.where(
            col("column").between(blocks[0], blocks[-1])
        )
        return (
            queries_df.withColumns(
                {
                    "row": _assign_block(query_block_count),
                    "column": _explode_blocks(blocks),
                }
            )
            .groupBy("row", "column")
            .cogroup(
                pass_candidates_df.withColumn(
                    "row", _explode_blocks(range(query_block_count))
                ).groupBy("row", "column")
            )
            .applyInArrow(
                partial(_search_block, k), "query_id long, vec_id long, score long"
            )
        )

    def rank_top_k(matches_df: DataFrame) -> DataFrame:
        return top_n_per_group(matches_df, ["query_id"], [desc("score"), "vec_id"], k)

    blocks = range(min(candidate_block_count, get_shuffle_partitions(queries)))
    top_k_df = rank_top_k(
        search_blocks(queries.withColumn("floor", lit(None).cast("bigint")), blocks)
    )
    while blocks := range(
        blocks.stop, min(candidate_block_count, _GROWTH_FACTOR * blocks.stop)
    ):
        top_k_df = materialize(top_k_df)
        kth_scores_df = (
            top_k_df.where(col("place") == k)
            .select("query_id", "score")
            .toDF("vec_id", "floor")
        )
        new_matches_df = search_blocks(
            queries.join(kth_scores_df, "vec_id", "left"), blocks
        )
        top_k_df = rank_top_k(top_k_df.drop("place").union(new_matches_df))
    return top_k_df.select("query_id", col("place").alias("rank"), "vec_id", "score")


class SortedLists:
    """A block of vectors with row indices sorted descending and ascending on each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        ascending = np.argsort(vectors.T, axis=1)
        self.lists = np.vstack([ascending[:, ::-1], ascending])

    def search(
        self, query: np.ndarray, query_id: int, k: int, floor: int = _INT64_INFO.min
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top-k ids scoring at least ``floor``, their scores and the count scored."""
        # Negative weights scan in ascending order. An all-zero query scans one arbitrary list.
        dimensions = np.flatnonzero(query) if query.any() else np.array([0])
        weights = query[dimensions]
        list_idx = dimensions + len(query) * (weights < 0)
        is_unseen = self.ids != query_id
        ids = scores = np.empty(0, np.int64)
        previous_depth = 0
        depth = _INITIAL_DEPTH
        scored_count = 0
        while is_unseen.any():
            scanned_rows = self.lists[list_idx, previous_depth:depth]
            is_scanned = np.zeros(len(is_unseen), bool)
            is_scanned[scanned_rows] = True
            new_rows = np.flatnonzero(is_scanned & is_unseen)
            is_unseen[new_rows] = False
            scored_count += len(new_rows)
            ids, scores = _select_top_k(
                np.concatenate([ids, self.ids[new_rows]]),
                np.concatenate([scores, _to_int64(self.vectors[new_rows] @ query)]),
                k,
            )
            # Compare strictly: an unseen vector tied with the k-th score could still win on id.
            upper_bound = max(
                self.vectors[scanned_rows[:, -1], dimensions] @ weights, _INT64_INFO.min
            )
            if upper_bound < floor or (len(ids) == k and upper_bound < int(scores[-1])):
                break
            previous_depth, depth = depth, 4 * depth
        return ids[scores >= floor], scores[scores >= floor], scored_count


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
    return df.where(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _count_rows_and_values(df: DataFrame) -> tuple[int, int]:
    count, width = df.agg(F.count("*"), F.max(size("vector"))).first()
    return count, max(1, count * (width or 1))


def _assign_block(block_count: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(block_count)).cast("int")


def _explode_blocks(blocks: range) -> Column:
    return explode(sequence(lit(blocks[0]), lit(blocks[-1])))


def _search_block(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    lengths = [
        pc.list_value_length(table["vector"]).to_numpy()
        for table in (queries, candidates)
    ]
    width = int(np.concatenate(lengths).max(initial=1))
    query_matrix = _to_padded_matrix(queries, lengths[0], width)
    candidate_matrix = _to_padded_matrix(candidates, lengths[1], width)
    if (
        _max_abs_value(query_matrix) * _max_abs_value(candidate_matrix) * width
        > _INT64_INFO.max
    ):
        query_matrix = query_matrix.astype(object)
    sorted_lists = SortedLists(candidates["vec_id"].to_numpy(), candidate_matrix)
    empty_result = np.empty((2, 0), np.int64)
    results = {}
    score_floors = queries["floor"].fill_null(_INT64_INFO.min).to_pylist()
    for query_id, query, floor in zip(
        queries["vec_id"].to_pylist(), query_matrix, score_floors
    ):
        ids, scores, _ = sorted_lists.search(query, query_id, k, floor)
        results[query_id] = _select_top_k(
            *np.hstack([results.get(query_id, empty_result), [ids, scores]]), k
        )
    ids, scores = np.hstack([empty_result, *results.values()])
    query_ids = [
        query_id for query_id, (matched_ids, _) in results.items() for _ in matched_ids
    ]
    return pa.table(
        {"query_id": pa.array(query_ids, pa.int64()), "vec_id": ids, "score": scores}
    )


def _to_padded_matrix(table: pa.Table, lengths: np.ndarray, width: int) -> np.ndarray:
    matrix = np.zeros((len(table), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return matrix


def _max_abs_value(matrix: np.ndarray) -> int:
    return max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))


def _to_int64(scores: np.ndarray) -> np.ndarray:
    if scores.dtype == object:
        return scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
    return scores


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` distinct ids and their scores, in descending score order."""
    if len(ids) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        if len(set(ids[meets_cutoff].tolist())) >= k:
            ids = ids[meets_cutoff]
            scores = scores[meets_cutoff]
    order = np.lexsort((ids, ~scores))
    _, first_idx = np.unique(ids[order], return_index=True)
    order = order[np.sort(first_idx)[:k]]
    return ids[order], scores[order]
