import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from lendscope.llm import queries
from lendscope.llm.specs import NEAREST_VECTORS_SQL
from lendscope.llm.top_k import SortedLists, quantize, top_k_inner_products
from tests.llm.corpora import assert_matches_sql, table, drop_null_ids
from tests.support import to_multiset, index_by_key

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(query_rows, candidate_rows, k):
    def filter_valid_rows(rows):
        return [
            row
            for row in drop_null_ids(rows)
            if row[1] is not None and None not in row[1]
        ]

    scores_by_query = {}
    for query_id, query in filter_valid_rows(query_rows):
        for vec_id, vector in filter_valid_rows(candidate_rows):
            score = max(
                -(2**63), min(2**63 - 1, sum(a * b for a, b in zip(query, vector)))
            )
            if vec_id != query_id:
                scores = scores_by_query.setdefault(query_id, {})
                scores[vec_id] = max(score, scores.get(vec_id, score))
    return Counter(
        (query_id, rank, vec_id, scores[vec_id])
        for query_id, scores in scores_by_query.items()
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda id_: (-scores[id_], id_))[:k], 1
        )
    )


def search(spark, query_rows, candidate_rows, *search_args):
    input_dfs = (
        table(spark, rows, VECTORS_SCHEMA) for rows in (query_rows, candidate_rows)
    )
    return to_multiset(top_k_inner_products(*input_dfs, *search_args))


def test_upper_bound_terminates_search_early():
    vectors = np.random.default_rng(0).integers(-1000, 1000, (20_000, 3))
    query = np.array([5, -3, 0])
    ids, scores, num_scored = SortedLists(np.arange(20_000), vectors).search(
        query, -1, 5
    )
    assert ids.tolist() == np.argsort(-vectors @ query, kind="stable")[:5].tolist()
    assert scores.tolist() == (vectors[ids] @ query).tolist()
    assert num_scored < 2500


def test_score_floor_terminates_search_earlier_and_preserves_ties():
    vectors = np.random.default_rng(0).integers(-1000, 1000, (20_000, 2))
    query = np.array([5, -3])
    index = SortedLists(np.arange(20_000), vectors)
    ids, scores, num_scored = index.search(query, -1, 200)
    ids_with_floor, _, num_scored_with_floor = index.search(
        query, -1, 200, floor=int(scores[1])
    )
    assert ids_with_floor.tolist() == ids[scores >= scores[1]].tolist()
    assert num_scored_with_floor < num_scored


@pytest.mark.parametrize("block_values", [100, 100_000])
def test_tie_breaking_is_independent_of_block_size(spark, block_values):
    rng = random.Random(1)
    rows = [(vec_id, [rng.randint(-2, 2) for _ in range(3)]) for vec_id in range(300)]
    assert search(spark, rows[::7], rows, 10, block_values) == reference_top_k(
        rows[::7], rows, 10
    )


@pytest.mark.parametrize("block_values", [5_000, 500_000])
@pytest.mark.parametrize("k", [2, 50])
def test_edge_case_vectors_match_reference(spark, k, block_values):
    rows = [
        (1, None),
        (2, []),
        (3, [1, None]),
        (None, [9, 9]),
        (4, [0, 0]),
        (5, [3, -1]),
    ]
    rows += [
        (5, [3, -1]),
        (6, [1]),
        (6, [-2, 2]),
        (7, [1] * 5000),
        (8, [2**62, -(2**63)]),
    ]
    assert search(spark, rows, rows, k, block_values) == reference_top_k(rows, rows, k)


def test_empty_inputs_return_no_results(spark):
    assert not search(spark, [], [(1, [1])])
    assert not search(spark, [(1, [1])], [])


def test_quantize_floors_values_and_rejects_non_finite_vectors(spark):
    rows = enumerate(
        [[0.5, -0.0001, 3e38], None, [None], [math.nan], [1.0, -math.inf], []]
    )
    vectors = table(spark, rows, "vec_id long, embedding array<float>")
    actual = index_by_key(
        vectors.withColumn("vector", quantize(col("embedding"))), "vec_id", "vector"
    )
    assert actual == {
        0: [512, -1, 2**63 - 1],
        1: None,
        2: None,
        3: None,
        4: None,
        5: [],
    }


def test_sample_embeddings_match_reference_sql(spark, sample_dir):
    result = queries.nearest_vectors(spark, sample_dir)
    assert_matches_sql(result, sample_dir, "embeddings", NEAREST_VECTORS_SQL)
