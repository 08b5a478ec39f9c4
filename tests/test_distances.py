"""Tests for shortest paths computed by path doubling, checked against a pure-Python search."""

import random
from unittest.mock import Mock

import pytest

from lendscope.plans import distances, reachability
from lendscope.sources.literals import create_literal_df
from tests import test_plans as plain
from tests.support import assert_rows


def assert_all_distances(spark, edges):
    result = distances.try_all_pairs_distances(
        create_literal_df(spark, edges, plain.EDGES_SCHEMA), 100
    )
    expected = plain.distances(edges)
    assert_rows(
        result,
        *((*src, dst, n) for src in expected for (_, dst), n in expected[src].items())
    )


def test_distances_with_cycles_self_loops_chains_and_duplicate_edges(spark):
    rng = random.Random(3)
    sparse = [(0, rng.randrange(80), rng.randrange(80)) for _ in range(100)]
    cycles = [(size, n, (n + 1) % size) for size in range(1, 10) for n in range(size)]
    chain = [(10, n, n + 1) for n in range(33)]
    assert_all_distances(spark, sparse + sparse[:10] + cycles + chain)


def test_empty_graph_returns_no_distances(spark):
    assert_all_distances(spark, [])


def test_hub_node_is_salted_as_hot_join_key(spark, as_if_large, monkeypatch):
    salted_join_spy = Mock(wraps=distances.salted_join)
    monkeypatch.setattr(distances, "salted_join", salted_join_spy)
    monkeypatch.setattr(distances, "ROWS_PER_TASK", 20)
    in_edges = [(1, n, 0) for n in range(1, 4)]
    out_edges = [(1, 0, n) for n in range(10, 20)]
    assert_all_distances(spark, in_edges + out_edges)
    assert len(salted_join_spy.call_args_list[0].kwargs["hot"].hashes) == 1


@pytest.mark.parametrize(("rows_per_node", "rows_per_task"), [(5, 1000), (1000, 5)])
def test_aborts_before_materializing_oversized_iteration(
    spark, monkeypatch, rows_per_node, rows_per_task
):
    materialize_mock = Mock()
    monkeypatch.setattr(distances, "materialize_counting", materialize_mock)
    monkeypatch.setattr(distances, "ROWS_PER_TASK", rows_per_task)
    hub_edges = [edge for n in range(1, 21) for edge in ((1, -n, 0), (1, 0, n))]
    edges_df = create_literal_df(spark, hub_edges, plain.EDGES_SCHEMA)
    assert distances.try_all_pairs_distances(edges_df, rows_per_node) is None
    assert not materialize_mock.called


def test_graph_with_too_many_pairs_falls_back_to_single_bitset_search(
    spark, monkeypatch
):
    propagate_spy = Mock(wraps=reachability.propagate)
    monkeypatch.setattr(reachability, "propagate", propagate_spy)
    rng = random.Random(4)
    plain.test_reach_summary(
        spark, [(1, n // 3, rng.randrange(300)) for n in range(900)]
    )
    assert propagate_spy.call_count == 1
