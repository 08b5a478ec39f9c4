"""Test the plan helpers against plain joins, window functions and pure-Python graph searches."""

import random
from collections import Counter, defaultdict
from functools import cache
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, spark_partition_id, when

from lendscope.plans import graphs, propagation, reachability, sizing, skew
from lendscope.plans.forests import find_roots
from lendscope.plans.ordering import (
    number_rows,
    number_rows_in_large_groups,
    running_total,
)
from lendscope.plans.reachability import count_reachable, summarize_reachability
from lendscope.plans.waves import plan_search_batches
from lendscope.sources.literals import create_literal_df
from tests.support import to_multiset, index_by_key, settings

EDGES_SCHEMA = "graph int, src int, dst int"


@pytest.fixture
def facts(spark):
    """Build skewed data: key 0 has a third of the rows, null a sixth, the rest one or two each."""
    keys = (0 if n % 3 == 0 else None if n % 6 == 1 else n // 2 for n in range(600))
    return create_literal_df(spark, enumerate(keys), "id int, key int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, facts, as_if_large, monkeypatch, how):
    lookup_df = create_literal_df(
        spark, [(0, "a"), (0, "b"), (2, "c"), (None, "d")], "key int, v string"
    )
    expected = to_multiset(facts.join(lookup_df, "key", how))
    assert (
        to_multiset(skew.salted_join(facts, lookup_df, ["key"], how, spread_by="id"))
        == expected
    )
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    assert (
        to_multiset(skew.salted_join(facts, lookup_df, ["key"], how, spread_by="id"))
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_join_matches_plain_join(spark, facts, as_if_large, how):
    lookup_df = create_literal_df(
        spark, [(0, "a"), (2, "c"), (None, "d")], "key int, v string"
    )
    assert to_multiset(skew.split_join(facts, lookup_df, ["key"], how)) == to_multiset(
        facts.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, facts, as_if_large):
    joined_df = skew.salted_join(
        facts, facts.groupBy("key").count(), ["key"], spread_by="id"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        rows_per_partition = to_multiset(
            joined_df.select(spark_partition_id().alias("task"))
        )
    assert max(rows_per_partition.values()) < 100


@pytest.fixture
def many_hot_keys(spark, as_if_large, monkeypatch):
    """Give four keys (one null) a fifth of the rows each; only one can be inlined in the plan."""
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    keys = ([None, 1, 2, 3, n][n % 5] for n in range(1500))
    return create_literal_df(spark, enumerate(keys), "id int, key int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_joins_with_hot_key_table_match_plain_join(spark, many_hot_keys, how):
    facts_df = many_hot_keys
    lookup_rows = [(1, "a"), (2, "b"), (9, "c"), (None, "d")]
    lookup_df = create_literal_df(spark, lookup_rows, "key int, v string")
    hot_keys = skew.find_hot_keys(facts_df, ["key"])
    assert (len(hot_keys.hashes), hot_keys.table.count()) == (1, 4)
    expected = to_multiset(facts_df.join(lookup_df, "key", how))
    assert (
        to_multiset(
            skew.salted_join(
                facts_df, lookup_df, ["key"], how, spread_by="id", hot=hot_keys
            )
        )
        == expected
    )
    assert (
        to_multiset(skew.split_join(facts_df, lookup_df, ["key"], how, hot=hot_keys))
        == expected
    )


def test_hot_keys_beyond_inline_limit_are_also_split(spark, many_hot_keys):
    facts_df = many_hot_keys
    joined_df = skew.salted_join(
        facts_df, facts_df.groupBy("key").count(), ["key"], "left", spread_by="id"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        numbered_df = number_rows(facts_df, ["key"], ["id"], "n")
        assert max(to_multiset(joined_df.select(spark_partition_id())).values()) < 200
    window = Window.partitionBy("key").orderBy("id")
    assert to_multiset(numbered_df) == to_multiset(
        facts_df.withColumn("n", row_number().over(window))
    )
    hot_df, non_hot_df = (
        skew.find_hot_keys(facts_df, ["key"]).for_the_rest().divide(facts_df, ["key"])
    )
    assert (hot_df.count(), non_hot_df.count()) == (1200, 300)


def test_hot_keys_are_found_only_in_large_inputs(spark, facts):
    assert not skew.find_hot_keys(facts, ["key"])
    large_df = spark.range(3_000_000).select(
        when(col("id") % 3 > 0, col("id")).alias("key")
    )
    hot_keys = skew.find_hot_keys(large_df, ["key"])
    assert large_df.where(hot_keys.holds(["key"])).distinct().collect() == [(None,)]
    assert min(hot_keys.slices) >= 10


def test_salted_join_rejects_full_join_and_mismatched_key_types(
    spark, facts, as_if_large
):
    with pytest.raises(ValueError, match="full"):
        skew.salted_join(facts, facts, ["key"], "full", spread_by="id")
    with pytest.raises(TypeError, match="same types"):
        skew.salted_join(facts, spark.range(1).toDF("key"), ["key"], spread_by="id")


def test_range_partitioned_totals_and_row_numbers_match_window_functions(
    facts, as_if_large
):
    order_by = [desc("id")]
    window = Window.partitionBy("key").orderBy(*order_by)
    totals_df = running_total(facts, ["key"], order_by, col("id") - 300, "total")
    assert to_multiset(totals_df) == to_multiset(
        facts.withColumn("total", F.sum(col("id") - 300).over(window))
    )
    numbered_df = number_rows_in_large_groups(facts, ["key"], order_by, "n")
    assert to_multiset(numbered_df) == to_multiset(
        facts.withColumn("n", row_number().over(window))
    )


def test_size_checks_fall_back_or_raise_instead_of_truncating(spark, facts):
    large_df = spark.range(10_000_000)
    assert sizing.broadcast_if_small(large_df) is large_df
    assert sizing.broadcast_if_small(facts) is not facts
    assert sizing.prefilter(facts, ["id"], large_df) is facts
    assert sizing.prefilter(facts, ["id"], spark.range(2)).count() == 2
    with pytest.raises(ValueError, match="at most"):
        sizing.collect_reference_rows(large_df, "numbers")


def test_find_roots_handles_long_chains_orphans_and_cycles(spark):
    parents = {n: n - 1 for n in range(1, 70)} | {
        0: None,
        100: 100,
        101: 100,
        200: 999,
        201: 200,
    }
    parents |= {202: 201, 300: 301, 301: 300, 302: 301, 400: 401, 401: 402, 402: 400}
    rows = [(node, parent, -node) for node, parent in parents.items()]
    roots_df = find_roots(
        create_literal_df(spark, rows, "node int, parent int, tag int")
    )
    assert index_by_key(roots_df, "node", "root", "depth", "root_tag") == {
        n: (
            (n // 100 * 100, n % 100, -(n // 100 * 100))
            if n < 300
            else (None, None, None)
        )
        for n in parents
    }


@pytest.fixture(scope="module")
def edges():
    """Build a sparse random graph (over 64 nodes), a chain of cycles and a star with a self-loop."""
    rng = random.Random(5)
    sparse_edges = {(1, rng.randrange(150), rng.randrange(150)) for _ in range(170)}
    cycle_edges = {(2, n, n + 1) for n in range(9)} | {(2, n + 2, n) for n in (0, 3, 6)}
    star_edges = {(3, n, 20) for n in range(21)}
    return sorted(sparse_edges | cycle_edges | star_edges)


def distances(edges):
    """Return shortest path lengths (at least one edge) from each node to every node it reaches."""
    successors = defaultdict(set)
    for graph, src, dst in edges:
        successors[graph, src].add((graph, dst))
        successors.setdefault((graph, dst), set())
    path_lengths = {}
    for start, frontier in successors.items():
        path_lengths[start], depth = {}, 1
        while frontier:
            path_lengths[start] |= dict.fromkeys(frontier, depth)
            frontier = set().union(*map(successors.get, frontier)) - set(
                path_lengths[start]
            )
            depth += 1
    return path_lengths


def collect_by_node(df):
    return {row[:2]: row[2] if len(row) == 3 else row[2:] for row in df.collect()}


def test_connected_components(spark, edges):
    shuffled_nodes = random.Random(1).sample(range(300), 300)
    edges = edges + [
        (4, *pair) for pair in zip(shuffled_nodes, shuffled_nodes[1:], strict=False)
    ]
    path_lengths = distances(edges + [(graph, dst, src) for graph, src, dst in edges])
    result_df = graphs.connected_components(
        create_literal_df(spark, edges, EDGES_SCHEMA)
    )
    assert collect_by_node(result_df) == {
        node: min(reachable)[1] for node, reachable in path_lengths.items()
    }


def test_strongly_connected_components(spark, edges):
    path_lengths = distances(edges)
    labels = collect_by_node(
        graphs.strongly_connected_components(
            create_literal_df(spark, edges, EDGES_SCHEMA)
        )
    )
    for node, reachable in path_lengths.items():
        component = [
            node,
            *(other for other in reachable if node in path_lengths[other]),
        ]
        assert labels.get(node, node[1]) == min(component)[1]


def test_longest_path_levels(spark, edges):
    dag_edges = [edge for edge in edges if edge[1] < edge[2]] + [(2, 0, 9)]

    @cache
    def compute_level(graph, node):
        predecessors = [src for g, src, dst in dag_edges if (g, dst) == (graph, node)]
        return max((compute_level(graph, src) + 1 for src in predecessors), default=0)

    result_df = graphs.longest_path_levels(
        create_literal_df(spark, dag_edges, EDGES_SCHEMA)
    )
    assert collect_by_node(result_df) == {
        node: compute_level(*node) for node in distances(dag_edges)
    }


def test_reach_summary(spark, edges):
    expected = {}
    for node, reachable in distances(edges).items():
        depths = [depth for other, depth in reachable.items() if other != node]
        expected[node] = (len(depths), max(depths, default=0), node in reachable)
    assert (
        collect_by_node(
            summarize_reachability(create_literal_df(spark, edges, EDGES_SCHEMA))
        )
        == expected
    )


def test_count_reached(spark, edges):
    rng = random.Random(2)
    path_lengths = distances(edges)
    starts = {(1, rng.randrange(160), rng.randrange(140)) for _ in range(300)}
    reachable_by_label = defaultdict(set)
    for graph, node, label in starts:
        reachable_by_label[graph, label] |= {
            (graph, node),
            *path_lengths.get((graph, node), ()),
        }
    start_counts = Counter((graph, label) for graph, _, label in starts)
    result_df = count_reachable(
        create_literal_df(spark, starts, "graph int, node int, label int"),
        create_literal_df(spark, edges, EDGES_SCHEMA),
    )
    assert collect_by_node(result_df) == {
        key: (start_counts[key], len(nodes))
        for key, nodes in reachable_by_label.items()
    }


@pytest.mark.parametrize("compare", [test_reach_summary, test_count_reached])
def test_reachability_in_multiple_batches_with_completed_searches_pruned(
    spark, edges, monkeypatch, compare
):
    monkeypatch.setattr(reachability, "LANES", 1)
    monkeypatch.setattr(reachability, "WORDS_PER_WAVE", 0.5)
    monkeypatch.setattr("lendscope.plans.waves.ROWS_PER_TASK", 0)
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 0)
    propagate_spy = Mock(wraps=reachability.propagate)
    monkeypatch.setattr(reachability, "propagate", propagate_spy)
    compare(spark, edges)
    assert propagate_spy.call_count > 1


def test_large_component_with_sparse_reachability_uses_one_batch(spark, monkeypatch):
    monkeypatch.setattr("lendscope.plans.waves.ROWS_PER_TASK", 0)
    triangle_edges = [(1, n, (n + 1000) % 3000) for n in range(3000)]
    edges_df = create_literal_df(
        spark, triangle_edges + [(1, -1, n) for n in range(1000)], EDGES_SCHEMA
    )
    starts_df = edges_df.selectExpr("graph", "src AS node", "src AS label").distinct()
    labels_df, num_batches = plan_search_batches(
        starts_df, edges_df, word_bits=64, rows_per_node=4
    )
    label_numbers = index_by_key(labels_df, "label", "number")
    assert num_batches == 1 and sorted(label_numbers.values()) == list(range(3001))
    assert (
        max(
            abs(label_numbers[src] - label_numbers[dst])
            for _, src, dst in triangle_edges
        )
        == 2
    )


def test_components_of_large_graph_share_one_batch(spark, monkeypatch):
    propagate_spy = Mock(wraps=reachability.propagate)
    monkeypatch.setattr(reachability, "propagate", propagate_spy)
    monkeypatch.setattr(reachability, "WORDS_PER_WAVE", 1)
    triangles_df = create_literal_df(
        spark, [(1, n, n - n % 3 + (n + 1) % 3) for n in range(900)], EDGES_SCHEMA
    )
    assert to_multiset(summarize_reachability(triangles_df)) == {
        (1, n, 2, 2, True): 1 for n in range(900)
    }
    assert propagate_spy.call_count == 1


def test_deep_chain_requires_few_materializations(spark, monkeypatch):
    materialize_spy = Mock(wraps=propagation.materialize_counting)
    monkeypatch.setattr(propagation, "materialize_counting", materialize_spy)
    chain_edges = [(1, n, n + 1) for n in range(300)] + [(1, 0, 200), (1, -1, 100)]
    levels = collect_by_node(
        graphs.longest_path_levels(create_literal_df(spark, chain_edges, EDGES_SCHEMA))
    )
    assert levels == {(1, n): max(n, 0) for n in range(-1, 301)}
    assert (
        sum("level" in call.args[0].columns for call in materialize_spy.call_args_list)
        < 10
    )


def test_rows_far_from_small_frontier_are_not_reprocessed(spark, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 0)
    split_spy = Mock(wraps=propagation._split)
    monkeypatch.setattr(propagation, "_split", split_spy)
    chain_and_star_edges = [(1, n, n + 1) for n in range(6)] + [
        (1, 0, n) for n in range(100, 400)
    ]
    levels = collect_by_node(
        graphs.longest_path_levels(
            create_literal_df(spark, chain_and_star_edges, EDGES_SCHEMA)
        )
    )
    assert levels == {
        (1, n): n if n < 100 else 1 for n in (*range(7), *range(100, 400))
    }
    _, active_df = split_spy.call_args.args
    assert sorted(to_multiset(active_df, "node")) == [(4,), (5,), (6,)]
