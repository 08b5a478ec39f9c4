"""Tests for rename detection, line diffs and community detection on synthetic sources and schemas."""

import random
import time
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from lendscope.functions import alignment
from lendscope.plans.communities import find_communities
from lendscope.plans.set_similarity import find_similar_sets
from lendscope.queries import catalog
from lendscope.queries.specs import load_spec_sql
from lendscope.sources.literals import create_literal_df
from tests.support import (
    assert_rows,
    to_multiset,
    index_by_key,
    to_records,
    run_sql,
    read_table_rows,
)
from tests.test_catalog import make_foreign_key_rows, make_catalog_row, table


def make_snapshot_pair(old, new):
    return [
        make_catalog_row("snapshot", 2, 2, previous_db_id=1),
        *(
            make_catalog_row("procedure", name, 1, source_text=text)
            for name, text in old.items()
        ),
        *(
            make_catalog_row("procedure", name, 2, source_text=text)
            for name, text in new.items()
        ),
    ]


def test_distinguishes_renames_from_copies_merges_and_duplicates(spark, tables):
    def make_source(prefix, count=12):
        return " ".join(f"{prefix}{n}" for n in range(count))

    unchanged = {
        "B": make_source("b"),
        "D": make_source("c"),
        "T1": make_source("t"),
        "T2": make_source("t"),
    }
    old = {
        "A": make_source("я"),
        "C": make_source("c"),
        "E": make_source("e"),
        "S": "too short",
        "N": None,
        **unchanged,
    }
    new = {
        "A2": make_source("Я", 9),
        "B2": make_source("b").replace(" ", ";\n"),
        "E2": make_source("e", 8),
        **unchanged,
    }
    folder = tables(
        catalog_rows=make_snapshot_pair(old, new | {"S2": "too short", "N2": None})
    )
    assert_rows(
        catalog.procedure_renames_and_copies(spark, folder),
        (2, 1, "A", "A2", 0.7, "renamed"),
        (2, 1, "B", "B2", 1, "copied"),
        (2, 1, "C", "D", 1, "merged"),
        (2, 1, "T1", "T2", 1, "twin"),
        (2, 1, "T2", "T1", 1, "twin"),
    )


@pytest.mark.parametrize("percent", [35, 70])
def test_prefix_filtering_finds_all_similar_pairs(spark, as_if_large, percent):
    rng = random.Random(percent)
    sets = [
        set(rng.choices("aaaabbbccdefghijklmn", k=rng.randrange(25)))
        for _ in range(150)
    ]
    sets_df = create_literal_df(
        spark, enumerate(map(list, sets)), "set_id int, elements array<string>"
    )
    members_df = sets_df.selectExpr("set_id % 2 AS scope", "set_id")
    assert_rows(
        find_similar_sets(sets_df, members_df, members_df, ["scope"], percent),
        *(
            (i % 2, i, j, len(a & b) / len(a | b))
            for (i, a), (j, b) in product(enumerate(sets), repeat=2)
            if i % 2 == j % 2 and a and 100 * len(a & b) >= percent * len(a | b)
        ),
    )


def lcs_length(old, new):
    lengths = [0] * (len(new) + 1)
    for old_line in old:
        prev_lengths = lengths[:]
        for j, new_line in enumerate(new):
            lengths[j + 1] = (
                prev_lengths[j] + 1
                if old_line == new_line
                else max(prev_lengths[j + 1], lengths[j])
            )
    return lengths[-1]


@pytest.mark.parametrize("strip_bits", [3, 8192])
def test_alignments_are_longest_common_subsequences(monkeypatch, strip_bits):
    monkeypatch.setattr(alignment, "_STRIP_BITS", strip_bits)
    rng = random.Random(0)
    for _ in range(1000):
        old, new = (rng.choices("aabcde", k=rng.randrange(25)) for _ in range(2))
        pairs = sorted(alignment.lcs_index_pairs(old, new))
        assert all(old[i] == new[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))
        assert len(pairs) == lcs_length(old, new)


def test_aligns_long_sources_with_few_distinct_lines_quickly():
    rng = random.Random(0)
    start_time = time.process_time()
    old, new = (rng.choices(range(4), k=20_000) for _ in range(2))
    assert len(list(alignment.lcs_index_pairs(old, new))) > 12_000
    assert time.process_time() - start_time < 10


def test_line_diff_reports_added_and_removed_lines(spark, tables):
    old = {"P": "a\nb\nc\n", "SAME": "x", "EMPTIED": "x", "GONE": "y", "NULL": None}
    new = {"P": "a\nc\nd\r\n", "SAME": "x", "EMPTIED": None, "NULL": ""}
    assert_rows(
        catalog.routine_line_diff(
            spark, tables(catalog_rows=make_snapshot_pair(old, new))
        ),
        (2, 1, "procedure", "P", 3, 1, 1, (2,), ("b",), (3,), ("d\r",)),
        (2, 1, "procedure", "EMPTIED", 0, 1, 0, (1,), ("x",), (), ()),
    )


def test_patches_are_minimal_and_reproduce_new_source(spark, folder):
    source_lines = {
        (row["db_id"], row["kind"], row["object_name"].strip(" ")): row[
            "source_text"
        ].split("\n")
        for row in read_table_rows(folder, "catalog_rows")
        if row["source_text"]
    }
    patches = catalog.routine_line_diff(spark, folder).toArrow()
    drift = to_multiset(run_sql(folder, load_spec_sql("routine_drift")))
    modified = Counter(row[:4] for row in drift if row[4] in ("changed", "reformatted"))
    assert modified and to_multiset(patches, *patches.column_names[:4]) == modified
    for patch in to_records(patches):
        routine_key = (patch["kind"], patch["object_name"])
        old, new = (
            source_lines.get((patch[id_col], *routine_key), [])
            for id_col in ("previous_db_id", "db_id")
        )
        patched = [
            line
            for line_no, line in enumerate(old, 1)
            if line_no not in patch["removed_at"]
        ]
        assert len(patched) == patch["kept_count"] == lcs_length(old, new)
        for line_no, line in zip(patch["added_at"], patch["added_lines"], strict=True):
            patched.insert(line_no - 1, line)
        assert patched == new


def modularity(edges, labels):
    volumes = Counter(labels[node] for edge in edges for node in edge)
    internal_edge_count = sum(labels[a] == labels[b] for a, b in edges)
    return internal_edge_count / len(edges) - sum(
        (volume / 2 / len(edges)) ** 2 for volume in volumes.values()
    )


def greedy_modularity(edges):
    labels = {node: node for edge in edges for node in edge}
    while True:
        volumes = Counter(labels[node] for edge in edges for node in edge)
        edge_counts = Counter(tuple(sorted(map(labels.get, edge))) for edge in edges)
        losses = [
            (volumes[a] * volumes[b] - 2 * len(edges) * count, a, b)
            for (a, b), count in edge_counts.items()
            if a != b
        ]
        loss, target_label, source_label = min(losses, default=(0, None, None))
        if loss >= 0:
            return modularity(edges, labels)
        labels = {
            node: target_label if label == source_label else label
            for node, label in labels.items()
        }


def assert_valid_communities(edge_rows, community_rows):
    """Assert that communities are connected and their modularity is near or above the greedy baseline.

    ``edge_rows`` are (graph, src, dst), and ``community_rows`` are (graph, node, community, modularity).
    """
    edges_by_graph = defaultdict(set)
    for graph, *endpoints in edge_rows:
        edges_by_graph[graph] |= (
            {tuple(sorted(endpoints))} if endpoints[0] != endpoints[1] else set()
        )
    for graph, edges in edges_by_graph.items():
        labels = {
            node: label
            for row_graph, node, label, _ in community_rows
            if row_graph == graph
        }
        (score,) = {row[3] for row in community_rows if row[0] == graph}
        assert score == pytest.approx(modularity(edges, labels))
        assert score >= greedy_modularity(edges) - 0.05
        min_reachable = {node: node for node in labels}
        for _, (a, b) in product(labels, edges):
            if labels[a] == labels[b]:
                min_reachable[a] = min_reachable[b] = min(
                    min_reachable[a], min_reachable[b]
                )
        assert min_reachable == labels


def test_detects_planted_communities_in_one_connected_component(spark, tables):
    groups = [[f"{letter}{n}" for n in range(4)] for letter in "ABC"]
    edges = [edge for group in groups for edge in combinations(group, 2)]
    edges += [("A1", "B2"), ("B1", "C2"), ("C1", "A2"), ("A1", "A0"), ("SELF", "SELF")]
    rows = [row for name in ("SELF", *sum(groups, [])) for row in table(name)]
    rows += [row for edge in edges for row in make_foreign_key_rows(*edge)] + [
        make_catalog_row("relation", "ONLY", 2)
    ]
    communities_df = catalog.schema_communities(spark, tables(catalog_rows=rows))
    score = pytest.approx(18 / 21 - 1 / 3)
    assert index_by_key(
        communities_df, "table_name", "community", "community_size", "modularity"
    ) == {
        **{name: (group[0], 4, score) for group in groups for name in group},
        "SELF": ("SELF", 1, score),
        "ONLY": ("ONLY", 1, 0),
    }


def test_sample_communities_are_connected_and_near_greedy_modularity(spark, sample_dir):
    community_rows = to_multiset(
        catalog.schema_communities(spark, sample_dir).drop("community_size")
    )
    assert_valid_communities(
        to_multiset(run_sql(sample_dir, load_spec_sql("links"))), community_rows
    )


def test_communities_are_independent_of_row_order_and_query_plan(spark, request):
    rng = random.Random(0)
    edge_rows = [
        (g, *rng.sample(range(5 + g), 2)) for g in range(12) for _ in range(8 + 2 * g)
    ]
    edge_rows += [(-1, 0, leaf) for leaf in range(1, 60)]
    schema = "graph int, src int, dst int"
    community_rows = to_multiset(
        find_communities(create_literal_df(spark, edge_rows, schema))
    )
    assert_valid_communities(edge_rows, community_rows)
    request.getfixturevalue("as_if_large")
    assert (
        to_multiset(
            find_communities(
                create_literal_df(spark, edge_rows[::-1], schema).repartition(3)
            )
        )
        == community_rows
    )
