"""Tests that iterative graph jobs join on the executors, without broadcasting via the driver."""

import random
import re
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from lendscope.plans import communities, graphs, reachability, sizing
from lendscope.plans.waves import plan_search_batches
from lendscope.queries import catalog
from tests.support import assert_rows, to_multiset, index_by_key
from tests.test_catalog import procedures

# Synthetic node names, long enough that a few edges take up as many bytes as a large graph.
A, B, C, D = (
    letter + random.Random(letter).randbytes(80_000).hex() for letter in "ABCD"
)


@pytest.fixture
def edges(spark, tmp_path):
    table = pa.table({"graph": [1] * 4, "src": [A, B, B, C], "dst": [B, A, C, D]})
    pq.write_table(table, tmp_path / "edges.parquet")
    return spark.read.parquet(str(tmp_path / "edges.parquet"))


@pytest.fixture
def broadcasts(monkeypatch):
    """Record multi-key broadcast joins in each Parquet write, ignoring joins on graph alone."""
    broadcast_joins = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **options):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        broadcast_joins.extend(re.findall(r"BroadcastHashJoin \[[^\]]*,[^\]]*\]", plan))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return broadcast_joins


def test_strongly_connected_components_are_found_without_broadcasts(edges, broadcasts):
    assert_rows(graphs.strongly_connected_components(edges), (1, A, A), (1, B, A))
    assert not broadcasts


def test_reachable_nodes_are_counted_without_broadcasts(edges, broadcasts):
    starts_df = edges.selectExpr("graph", "src AS node", "src AS label").distinct()
    assert_rows(
        reachability.count_reachable(starts_df, edges),
        (1, A, 1, 4),
        (1, B, 1, 4),
        (1, C, 1, 2),
    )
    assert not broadcasts


def test_reach_is_summarised_without_broadcasts(edges, broadcasts):
    cyclic_rows = [(1, A, 3, 3, True), (1, B, 3, 2, True)]
    acyclic_rows = [(1, C, 1, 1, False), (1, D, 0, 0, False)]
    assert_rows(reachability.summarize_reachability(edges), *cyclic_rows, *acyclic_rows)
    assert not broadcasts


def test_reach_is_summarised_from_bitsets_without_broadcasts(
    edges, broadcasts, monkeypatch
):
    monkeypatch.setattr(reachability, "WORDS_PER_WAVE", 1)
    test_reach_is_summarised_without_broadcasts(edges, broadcasts)


def test_search_batches_are_planned_without_broadcasts(edges, broadcasts):
    starts_df = edges.selectExpr("graph", "src AS node", "src AS label").distinct()
    labels_df, _ = plan_search_batches(starts_df, edges, word_bits=1, rows_per_node=1)
    assert sorted(index_by_key(labels_df, "label", "number").values()) == [0, 1, 2]
    # The running total broadcasts only one row per range, regardless of the number of labels.
    assert not [join for join in broadcasts if "[struct(_range, " not in join]


def test_procedure_call_reach_is_computed_without_broadcasts(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_REPEATED_BROADCAST_BYTES", 0)
    rows = procedures({"P": "execute procedure Q", "Q": "exit", "R": None})
    reach_df = catalog.procedure_call_reach(spark, tables(catalog_rows=rows))
    assert_rows(
        reach_df, (1, "P", 1, 1, False), (1, "Q", 0, 0, False), (1, "R", 0, 0, False)
    )
    assert "Broadcast" not in reach_df._jdf.queryExecution().executedPlan().toString()


def test_write_count_is_independent_of_graph_size_at_fixed_depth(spark):
    def count_writes(num_chains):
        edges_df = spark.range(3 * num_chains).selectExpr(
            "1", "id", f"id + {num_chains}"
        )
        original_write = DataFrameWriter.parquet
        with patch.object(
            DataFrameWriter, "parquet", autospec=True, side_effect=original_write
        ) as write_spy:
            reach_df = reachability.summarize_reachability(
                edges_df.toDF("graph", "src", "dst")
            )
        assert to_multiset(reach_df, "reach_count", "max_depth") == {
            (n, n): num_chains for n in range(4)
        }
        return write_spy.call_count

    assert count_writes(3000) == count_writes(30)


def test_communities_are_found_without_broadcasts(edges, broadcasts):
    communities_df = communities.find_communities(edges)
    assert index_by_key(communities_df, "node", "component") == {A: A, B: A, C: C, D: C}
    assert not broadcasts
