"""Tests that prefiltering keeps shuffles near the sample size when a sample is too large to broadcast."""

import pytest

from lendscope.jobs import safe_copies
from lendscope.plans import closure, sieve, skew
from lendscope.queries import snapshot
from tests.support import assert_rows, to_multiset


@pytest.fixture
def shuffled(monkeypatch, as_if_large):
    """Record the number of fact rows passed to each salted join."""
    row_counts = []

    def salted_join_spy(facts_df, *args, **kwargs):
        row_counts.append(facts_df.count())
        return skew.salted_join(facts_df, *args, **kwargs)

    for module in (closure, safe_copies):
        monkeypatch.setattr(module, "salted_join", salted_join_spy)
    return row_counts


def test_traversal_prefilters_edges_before_shuffle(spark, shuffled):
    edges_df = spark.range(4000).selectExpr("id AS child", "id div 2 AS parent")
    seed_df = spark.range(0, 2000, 20).selectExpr("'loan' AS kind", "id")
    reachable_df = closure.find_newly_reachable(
        seed_df, [closure.EdgeSet("line", "loan", edges_df)], downward=True
    )
    assert_rows(reachable_df, *(("line", n) for n in range(4000) if n // 2 % 20 == 0))
    assert 200 <= sum(shuffled) < 400


def test_export_prefilters_rows_before_shuffle(spark, tables, shuffled):
    folder = tables(phones=[{"phone_id": n} for n in range(2000)])
    manifest_df = snapshot.declared_sample_export(
        spark, folder, seed_table="phones", where="phone_id % 20 = 0"
    )
    assert_rows(manifest_df, ("phones", 100, 0, 0, 100))
    assert 100 <= sum(shuffled) < 200


@pytest.mark.parametrize("kind", ["bigint", "int"])
def test_prefilter_has_no_false_negatives_when_saturated_or_key_types_differ(
    spark, monkeypatch, kind
):
    monkeypatch.setattr(sieve, "MAX_WORDS", 3)
    keys_df = spark.range(-500, 500, 5).selectExpr(f"CAST(id AS {kind}) AS id")
    assert to_multiset(keys_df) <= to_multiset(
        sieve.sieved(spark.range(-500, 500), keys_df, "id", 200)
    )
