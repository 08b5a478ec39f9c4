import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit, xxhash64

from lendscope.llm import mixing, queries
from lendscope.llm.mixing import Mixture, mix_sources, plan_mixture
from lendscope.llm.settings import MIXTURE
from tests.llm.corpora import edge_case_rows, table, drop_null_ids
from tests.support import to_multiset, large_data_paths, to_records, read_table_rows

DOCS_SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while True:
        budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        if not capped:
            return targets | shares
        targets |= capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def assert_valid_mixture(plan, rows):
    expected = [
        (n, len((text or "").encode().split()), s) for n, text, s in drop_null_ids(rows)
    ]
    assert to_multiset(plan, "doc_id", "size", "source") == Counter(expected)
    by_source = defaultdict(list)
    for row in to_records(plan):
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in group) for source, group in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        group, rate = by_source[source], target / max(1, sizes[source])
        assert all(row["target"] == pytest.approx(target) for row in group)
        assert all(row["source_size"] == sizes[source] for row in group)
        assert all(abs(row["copies"] - rate) < 1 for row in group)
        sampled_size = sum(row["size"] * row["copies"] for row in group)
        assert abs(sampled_size - target) <= max(row["size"] for row in group)


def make_skewed_rows():
    rng = random.Random(0)
    sources = ["hot"] * 9 + ["B", "a", "a", "😀", "\uffee", None, None]
    return [(n, "word " * rng.randrange(30), rng.choice(sources)) for n in range(1500)]


def test_plan_meets_targets_regardless_of_partitioning(spark):
    rows = make_skewed_rows()
    plan = plan_mixture(table(spark, rows, DOCS_SCHEMA), MIXTURE).toArrow()
    assert_valid_mixture(plan, rows)
    with large_data_paths(spark):
        assert to_multiset(
            plan_mixture(table(spark, rows[::-1], DOCS_SCHEMA), MIXTURE)
        ) == to_multiset(plan)


def test_named_weights_with_budget_capped_by_max_epochs(spark):
    rows = [(1, "a b", "web"), (2, "c", None), (3, "d e f", "unlisted")]
    plan = plan_mixture(
        table(spark, rows, DOCS_SCHEMA), Mixture({"web": 1, None: 5}, 10, max_epochs=3)
    )
    assert sorted(to_multiset(plan, "doc_id", "target", "copies")) == [
        (1, 6, 3),
        (2, 3, 3),
        (3, 0, 0),
    ]
    with pytest.raises(ValueError):
        Mixture([1, -1])


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_plans_and_mixes_edge_case_and_empty_tables(spark, rows):
    sources = {1: "wordless", 2: "wordless", 6: None, 7: None, 5: ""}
    rows = [(doc_id, text, sources.get(doc_id, "web")) for doc_id, text in rows]
    docs = table(spark, rows, DOCS_SCHEMA)
    plan = plan_mixture(docs, MIXTURE).toArrow()
    mixed = mix_sources(docs, MIXTURE)
    assert_valid_mixture(plan, rows)
    assert mixed.columns == docs.columns
    assert to_multiset(mixed, "doc_id") == Counter(
        (row["doc_id"],) for row in to_records(plan) for _ in range(row["copies"])
    )


def test_sample_documents(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    plan = queries.source_mixture(spark, sample_dir).toArrow()
    assert_valid_mixture(
        plan, [(row["doc_id"], row["text"], row["source"]) for row in docs]
    )
    assert all(row["taken"] == row["size"] * row["copies"] for row in to_records(plan))


def test_copy_counts_match_prefix_sum_systematic_sampling(spark):
    rng = random.Random(0)
    rows = [(n, "w " * rng.randrange(30), rng.choice("aaabcd")) for n in range(300)]
    seed = lit(MIXTURE.seed)
    hash_cols = {"lot": xxhash64("doc_id", seed), "offset": xxhash64("source", seed)}
    plan = to_records(
        plan_mixture(table(spark, rows, DOCS_SCHEMA), MIXTURE).withColumns(hash_cols)
    )
    scale, prefix_sums = 10**mixing._DECIMAL_SCALE, {}
    for row in sorted(plan, key=lambda row: (row["size"], row["lot"])):
        start = prefix_sums.get(row["source"], Fraction(row["offset"] % scale, scale))
        prefix_sums[row["source"]] = (
            start + Fraction(row["target"]) / row["source_size"]
        )
        assert row["copies"] == math.floor(prefix_sums[row["source"]]) - math.floor(
            start
        )
