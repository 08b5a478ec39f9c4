import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import octet_length

from lendscope.llm import queries
from lendscope.llm.exact_dedup import exact_duplicate_groups
from lendscope.llm.specs import EXACT_DUPLICATES_SQL
from tests.llm.corpora import assert_matches_sql, edge_case_rows, table, drop_null_ids
from tests.support import to_multiset, settings

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size")


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in drop_null_ids(rows):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id)
        )
    return Counter(
        (doc_id, min(group)[1], len(group))
        for group in groups.values()
        for _, doc_id in group
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [(1, "ab"), (2, "a b"), (3, "ab\n"), (4, "a\u00a0b"), (5, "AB")]
    actual = to_multiset(exact_duplicate_groups(table(spark, rows)), *RESULT_COLUMNS)
    assert sorted(actual) == [(1, 2, 3), (2, 2, 3), (3, 2, 3), (4, 4, 1), (5, 5, 1)]


@pytest.mark.parametrize("salts", [1, 2])
def test_handles_hash_collisions_and_skew_across_batches(spark, as_if_large, salts):
    rows = [
        (n, " " * (n % 7) + ("hot" if n % 3 else f"text {n % 40}")) for n in range(600)
    ]
    groups = exact_duplicate_groups(
        table(spark, rows), salts=salts, digest=octet_length
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        assert to_multiset(groups, *RESULT_COLUMNS) == reference_exact_dedup(rows)


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_and_empty_tables(spark, rows):
    assert to_multiset(
        exact_duplicate_groups(table(spark, rows)), *RESULT_COLUMNS
    ) == reference_exact_dedup(rows)


def test_sample_documents_are_scanned_once(spark, sample_dir):
    result = queries.exact_duplicates(spark, sample_dir)
    assert_matches_sql(result, sample_dir, "documents", EXACT_DUPLICATES_SQL)
    result.collect()
    final_plan = (
        result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1
