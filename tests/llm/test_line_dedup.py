import random
from collections import Counter

import numpy as np
import pytest

from lendscope.llm import line_dedup, queries
from lendscope.llm.cuckoo import CuckooFilter
from lendscope.llm.line_dedup import LineIndex, dedup_lines, remove_lines
from lendscope.llm.specs import REPEATED_LINES_SQL
from tests.llm.corpora import (
    assert_matches_sql,
    edge_case_rows,
    generate_text,
    table,
    drop_null_ids,
)
from tests.support import to_multiset, to_records, settings

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def reference_line_dedup(rows):
    first_doc_by_key, results = {}, Counter()
    for doc_id, text in sorted(drop_null_ids(rows), key=lambda row: row[0]):
        lines = (text or "").split("\n")
        keys = [line.encode().strip().lower().decode() for line in lines]
        retained = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_by_key.setdefault(key, doc_id) == doc_id
        ]
        results[
            doc_id, text and "\n".join(retained), len(lines), len(lines) - len(retained)
        ] += 1
    return results


def count_fingerprints(index):
    filters = (
        CuckooFilter.from_bytes(row["tags"]) for row in to_records(index.filters)
    )
    return sum(np.count_nonzero(cuckoo.tags) for cuckoo in filters)


def make_docs_with_shared_lines():
    rng = random.Random(0)
    lines = [generate_text(seed, 4) for seed in range(90)]
    return [(doc_id, "\n".join(rng.choices(lines, k=4))) for doc_id in range(60)]


def assert_index_contains(index, rows):
    docs = table(index.counts.sparkSession, rows)
    assert to_multiset(
        remove_lines(docs, index.repeated_lines()), *RESULT_COLUMNS
    ) == reference_line_dedup(rows)
    doc_freqs = Counter(line for _, text in rows for line in set(text.split("\n")))
    assert count_fingerprints(index) == sum(count > 1 for count in doc_freqs.values())
    assert index.line_count == 4 * len(rows)


@pytest.mark.parametrize("planned", [0, 30_000])
def test_cuckoo_filter_preserves_membership_after_resize_and_delete(planned):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 60_000)
    retained = hashes[:15_000]
    to_delete = hashes[15_000:30_000]
    non_members = hashes[30_000:]
    duplicates = retained[:20].repeat(9)
    cuckoo = CuckooFilter.sized_for(planned)
    for batch in (retained, to_delete, duplicates):
        cuckoo.insert(batch)
    cuckoo = CuckooFilter.from_bytes(cuckoo.to_bytes())
    assert (
        cuckoo.contains(to_delete).all() and cuckoo.contains(non_members).mean() < 0.005
    )
    cuckoo.delete(np.append(to_delete, duplicates))
    assert cuckoo.contains(retained).all() and cuckoo.contains(to_delete).mean() < 0.005
    cuckoo.delete(retained)
    assert not cuckoo.tags.any()
    with pytest.raises(KeyError):
        cuckoo.delete(retained)


def test_keys_are_lowercased_trimmed_and_measured_in_code_points(spark):
    first = "Cookie notice\nééééééééé\nÉcole normale\ncookie notice"
    second = "\tCOOKIE NOTICE \r\nééééééééé\nécole normale\nmy own line\nmy own line\n"
    second += "Cookie notice\n"
    assert to_multiset(
        dedup_lines(table(spark, [(2, second), (1, first)])), *RESULT_COLUMNS
    ) == {
        (1, first, 4, 0): 1,
        (2, "ééééééééé\nécole normale\nmy own line\nmy own line\n", 7, 2): 1,
    }


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, output):
    rows = make_docs_with_shared_lines()
    initial = LineIndex.build(table(spark, rows[30:]))
    initial.insert(table(spark, rows[:40])).save(output)
    after_insert = LineIndex.load(spark, output)
    assert_index_contains(after_insert, rows)
    matched_ids = to_multiset(
        after_insert.repeated_lines(table(spark, rows[20:30])), "doc_id"
    )
    affected_ids = {
        (doc_id,) for doc_id, _, _, dropped in reference_line_dedup(rows) if dropped
    }
    assert set(matched_ids) == affected_ids & set(zip(range(20, 30)))

    after_delete = after_insert.delete(
        table(spark, rows[:30] + [(999, None), (None, None)])
    )
    assert_index_contains(after_delete, rows[30:])
    assert to_multiset(after_delete.counts) == to_multiset(initial.counts)


def test_updates_compact_exact_tables_only_after_max_layers(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "MAX_LAYERS", 2)
    rows = make_docs_with_shared_lines()
    initial = LineIndex.build(table(spark, rows))
    updates = [(0, rows[59][1])]
    layered = initial.delete(table(spark, updates)).insert(table(spark, updates))
    assert_index_contains(layered, updates + rows[1:])
    compacted = layered.delete(table(spark, rows[:2]))
    assert_index_contains(compacted, rows[2:])
    for name in ("references", "counts"):
        files = set(getattr(initial, name).inputFiles())
        assert files < set(getattr(layered, name).inputFiles())
        assert files.isdisjoint(getattr(compacted, name).inputFiles())
    assert (
        compacted.insert(table(spark, [])).delete(table(spark, rows[:2])) is compacted
    )


def test_index_reshards_when_capacity_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "LINES_PER_SHARD", 40)
    rows = make_docs_with_shared_lines()
    initial = LineIndex.empty(spark, shards=1).insert(table(spark, rows[:20]))
    resharded = initial.insert(table(spark, rows[20:]))
    assert (initial.shards, resharded.shards) == (1, 6)
    assert_index_contains(resharded, rows)


def test_deduplicates_line_shared_by_all_documents(spark, as_if_large):
    rows = [
        (doc_id, f"{generate_text(doc_id // 2, 4)}\nAll rights reserved")
        for doc_id in range(900)
    ]
    assert to_multiset(
        dedup_lines(table(spark, rows)), *RESULT_COLUMNS
    ) == reference_line_dedup(rows)


@pytest.mark.parametrize("batch_rows", ["1", "7"])
def test_shard_can_span_multiple_arrow_batches(spark, batch_rows):
    rows = [
        (
            n,
            f"{generate_text(n % 3, 4)}\n{generate_text(n // 2, 4)}\n{generate_text(1000 + n, 4)}",
        )
        for n in range(60)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        assert to_multiset(
            dedup_lines(table(spark, rows)), *RESULT_COLUMNS
        ) == reference_line_dedup(rows)


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_and_empty_tables(spark, rows):
    assert to_multiset(
        dedup_lines(table(spark, rows)), *RESULT_COLUMNS
    ) == reference_line_dedup(rows)


def test_sample_documents(spark, sample_dir):
    result = queries.repeated_lines(spark, sample_dir)
    assert_matches_sql(result, sample_dir, "documents", REPEATED_LINES_SQL)
