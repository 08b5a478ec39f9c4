import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from lendscope.llm import queries, substring_dedup
from lendscope.llm.substring_dedup import assign_shards, remove_repeated_passages
from lendscope.llm.suffix_arrays import compute_longest_previous_factors, sort_suffixes
from tests.llm.corpora import edge_case_rows, generate_text, table, drop_null_ids
from tests.support import to_multiset, to_records, read_table_rows


def reference_substring_dedup(rows, min_length):
    texts = sorted(
        (doc_id, (text or "").encode()) for doc_id, text in drop_null_ids(rows)
    )
    first_id_by_substring, results = {}, Counter()
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if (
                first_id_by_substring.setdefault(
                    text[start : start + min_length], doc_id
                )
                < doc_id
            ):
                duplicate_mask[start : start + min_length] = b"x" * min_length
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        deduped_text = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results[doc_id, len(text), spans, deduped_text] += 1
    return results


def run_substring_dedup(spark, rows, *dedup_args):
    return Counter(
        (
            row["doc_id"],
            row["n_bytes"],
            tuple(tuple(s.values()) for s in row["spans"]),
            row["kept"],
        )
        for row in to_records(remove_repeated_passages(table(spark, rows), *dedup_args))
    )


@pytest.mark.parametrize("shortest", [1, 4])
def test_longest_previous_factors_match_brute_force(shortest):
    rng = np.random.default_rng(shortest)
    prefixes = rng.choice(np.array([0, 200], np.uint8), (150, 6))
    positions = rng.integers(20, size=150)
    order, lcp = sort_suffixes(prefixes)
    for suffix, factor in zip(
        order, compute_longest_previous_factors(positions[order], lcp, shortest)
    ):
        pairs = (
            [bytes(prefixes[suffix]), bytes(p)]
            for p in prefixes[positions < positions[suffix]]
        )
        longest = max((len(os.path.commonprefix(pair)) for pair in pairs), default=0)
        assert factor == (longest if longest >= shortest else 0)


def test_removes_50_byte_duplicates_and_keeps_49_byte_duplicates(spark):
    passage = generate_text(1).replace("é", "e")[:50]
    rows = [
        (3, f"<{passage}>"),
        (1, f"[{passage}]"),
        (2, passage[:49]),
        (4, passage[49:]),
    ]
    assert run_substring_dedup(spark, rows) == {
        (1, 52, (), f"[{passage}]".encode()): 1,
        (2, 49, (), passage[:49].encode()): 1,
        (3, 52, ((1, 51),), b"<>"): 1,
        (4, 1, (), passage[49:].encode()): 1,
    }


@pytest.mark.parametrize("size", [1, 13, 50])
def test_random_overlaps_across_shards_match_reference(spark, size):
    rng = random.Random(size)
    source_text = "".join(rng.choices("ab\0é", k=6000))

    def sample_substring():
        start = rng.randrange(len(source_text))
        return source_text[start : start + rng.randrange(90)]

    rows = [
        (
            rng.randrange(70),
            sample_substring() + sample_substring() + sample_substring(),
        )
        for _ in range(90)
    ]
    assert run_substring_dedup(spark, rows, size, 1500) == reference_substring_dedup(
        rows, size
    )


@pytest.mark.parametrize("size", [1, 50])
def test_splitting_and_compacting_skewed_anchors_preserves_result(
    spark, monkeypatch, size
):
    monkeypatch.setattr(substring_dedup, "_SEGMENTS_PER_ANCHOR", 20)
    monkeypatch.setattr(substring_dedup, "_SEGMENTS_IN_MEMORY", 200)
    passage = generate_text(-1, 12)
    rows = [
        (n, generate_text(n % 150, 3) + passage * (1 + n % 3) + "ab" * (n % 70))
        for n in range(200)
    ]
    assert run_substring_dedup(spark, rows, size, 5000) == reference_substring_dedup(
        rows, size
    )


def test_empty_texts_and_duplicate_ids_do_not_skew_shards(spark):
    empty_text_rows = [(n, "") for n in range(3000)]
    same_id_rows = [(1, str(n)) for n in range(3000)]
    for rows in (empty_text_rows, same_id_rows):
        sharded_df, _ = assign_shards(table(spark, rows), shard_bytes=10_000)
        assert max(to_multiset(sharded_df, "shard").values()) < 400


def test_lowest_doc_id_retains_passage_across_shards(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_SEGMENTS_IN_MEMORY", 5)
    doc0_passage = generate_text(-1, 12)
    doc1_passage = generate_text(-2, 12)
    rows = [
        (1 if n % 3 else n, generate_text(n, n % 7) + doc0_passage + doc1_passage * 2)
        for n in range(1, 150)
    ]
    rows.append((0, doc0_passage))
    assert run_substring_dedup(spark, rows, 50, 5000) == reference_substring_dedup(
        rows, 50
    )


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [(1, None)], []], ids=["odd", "no text", "empty"]
)
def test_edge_case_inputs_match_reference(spark, rows):
    assert run_substring_dedup(spark, rows) == reference_substring_dedup(rows, 50)


def test_sample_documents_match_reference(spark, sample_root):
    data_dir = str(sample_root / "sf0.001")
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    assert to_multiset(queries.repeated_passages(spark, data_dir)) == Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_text),
            len(spans),
            hashlib.sha256(deduped_text).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped_text in reference_substring_dedup(rows, 50)
    )
