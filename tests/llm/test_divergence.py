import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lendscope.llm import divergence, queries
from lendscope.llm.divergence import audit_sources
from lendscope.llm.level_products import joint_tables
from lendscope.llm.specs import SOURCE_DIVERGENCE_SQL
from tests.llm.corpora import assert_matches_sql, edge_case_rows, table
from tests.support import assert_rows, to_multiset, large_data_paths, to_records

SCHEMA = "doc_id long, text string, lang string, source string"


def probabilities(counts, vocab):
    total = sum(counts[term] + 1 for term in vocab)
    return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocab}


def reference_divergence_audit(rows, top_terms):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        lowered = (text or "").encode().lower().decode()
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def rank_by_score(group, scores):
        sorted_scores = sorted(
            scores.items(), key=lambda item: (-item[1], item[0].encode())
        )
        return [(*group, *item, rank) for rank, item in enumerate(sorted_scores, 1)]

    pairs, overused = [], []
    for lang, sources in counts.items():
        vocab = [term for term, count in doc_freqs[lang].items() if count >= 3]
        corpus_probs = probabilities(sum(sources.values(), Counter()), vocab)
        source_probs = {
            source: probabilities(freqs, vocab) for source, freqs in sources.items()
        }
        for source, p in source_probs.items():
            others = {name: q for name, q in source_probs.items() if name != source}
            scores = {
                n: sum((p[t] - q[t]) ** 2 // q[t] for t in vocab)
                for n, q in others.items()
            }
            pairs += rank_by_score((lang, source), scores)
            overrepresented = [
                t for t in vocab if sources[source][t] and p[t] > corpus_probs[t]
            ]
            scores = {
                t: (p[t] - corpus_probs[t]) ** 2 // corpus_probs[t]
                for t in overrepresented
            }
            overused += rank_by_score((lang, source), scores)[:top_terms]
    return pairs, overused


def make_mixed_corpus():
    rng = random.Random(0)
    words = [
        a + b for a in ("a", "B", "é", "É", "￮", "😀", "z") for b in "abcdefghijK_`1"
    ]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    rows = []
    for doc_id in range(200):
        text = rng.choice(" ,\n[").join(rng.choices(words, weights, k=30))
        source = rng.choice(["hot"] * 4 + [None, "", *"abcdeЖ"])
        rows.append((doc_id, text, rng.choice(["en", "en", "", None, "de"]), source))
    rows += [(doc_id, text, "en", "odd") for doc_id, text in edge_case_rows()]
    rows += [
        (1, None, "en", "silent"),
        (2, "1 2", "en", "silent too"),
        (3, "aa", "alone", "only"),
    ]
    return (
        rows + rows[:20] + [(4, "rare", "sparse", "a"), (5, "rare rare", "sparse", "b")]
    )


def test_matches_hand_computed_divergence(spark):
    rows = [(1, "x x x y", "en", "a"), (2, "X-y", "en", "b"), (3, "y,y;x z", "en", "b")]
    audit = audit_sources(table(spark, rows, SCHEMA))
    # P(x), P(y) are 2/3, 1/3 in a; 3/7, 4/7 in b; and 6/11, 5/11 overall, all scaled by 10**9.
    assert_rows(
        audit.pairs, ("en", "a", "b", 231_481_481, 1), ("en", "b", "a", 255_102_039, 1)
    )
    assert_rows(
        audit.terms, ("en", "a", "x", 26_936_026, 1), ("en", "b", "y", 30_055_658, 1)
    )


@pytest.mark.parametrize("blocks", [{}, {"shard_cells": 60, "tile_sources": 3}])
def test_matches_reference_regardless_of_block_size(spark, blocks):
    rows = make_mixed_corpus()
    audit = audit_sources(table(spark, rows, SCHEMA), top_terms=7, **blocks)
    pairs, terms = reference_divergence_audit(rows, 7)
    assert ("sparse", "a", "b", 0, 1) in pairs
    assert_rows(audit.pairs, *pairs)
    assert_rows(audit.terms, *terms)


def test_matches_reference_without_broadcast(spark):
    rows = make_mixed_corpus()
    with large_data_paths(spark):
        audit = audit_sources(table(spark, rows, SCHEMA))
        assert [to_multiset(audit.pairs), to_multiset(audit.terms)] == list(
            map(Counter, reference_divergence_audit(rows, 200))
        )


def test_joint_tables_match_brute_force_counts():
    rng = np.random.default_rng(0)
    left = rng.zipf(1.3, (9000, 3)) % 10**6
    right = rng.zipf(2, (9000, 2)) - 1
    actual = Counter()
    for a, b, rows, columns, terms in joint_tables(left, right):
        cells = zip(
            a.groups[rows], a.counts[rows], b.groups[columns], b.counts[columns]
        )
        actual.update(dict(zip(cells, terms)))
    assert actual == Counter(
        (*a, *b)
        for x, y in zip(left, right)
        for a in enumerate(x)
        for b in enumerate(y)
    )


def test_divergence_is_exact_when_products_exceed_int64():
    counts = {"a": Counter(x=3 * 10**13, y=1), "b": Counter(y=7 * 10**12 + 1)}
    block = {"lang": "en", "tile": 0, "own_tile": 0, "other_tile": 0, "allotted": 2}
    rows = [
        {
            **block,
            "source": source,
            "term": term,
            "count": freqs[term],
            "total": freqs.total() + 2,
        }
        for source, freqs in counts.items()
        for term in (*freqs, None)
    ]
    p, q = (probabilities(freqs, "xy") for freqs in counts.values())
    result = divergence._compute_block_divergence(pa.Table.from_pylist(rows))
    assert result["divergence"][0].as_py() == sum(
        (p[t] - q[t]) ** 2 // q[t] for t in "xy"
    )


def test_empty_table(spark):
    audit = audit_sources(table(spark, [], SCHEMA))
    assert to_records(audit.pairs) == to_records(audit.terms) == []


def test_sample_documents(spark, sample_dir):
    result = queries.source_divergence(spark, sample_dir)
    assert_matches_sql(result, sample_dir, "documents", SOURCE_DIVERGENCE_SQL)
