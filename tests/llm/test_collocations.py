import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from lendscope.llm import phrase_counts, queries
from lendscope.llm.collocations import mine_collocations
from lendscope.llm.specs import PHRASE_COLLOCATIONS_SQL
from lendscope.llm.word_suffixes import Suffixes
from tests.llm.corpora import assert_matches_sql, edge_case_rows, table
from tests.support import assert_rows, large_data_paths, to_records

SCHEMA = "doc_id long, text string, lang string"


def get_ngrams(words, max_words):
    spans = ((i, k) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    return [tuple(words[i : i + k]) for i, k in spans]


def reference_collocations(rows, max_words, min_count):
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            counts["und" if lang is None else lang].update(get_ngrams(words, max_words))
    for lang, f in counts.items():
        total_words = sum(count for phrase, count in f.items() if len(phrase) == 1)
        frequent = [
            phrase
            for phrase, count in f.items()
            if len(phrase) > 1 and count >= min_count
        ]
        subsumed = {
            p
            for q in frequent
            for p in get_ngrams(q, len(q) - 1)
            if 100 * f[q] >= 80 * f[p]
        }
        results = []
        for phrase in set(frequent) - subsumed:
            splits = [(f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase))]
            scores = [2_000_000 * f[phrase] // sum(split) for split in splits]
            split = splits[scores.index(min(scores))]
            results.append(
                (" ".join(phrase), f[phrase], *split, total_words, min(scores))
            )
        results.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(results, 1))


def make_mixed_corpus():
    rng = random.Random(0)
    parts = ["of the"] * 6 + [
        "New York",
        "as well as",
        "É é",
        "￮ 😀",
        "a\xa0b",
        *"abcdefgh\0",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\r\n", "\v", "?!"]
    rows = [
        (
            n,
            "".join(rng.choice(parts) + rng.choice(separators) for _ in range(60)),
            lang,
        )
        for n, lang in enumerate(["en", "en", "en", None, "und", "", "d e"] * 15)
    ]
    rows += [(doc_id, text, "odd") for doc_id, text in edge_case_rows()]
    return rows + rows[:10] + [(1, "la " * 3000, "en"), (2, "one. word. each", "terse")]


def test_matches_hand_computed_collocations(spark):
    text = "New York City. " * 4 + "new york, new\tideas; new ideas! york\ncity"
    assert_rows(
        mine_collocations(table(spark, [(1, text, None)], SCHEMA), min_count=2),
        ("und", 1, "new york city", 4, 7, 4, 20, 727_272),
        ("und", 2, "new ideas", 2, 7, 2, 20, 444_444),
    )


@pytest.mark.parametrize("min_count", [1, 5, 10_000])
def test_suffix_sort_counts_frequent_phrases_exactly(min_count):
    rng = random.Random(min_count)
    segments = [rng.choices("aaaabbcdefg", k=rng.randrange(9)) for _ in range(1000)]
    suffixes = Suffixes.at_every_word(pa.array(map(" ".join, segments)), 4)
    batches = suffixes.phrase_counts(2, 4, min_count)
    actual = [
        pair for phrases, counts in batches for pair in zip(phrases.to_pylist(), counts)
    ]
    naive_counts = Counter(
        " ".join(ngram)
        for segment in segments
        for ngram in get_ngrams(segment, 4)
        if len(ngram) > 1
    )
    assert sorted(actual) == sorted(
        pair for pair in naive_counts.items() if pair[1] >= min_count
    )


@pytest.mark.parametrize(("max_words", "min_count"), [(2, 1), (4, 3), (6, 2)])
def test_matches_brute_force_reference(spark, max_words, min_count):
    rows = make_mixed_corpus()
    result = mine_collocations(table(spark, rows, SCHEMA), max_words, min_count)
    assert_rows(result, *reference_collocations(rows, max_words, min_count))


def test_oversized_buckets_are_split_up_to_max_phrase_length(spark, monkeypatch):
    calls = []
    original = phrase_counts.materialize_counting
    monkeypatch.setattr(
        phrase_counts,
        "materialize_counting",
        lambda *args: calls.append(1) or original(*args),
    )
    rows = [row for row in make_mixed_corpus() if row[2] != "odd"]
    rows += [(3, "x y z " + "w" * 900, "en")] * 3
    with large_data_paths(spark):
        result = mine_collocations(table(spark, rows, SCHEMA), 4, 3, bucket_bytes=300)
        assert_rows(result, *reference_collocations(rows, 4, 3))
    assert len(calls) == 3


def test_empty_table_and_empty_texts(spark):
    for rows in ([], [(1, None, None), (2, " . ", "en")]):
        assert to_records(mine_collocations(table(spark, rows, SCHEMA))) == []


def test_sample_documents(spark, sample_dir):
    result = queries.phrase_collocations(spark, sample_dir)
    assert_matches_sql(result, sample_dir, "documents", PHRASE_COLLOCATIONS_SQL)
