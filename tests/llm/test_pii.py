"""Test PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re
import time
from collections import Counter, defaultdict

import pytest

from lendscope.llm import queries
from lendscope.llm.pii import find_personal_data, redact
from lendscope.llm.pii_mentions import KINDS, find_mentions, find_seeds, shape_of
from tests.llm.corpora import edge_case_rows, generate_text, table, drop_null_ids
from tests.support import to_multiset, index_by_key, to_records, read_table_rows


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    terms = [digit * (1 + i % 2) for i, digit in enumerate(extract_digits(match)[::-1])]
    return (
        13 <= len(terms) <= 19
        and sum(term - 9 * (term > 9) for term in terms) % 10 == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_seed_matches(text):
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_seeds_match_reference_regexes():
    rng = random.Random(0)
    parts = [*"@@...  -+(_é0a", "1", "25", "256", "0001", "b.c", "1.2.", "+44"]
    parts.append("4111 1111 1111 1111")
    kind_counts = Counter()
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(25)))
        assert list(find_seeds(text)) == reference_seed_matches(text)
        kind_counts.update(kind for (_, _, kind), _ in find_mentions(text))
    assert min(kind_counts[kind] for kind in KINDS) > 10


@pytest.mark.parametrize("unit", ["1", "a", "a@", "1 ", "+1", "1.", "a-"])
def test_scan_time_is_linear_on_repetitive_input(unit):
    start_time = time.process_time()
    find_mentions(unit * 200_000 + " @ 1")
    assert time.process_time() - start_time < 3


def make_chained_corpus():
    """Build a corpus that requires multiple bootstrapping passes.

    "reach me at" is learned from seed phone numbers. "my pager shows" can only be learned from
    the new instances that the first pattern extracts.
    """
    texts = [f"reach me at +1 (555) 010-{number:04d}" for number in range(40)]
    texts += [f"reach me at 555-01{number:02d}" for number in range(12)]
    texts += [f"my pager shows 555-01{number:02d}" for number in range(12)]
    texts += [
        "😀 my pager shows PG-77310.",
        "invoice number 20260615",
        "reach me at home",
    ]
    return [
        (doc_id, f"{text}\n{generate_text(doc_id, 5)}")
        for doc_id, text in enumerate(texts)
    ]


def test_patterns_discover_identifiers_over_several_passes(spark):
    docs = table(spark, make_chained_corpus())
    findings = find_personal_data(docs)
    spans = index_by_key(findings.documents, "doc_id", "spans")
    assert [tuple(span.values())[:4] for span in spans[64]] == [
        ("phone", 17, 25, False)
    ]
    assert (
        1
        == spans[0][0]["confidence"]
        > spans[40][0]["confidence"]
        > spans[64][0]["confidence"]
    )
    assert spans[65] == spans[66] == []
    assert (
        index_by_key(findings.patterns, "pattern", "kind")["my pager shows *"]
        == "phone"
    )

    one_pass = index_by_key(
        find_personal_data(docs, passes=1).documents, "doc_id", "spans"
    )
    assert one_pass[40] and not one_pass[64]


def reference_bootstrap(texts):
    """Bootstrap patterns until convergence; return (confidence, kind) for each accepted value."""
    seeds, instances = {}, defaultdict(set)
    for text in texts:
        for (start, end, kind), patterns in find_mentions(text):
            seeds |= {text[start:end]: (1, kind)} if kind else {}
            for pattern in patterns:
                instances[pattern].add(text[start:end])
    known = dict(seeds)
    while True:
        candidates = defaultdict(list)
        for values in instances.values():
            support, unknown = Counter({"": 0}), values - known.keys()
            for confidence, kind in map(known.get, values - unknown):
                support[kind] += confidence
            shapes = set(map(shape_of, values - unknown - seeds.keys()))
            penalty = 2 + sum(
                0.01 if shape_of(value) in shapes else 0.25 for value in unknown
            )
            best = max(
                (weight / (support.total() + penalty), kind)
                for kind, weight in support.items()
            )
            for value in unknown if best[0] >= 0.7 else ():
                candidates[value].append(best)
        if not candidates:
            return known
        known |= {
            value: max(scored_kinds) for value, scored_kinds in candidates.items()
        }


def test_long_pattern_chain_matches_reference_bootstrap(spark):
    cues = ["first", "second", "third", "fourth", "fifth"]
    texts = [f"first cue +1 (555) 010-{number:04d}" for number in range(200)]
    for step in range(len(cues)):
        texts += [
            f"{cue} cue {'x' * step}x-{n:05d}"
            for cue in cues[step:][:2]
            for n in range(80)
        ]
    texts += [f"rival cue 10.0.0.{n}" for n in range(80)]
    texts += [f"rival cue x-{n:05d}" for n in range(81)]
    known = reference_bootstrap(texts)
    assert [known[value][1] for value in ("xxxxx-00079", "x-00079", "x-00080")] == [
        "phone",
        "phone",
        "ip",
    ]
    actual = index_by_key(
        find_personal_data(table(spark, enumerate(texts))).documents, "doc_id", "spans"
    )
    for doc_id, text in enumerate(texts):
        expected = [
            known[value] for value in [text.partition("cue ")[2]] if value in known
        ]
        spans = [
            (pytest.approx(span["confidence"], 1e-4), span["kind"])
            for span in actual[doc_id]
        ]
        assert spans == expected


def test_context_learned_from_seed_secrets_detects_other_keys(spark):
    rng = random.Random(0)
    keys = [f"{rng.getrandbits(96):024x}" for _ in range(100)] + [
        "deadbeef" * 2 + "12345678"
    ]
    texts = [f"{generate_text(n, 3)} unlock={key}" for n, key in enumerate(keys)]
    texts += [f"see AKIA{'X' * 16}.", "model Zebra2000x is in stock"]
    actual = index_by_key(
        find_personal_data(table(spark, enumerate(texts))).documents, "doc_id", "spans"
    )
    kinds = [[span["kind"] for span in actual[n]] for n in range(len(texts))]
    assert kinds == [["secret"]] * 102 + [[]]
    assert actual[101][0]["is_seed"] and not actual[100][0]["is_seed"]


def test_luhn_false_positives_do_not_propagate_to_similar_numbers(spark):
    rows = [(n, f"invoice number {4000_0000_0000_0000 + n}") for n in range(300)]
    actual = to_records(find_personal_data(table(spark, rows)).documents)
    assert sum(len(row["spans"]) for row in actual) == 30


def test_learns_new_kind_from_labeled_examples(spark):
    rows = [
        (n, f"{generate_text(n, 4)} badge=S{n:06d} from 10.0.0.{n}") for n in range(20)
    ]
    examples = [(f"S{n:06d}", "badge") for n in range(12)] + [
        (None, "badge"),
        ("S000019", None),
    ]
    examples_df = table(spark, examples, "value string, kind string")
    spans = index_by_key(
        find_personal_data(table(spark, rows), examples_df).documents, "doc_id", "spans"
    )
    assert [[span["kind"] for span in spans[n]] for n in range(20)] == [
        ["ip", "badge"]
    ] * 20


def test_edge_case_and_duplicate_rows_are_redacted_without_learning_patterns(spark):
    duplicates = [
        (doc_id, "please write to ann@example.org") for doc_id in (*range(20, 60), 20)
    ]
    rows = (
        edge_case_rows()
        + duplicates
        + [(60, "please write to BOX-12345"), (61, "+4111111111119 x")]
    )
    docs = table(spark, rows)
    findings = find_personal_data(docs)
    actual = Counter(
        (row["doc_id"], len(row["spans"])) for row in to_records(findings.documents)
    )
    span_counts = {**dict.fromkeys(range(20, 60), 1), 61: 2}
    assert actual == Counter(
        (doc_id, span_counts.get(doc_id, 0)) for doc_id, _ in drop_null_ids(rows)
    )

    masked = {
        **dict.fromkeys(range(20, 60), "please write to [EMAIL]"),
        61: "[PHONE] x",
    }
    redacted = redact(docs, findings)
    assert redacted.columns == docs.columns
    assert to_multiset(redacted, "doc_id", "text") == Counter(
        (doc_id, masked.get(doc_id, text)) for doc_id, text in drop_null_ids(rows)
    )


def test_empty_table(spark):
    docs = table(spark, [])
    findings = find_personal_data(docs)
    assert to_records(findings.documents) == to_records(redact(docs, findings)) == []


def find_secret_spans(text):
    return [match.span() for match in re.finditer(r"(?i)\b[0-9a-f]{40}\b", text)]


def test_sample_documents(spark, sample_dir):
    expected, spans = Counter(), {}
    for row in read_table_rows(sample_dir, "documents"):
        seeds = reference_seed_matches(row["text"])
        counts = [sum(kind == seed_kind for _, _, seed_kind in seeds) for kind in KINDS]
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in seeds)
        expected[
            row["doc_id"], *counts, hashlib.sha256(serialized.encode()).hexdigest()
        ] += 1
        secrets = [
            f"secret:{start}:{end}" for start, end in find_secret_spans(row["text"])
        ]
        spans[row["doc_id"]] = ",".join(filter(None, [serialized, *secrets])), len(
            seeds + secrets
        )
    result = queries.personal_data(spark, sample_dir).toArrow()
    assert to_multiset(result.drop_columns(["spans", "n_spans"])) == expected
    assert index_by_key(result, "doc_id", "spans", "n_spans") == spans


def test_secret_precision_and_recall_with_ten_percent_labeled(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    ground_truth = {
        (row["doc_id"], start, end): row["text"][start:end]
        for row in read_table_rows(data_dir, "documents")
        for start, end in find_secret_spans(row["text"])
    }
    seed_values = sorted(set(ground_truth.values()))[::10]
    examples = table(
        spark, [(value, "secret") for value in seed_values], "value string, kind string"
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    result = find_personal_data(docs, examples, seed_secrets=False).documents
    secrets = result.selectExpr("doc_id", "inline(spans)").where("kind = 'secret'")
    detected_spans = set(to_multiset(secrets, "doc_id", "start", "end"))
    held_out = {
        span for span, value in ground_truth.items() if value not in seed_values
    }
    assert len(detected_spans & held_out) >= 0.9 * len(held_out) > 100
    assert len(detected_spans - set(ground_truth)) <= 0.05 * len(detected_spans)
