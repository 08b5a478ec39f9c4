"""Test leaks of sensitive values into free text. All names, numbers and keys are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from lendscope.functions.permutations import permuted_text
from lendscope.operators.profiling import quotes
from lendscope.operators.profiling.quotes import (
    count_leaks,
    build_sensitive_terms,
    mask_leaked_terms,
)
from lendscope.plans import skew
from lendscope.queries import snapshot
from lendscope.sinks.runs import get_latest_run
from lendscope.sources.literals import create_literal_df
from tests.support import (
    assert_rows,
    to_multiset,
    csv_records,
    index_by_key,
    get_published_path,
    settings,
    read_table_rows,
)

WORD_PATTERN = re.compile(r"[^\W_]+")


def iter_sorted_ngrams(text):
    words = [word.lower() for word in WORD_PATTERN.findall(text or "")]
    for size in (1, 2):
        for start in range(len(words) - size + 1):
            ngram = tuple(sorted(words[start : start + size]))
            if len("".join(ngram)) >= 6:
                yield ngram, range(start, start + size), size == len(words)


def reference_terms(values):
    ngrams = (entry for value in values for entry in iter_sorted_ngrams(value))
    return {
        ngram
        for ngram, _, is_full_value in ngrams
        if is_full_value or ngram[1:] or re.search("[0-9]{6}", ngram[0])
    }


def find_quoted_positions(text, terms):
    return {
        pos
        for ngram, positions, _ in iter_sorted_ngrams(text)
        if ngram in terms
        for pos in positions
    }


def make_texts_df(spark, texts, column="memo"):
    return create_literal_df(spark, enumerate(texts), f"n int, {column} string")


def get_masks(spark, words):
    df = create_literal_df(spark, zip(words), "word string")
    return index_by_key(
        df.withColumn("mask", permuted_text(col("word"), "key")), "word", "mask"
    )


def test_masks_names_and_serial_numbers_and_preserves_other_text(spark):
    sensitive_values = [
        "Orla Venn Tasker",
        "Жуна Келова",
        "R07/00000542",
        "Marisolde",
        "Ana",
        "",
        None,
    ]
    sensitive_terms = build_sensitive_terms(
        {"t": make_texts_df(spark, sensitive_values).drop("n")}
    )
    annotated_texts = [
        "paid by <Orla> <Venn>  <Tasker>.",
        "<VENN>, <orla> called",
        "<келова>\n<ЖУНА>",
        "Заём <00000542>, not 000005420",
        "<Marisolde> and Ana",
        "Tasker met Orla in R07",
        "",
    ]
    texts = [re.sub("[<>]", "", text) for text in annotated_texts] + [None]
    masks = get_masks(spark, set(re.findall("<(.*?)>", "".join(annotated_texts))))
    expected = [
        re.sub("<(.*?)>", lambda match: masks[match[1]], text)
        for text in annotated_texts
    ] + [None]
    df = make_texts_df(spark, texts, "`a.b`").withColumnRenamed("n", "places")
    assert_rows(
        mask_leaked_terms(df, ["a.b"], sensitive_terms, "key"), *enumerate(expected)
    )


@pytest.mark.usefixtures("as_if_large")
def test_leak_counts_and_masks_match_reference_on_random_text(spark):
    rng = random.Random(0)
    words = "al Bo cid Dora Елена ЕЛЕНА farrow Gudrun 12345 123456 x1234567 ёж".split()

    def generate_text(word_count):
        return "".join(
            word + rng.choice(" -/\n") for word in rng.choices(words, k=word_count)
        )

    sensitive_values = {
        name: [generate_text(rng.randint(1, 3)) for _ in range(8)]
        for name in ("one", "two")
    }
    texts = [generate_text(rng.randrange(7)) for _ in range(80)] + [generate_text(5000)]
    texts += [sensitive_values["one"][0]] * 60 + [None] * 20
    sensitive_terms = build_sensitive_terms(
        {
            name: make_texts_df(spark, values).drop("n")
            for name, values in sensitive_values.items()
        }
    )
    df = make_texts_df(spark, texts)

    def build_expected_row(name):
        leaking_texts = [
            text
            for text in texts
            if find_quoted_positions(text, reference_terms(sensitive_values[name]))
        ]
        return (
            "t",
            "memo",
            name,
            "memo",
            sum(map(bool, texts)),
            len(leaking_texts),
            len(set(leaking_texts)),
        )

    assert_rows(
        count_leaks({"t": df.drop("n")}, sensitive_terms),
        *map(build_expected_row, sensitive_values),
    )

    terms = reference_terms(sum(sensitive_values.values(), []))
    masks = get_masks(spark, words)

    def mask_text(text):
        positions = find_quoted_positions(text, terms)
        output_words = (
            masks[w] if pos in positions else w
            for pos, w in enumerate(WORD_PATTERN.findall(text))
        )
        return WORD_PATTERN.sub(lambda _: next(output_words), text)

    expected = [text and mask_text(text) for text in texts]
    assert_rows(
        mask_leaked_terms(df, ["memo"], sensitive_terms, "key"), *enumerate(expected)
    )


def test_detects_contract_numbers_leaked_in_account_titles(spark, sample_dir):
    terms = reference_terms(
        row["contract_no"] for row in read_table_rows(sample_dir, "loans")
    )
    titles = [
        row["title"] for row in read_table_rows(sample_dir, "accounts") if row["title"]
    ]
    leak_counts = Counter(
        title for title in titles if find_quoted_positions(title, terms)
    )
    expected_row = (
        "accounts",
        "title",
        "loans",
        "contract_no",
        len(titles),
        leak_counts.total(),
        len(leak_counts),
    )
    assert expected_row in to_multiset(
        snapshot.quoted_identifier_scan(spark, sample_dir)
    )


def test_scrubbed_copy_has_no_leaks_even_from_excluded_tables(spark, tables, output):
    # The note deliberately contains an invalid UTF-8 byte.
    note = b"\xff Venn Orla, +7 555 010 0001, about R07/00000542"
    person = {
        "client_id": 1,
        "full_name": "Orla Venn",
        "phone": "+7 555 010 0001",
        "note": note,
    }
    data_dir = tables(
        persons=[person], loans=[{"loan_id": 1, "contract_no": "R07/00000542"}]
    )
    selected_tables = ["persons", "participants"]
    assert_rows(
        snapshot.scrubbed_masked_copy(
            spark, data_dir, output=output, key="key", tables=selected_tables
        ),
        ("persons", "note", "persons", "full_name", 1, 1, 1, 0),
        ("persons", "note", "persons", "phone", 1, 1, 1, 0),
        ("persons", "note", "loans", "contract_no", 1, 1, 1, 0),
    )
    (masked_person,) = read_table_rows(get_latest_run(spark, output).path, "persons")
    assert f", {masked_person['phone']}, about " in masked_person["note"]
    assert not re.search("Orla|Venn|00000542", masked_person["note"])


def test_sample_masks_name_of_unsampled_client(spark, tables, output):
    data_dir = tables(
        persons=[{"client_id": 2, "full_name": "Orla Venn"}],
        loans=[{"loan_id": 20}],
        operations=[{"operation_id": 1, "loan_id": 20, "memo": "paid by Orla Venn"}],
    )
    snapshot.masked_consistent_sample(
        spark, data_dir, output=output, key="key", quotes=True
    )
    (operation,) = csv_records(get_published_path(spark, output, "data/operations"))
    assert operation["memo"] == "paid by {Orla} {Venn}".format(
        **get_masks(spark, ["Orla", "Venn"])
    )


def test_frequent_non_sensitive_terms_are_not_shuffled(spark, as_if_large, monkeypatch):
    shuffled_terms = Counter()

    def salted_join_spy(terms_df, *args, **kwargs):
        shuffled_terms.update(to_multiset(terms_df, "term"))
        return skew.salted_join(terms_df, *args, **kwargs)

    monkeypatch.setattr(quotes, "salted_join", salted_join_spy)
    sensitive_terms = build_sensitive_terms(
        {"p": create_literal_df(spark, [("Anna Petrova",)], "name string")}
    )
    memos_df = spark.range(60).selectExpr(
        "concat('Repayment ', id, ' Petrova Anna') AS memo"
    )
    with settings(spark, {skew.ROWS_PER_SLICE: "30"}):
        leaks_df = count_leaks({"o": memos_df}, sensitive_terms)
        assert_rows(leaks_df, ("o", "memo", "p", "name", 60, 60, 60))
    assert (shuffled_terms["anna petrova",], shuffled_terms["repayment",]) == (60, 0)
    assert (
        "lambdafunction" not in leaks_df._jdf.queryExecution().executedPlan().toString()
    )
