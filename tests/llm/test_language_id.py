"""Test language identification on synthetic languages generated from two syllable sets."""

import random
import zlib
from collections import Counter

import pytest

from lendscope.llm import language_id, queries
from lendscope.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from tests.llm.corpora import edge_case_rows, table, drop_null_ids
from tests.support import to_multiset, index_by_key, to_records, read_table_rows

SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "north": "ka tor vin sku hel dra om".split(),
    "юг": "ла ми со ре ту ня жи".split(),
}


def generate_language_text(lang, seed, num_words=40):
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def make_training_rows():
    languages = ["north", "north", "юг"] * 30
    return [
        (n, generate_language_text(lang, n), lang)
        for n, lang in enumerate(languages, 100)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (1, None, "north"),
        (2, "12 34", "digits"),
        (3, "hello", None),
        (None, "a", "none"),
    ]
    return train_language_model(
        table(spark, make_training_rows() + invalid_rows, SCHEMA)
    )


def test_dictionary_is_sorted_by_ascending_deduplicated_document_frequency(spark):
    texts = ["Aaa, bbb ccc ccc ccc", "aaa BBB", "aaa!", *["ddd"] * 5]
    rows = [(n, text, "x") for n, text in enumerate(texts)]
    docs = table(spark, rows + rows[-1:], SCHEMA)
    assert train_language_model(docs, dictionary_bytes=8).dictionaries == {
        "x": "bbb aaa "
    }


def test_training_respects_row_and_byte_limits(spark, monkeypatch):
    docs = table(spark, [(n, chr(0x4E00 + n), "ab"[n % 2]) for n in range(400)], SCHEMA)
    dictionaries = train_language_model(docs, max_training_rows=7).dictionaries
    assert [len(words.split()) for words in dictionaries.values()] == [7, 7]
    monkeypatch.setattr(language_id, "MAX_MODEL_BYTES", 80)
    assert len("".join(train_language_model(docs).dictionaries.values()).encode()) == 80


def test_accepts_known_languages_and_rejects_unknown_or_short_texts(spark, model):
    assert list(model.dictionaries) == ["north", "юг"]
    rows = [
        (1, generate_language_text("north", 1).upper().replace(" ", "!! "), "юг"),
        (2, generate_language_text("юг", 2, 4), None),
        (3, "αυτό το κείμενο είναι γραμμένο σε άλλη γλώσσα", "north"),
        (4, "z", "юг"),
    ]
    result = identify_languages(table(spark, rows, SCHEMA), model)
    assert index_by_key(result, "doc_id", "closest", "lang") == {
        1: ("north", "north"),
        2: ("юг", "юг"),
        3: ("north", "und"),
        4: ("north", "und"),
    }
    assert all(
        (row["score"] >= 0.5) == (row["lang"] != "und") for row in to_records(result)
    )


def test_long_text_is_classified_without_truncation(spark, model):
    text = f"{generate_language_text('north', 1, 20)} {'1234 ' * 100_000} {generate_language_text('юг', 2, 300)}"
    assert (
        to_records(identify_languages(table(spark, [(1, text)]), model))[0]["closest"]
        == "юг"
    )


def test_edge_case_rows(spark, model):
    rows = [*edge_case_rows(), (12, "42 ... ́ 😀")]
    docs = table(spark, rows)
    result = identify_languages(docs, model)
    assert result.select("row.*").columns == docs.columns
    assert to_multiset(result, "doc_id") == Counter(
        (doc_id,) for doc_id, _ in drop_null_ids(rows)
    )
    unknown = {
        row["doc_id"]: row["score"]
        for row in to_records(result)
        if row["closest"] == "und"
    }
    assert unknown == {1: 0, 2: 0, 3: 0, 12: 0}
    assert all(0 <= row["score"] <= 1 for row in to_records(result))
    assert to_records(identify_languages(table(spark, []), model)) == []


def test_single_language_and_empty_models(spark, model):
    docs = table(
        spark,
        [(1, generate_language_text("north", 1)), (2, generate_language_text("юг", 2))],
    )
    single_lang_model = LanguageModel({"north": model.dictionaries["north"]})
    actual = index_by_key(
        identify_languages(docs, single_lang_model), "doc_id", "closest", "lang"
    )
    assert actual == {1: ("north", "north"), 2: ("north", "und")}
    empty_model = train_language_model(table(spark, [], SCHEMA))
    assert to_multiset(identify_languages(docs, empty_model), "closest", "score") == {
        ("und", 0): 2
    }


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    results = []
    for name in ("true", "wrong"):
        rows = [
            (n, text, name if is_held_out(n) else lang)
            for n, text, lang in make_training_rows()
        ]
        table(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        results.append(
            to_multiset(queries.document_languages(spark, f"{tmp_path}/{name}"))
        )
    assert results[0] == results[1]


def test_held_out_accuracy_on_sample_documents(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(data_dir, "documents")
    }
    predictions = to_records(queries.document_languages(spark, data_dir))
    assert {row["doc_id"]: row["held_out"] for row in predictions} == {
        n: is_held_out(n) for n in labels
    }
    held_out = [row for row in predictions if row["held_out"]]
    outcomes = Counter(
        (r["lang_pred"] == labels[r["doc_id"]], r["rejected"]) for r in held_out
    )
    assert outcomes[True, False] >= 0.97 * len(held_out)
    assert outcomes[False, False] <= 0.002 * len(held_out)
