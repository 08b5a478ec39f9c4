"""The abusive sentences and words in these tests are made up."""

import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from lendscope.llm import queries, toxicity, toxicity_lexicon
from lendscope.llm.boosting import BoostedTrees, CalibratedTrees, isotonic_curve
from lendscope.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from lendscope.llm.toxicity_features import FEATURES, Lexicon, extract_text_features
from lendscope.llm.toxicity_lexicon import learn_lexicons
from lendscope.plans.lineage import materialize_selection
from lendscope.sources.literals import create_literal_df
from tests.llm.corpora import edge_case_rows, generate_text, table, drop_null_ids
from tests.support import to_multiset, index_by_key, to_records, read_table_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def make_labelled_corpus(ids):
    """Return rows and labels. Every fourth text has a made-up slur absent from built-in lexicons."""
    rows = [
        (n, generate_text(n, 30) + (" Zorgwump!" if n % 4 == 0 else "")) for n in ids
    ]
    return rows, [(n, int(n % 4 == 0)) for n in ids]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_features_detect_obfuscation_second_person_and_shouting():
    texts = [
        "Thank you",
        " an 1d10t, they SAY you are!! ",
        "stuuupid l.o.s.e.r blorg zorges",
        "",
    ]
    features = extract_text_features(
        pa.array(texts), Lexicon(words={"blorg": 1}, stems={"zorg": 1})
    )
    polite, targeted, abusive, empty = (dict(zip(FEATURES, row)) for row in features)
    assert (polite["second_person_density"], polite["second_person_proximity"]) == (
        0.5,
        0,
    )
    assert (targeted["insult_count"], targeted["insult_density"]) == pytest.approx(
        (1, 1 / 6)
    )
    assert targeted["second_person_proximity"] == pytest.approx(1 / 3)
    assert targeted["capitals_rate"] == pytest.approx(3 / len(texts[1]))
    for name in ("obfuscation_rate", "shouting_rate", "repeated_punctuation_rate"):
        assert targeted[name] == pytest.approx(1 / 6)
    assert [abusive[f"{name}_count"] for name in ("insult", "word", "stem")] == [
        2,
        1,
        1,
    ]
    assert (abusive["abuse_peak"], abusive["second_person_proximity"]) == (4, 0)
    assert not any(empty.values())


def test_isotonic_fit_pools_violators():
    scores, probabilities = isotonic_curve(
        np.array([1, 2, 3, 3, 4.0]), np.array([0, 1, 0, 0, 1])
    )
    assert np.interp([1, 2, 3, 4], scores, probabilities) == pytest.approx(
        [0, 1 / 3, 1 / 3, 1]
    )


def test_trees_learn_feature_interaction_and_are_calibrated_on_holdout():
    rng = np.random.default_rng(0)
    features = rng.random((24_000, 3))
    true_probs = np.where((features[:, 0] > 0.5) & (features[:, 1] > 0.6), 0.8, 0.1)
    labels = (rng.random(len(features)) < true_probs).astype(int)
    model = CalibratedTrees.fit(
        features[:20_000], labels[:20_000], np.arange(20_000) % 2 == 0
    )
    assert (
        np.abs(model.probabilities(features[20_000:]) - true_probs[20_000:]).mean()
        < 0.03
    )


def test_scores_are_monotonically_non_decreasing_in_features():
    rng = np.random.default_rng(1)
    features = rng.random((2000, 3))
    labels = rng.integers(2, size=2000)
    model = CalibratedTrees.fit(features, labels, np.arange(2000) % 2 == 0)
    increased_features = features + rng.random(features.shape) / 4
    assert (
        model.probabilities(increased_features) >= model.probabilities(features) - 1e-12
    ).all()


def test_detects_learned_word_among_edge_cases_and_at_end_of_long_text(spark):
    rows, labels = make_labelled_corpus(range(100, 300))
    rows += [
        *edge_case_rows(),
        *rows[:3],
        (50, generate_text(50, 40_000) + " zorgwump"),
    ]
    labels = [*labels[:150], *labels[:5], (None, 1), (6, None), (7, 3), (12345, 1)]
    docs = table(spark, rows)
    model = train_toxicity_model(
        docs, table(spark, labels, LABELS_SCHEMA), max_training_rows=120
    )
    assert model.lexicon.words["zorgwump"] == 1
    scores = to_records(score_toxicity(docs, model))
    assert len(scores) == len(drop_null_ids(rows)) and all(
        0 <= row["score"] <= 1 for row in scores
    )
    filtered_df = drop_toxic(docs, ToxicityModel.from_json(model.to_json()))
    assert filtered_df.columns == docs.columns
    clean_rows = [row for row in drop_null_ids(rows) if "orgwump" not in (row[1] or "")]
    assert to_multiset(filtered_df, "doc_id", "text") == Counter(clean_rows)


def test_training_deduplicates_examples_and_shuffles_only_duplicates(
    spark, monkeypatch
):
    rows, labels = make_labelled_corpus(range(100, 140))
    rows += [*edge_case_rows(), rows[0], (200, rows[1][1]), (201, rows[2][1])]
    labels += [*((n, 0) for n in (1, 2, 3, 6, 7, 200, None)), (201, 1)]
    docs = table(spark, rows)
    lexicon_inputs = []
    distinct_inputs = []
    distinct = type(docs).distinct
    monkeypatch.setattr(
        type(docs), "distinct", lambda df: distinct_inputs.append(df) or distinct(df)
    )
    monkeypatch.setattr(
        toxicity,
        "learn_lexicons",
        lambda df: lexicon_inputs.append(df) or learn_lexicons(df),
    )
    train_toxicity_model(docs, table(spark, labels, LABELS_SCHEMA))
    label_by_id = dict(labels)
    example_counts = Counter(
        (text or "", label_by_id[n])
        for n, text in drop_null_ids(rows)
        if n in label_by_id
    )
    assert to_multiset(lexicon_inputs[0], "text", "toxic") == Counter(
        set(example_counts)
    )
    assert to_multiset(distinct_inputs[0], "text", "toxic") == {
        row: n for row, n in example_counts.items() if n > 1
    }


def test_dedup_preserves_distinct_texts_on_hash_collision(spark):
    rows = [("a", 1), ("a", 1), ("b", 1), ("c", 2)]
    examples = toxicity._deduplicate_sample(
        create_literal_df(spark, rows, "text string, text_hash long")
    )
    assert to_multiset(examples, "text", "text_hash") == Counter(set(rows))


def test_small_selection_is_coalesced_into_one_partition(spark):
    materialized_df = materialize_selection(
        spark.range(0, 400, numPartitions=40).where("id % 10 = 0")
    )
    assert to_multiset(materialized_df.select(spark_partition_id())) == {(0,): 40}


def test_toxic_near_duplicates_do_not_inflate_benign_word_weights(spark):
    rows, labels = make_labelled_corpus(range(400))
    words = generate_text(-1, 150).split()
    for n in range(1000, 1100):
        edited_words = [
            *words[: n % 150],
            generate_text(n, 1),
            *words[n % 150 :],
            "zorgwump",
        ]
        rows.append((n, " ".join(edited_words)))
        labels.append((n, 1))
    model = train_toxicity_model(
        table(spark, rows), table(spark, labels, LABELS_SCHEMA)
    )
    assert [word for word, weight in model.lexicon.words.items() if weight > 0.5] == [
        "zorgwump"
    ]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = table(spark, [(1, "some text"), (2, None)])
    model = train_toxicity_model(docs, table(spark, labels, LABELS_SCHEMA))
    actual = index_by_key(score_toxicity(docs, model), "doc_id", "score")
    assert actual == pytest.approx({1: score, 2: score}, abs=0.01)
    assert to_records(score_toxicity(table(spark, []), model)) == []


def test_held_out_labels_do_not_change_any_score(spark, tmp_path):
    rows, labels = make_labelled_corpus(range(120))
    results = []
    for flip in (False, True):
        data_dir = tmp_path / str(flip)
        run_labels = [
            (doc_id, toxic ^ (flip and is_held_out(doc_id))) for doc_id, toxic in labels
        ]
        table(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
        create_literal_df(spark, run_labels, LABELS_SCHEMA).write.parquet(
            f"{data_dir}/labels.parquet"
        )
        results.append(to_multiset(queries.toxicity_scores(spark, str(data_dir))))
    assert results[0] == results[1]


def test_held_out_precision_and_recall_on_sample_documents(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    predictions = index_by_key(
        queries.toxicity_scores(spark, data_dir), "doc_id", "held_out", "predicted"
    )
    assert all(
        held_out == is_held_out(doc_id) for doc_id, (held_out, _) in predictions.items()
    )
    labels = [
        row for row in read_table_rows(data_dir, "labels") if is_held_out(row["doc_id"])
    ]
    confusion_matrix = Counter(
        (row["toxic"], predictions[row["doc_id"]][1]) for row in labels
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
    # Allow lower recall: about 6% of the sample's toxic texts are noise with no abusive words left.
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )


def holdout_confusion_matrix(spark, rows, labels):
    """Train on doc_id < 400 and return (label, prediction) counts for the remaining documents."""
    docs = table(spark, rows)
    model = train_toxicity_model(
        docs, table(spark, labels, LABELS_SCHEMA).where("doc_id < 400")
    )
    scores = index_by_key(
        score_toxicity(docs.where("doc_id >= 400"), model), "doc_id", "score"
    )
    return Counter(
        (toxic, scores[doc_id] >= 0.5) for doc_id, toxic in labels if doc_id >= 400
    )


def test_very_long_toxic_text_does_not_dominate_training(spark):
    rows, labels = make_labelled_corpus(range(600))
    rows.append((-1, f"{generate_text(-1, 300_000)} zorgwump"))
    confusion_matrix = holdout_confusion_matrix(spark, rows, [*labels, (-1, 1)])
    assert confusion_matrix == {(1, True): 50, (0, False): 150}


@pytest.mark.parametrize("footer_words", [60, 2000])
def test_boilerplate_footer_does_not_affect_predictions(spark, footer_words):
    (rows, labels), footer = make_labelled_corpus(range(600)), generate_text(
        -footer_words, footer_words
    )
    rows = [(doc_id, f"{text}\n{footer}") for doc_id, text in rows]
    assert holdout_confusion_matrix(spark, rows, labels) == {
        (1, True): 50,
        (0, False): 150,
    }


def test_lexicon_weights_match_document_frequency_reference(spark):
    rng = random.Random(0)
    words = sorted(set(generate_text(0, 300).split()))
    texts = [rng.choices(words[: 150 if n % 3 else 300], k=20) for n in range(120)]
    rows = [
        (n, " ".join(text), int(n % 3 == 0), n // 20) for n, text in enumerate(texts)
    ]
    examples = create_literal_df(
        spark, rows, "text_hash long, text string, toxic int, fold int"
    )
    prior = 41 / 122
    for held_out_fold, lexicon in enumerate(learn_lexicons(examples)):
        train_rows = [
            (text, label) for _, text, label, fold in rows if fold != held_out_fold
        ]
        doc_freq = Counter(
            (word, label) for text, label in train_rows for word in set(text.split())
        )
        expected = {}
        for word in (
            word for word in words if doc_freq[word, 1] > doc_freq[word, 0] + 1
        ):
            odds = (
                0.002
                * (0.1 + 0.9 / prior) ** doc_freq[word, 1]
                * 0.1 ** doc_freq[word, 0]
            )
            expected[word] = round(odds / (1 + odds), 2)
        assert (
            lexicon.words
            == {word: weight for word, weight in expected.items() if weight}
            != {}
        )


def test_clean_term_counts_are_prefiltered_by_toxic_terms_before_shuffle(
    spark, monkeypatch
):
    texts = [(f"zorgwump often {generate_text(n, 5)}", 1) for n in range(8)] + [
        ("", 1),
        (" ", 0),
    ]
    texts += [(f"often {generate_text(n, 100)}", 0) for n in range(100, 140)]
    rows = [(n, text, toxic, n % 6) for n, (text, toxic) in enumerate(texts)]
    examples = create_literal_df(
        spark, rows, "text_hash long, text string, toxic int, fold int"
    )
    filter_calls = []
    original_filter = toxicity_lexicon.sieved

    def record_filter_call(counts, *args):
        filter_calls.append((counts, original_filter(counts, *args)))
        return filter_calls[-1][1]

    monkeypatch.setattr(toxicity_lexicon, "sieved", record_filter_call)
    assert list(learn_lexicons(examples)[-1].words) == ["zorgwump"]
    ((unfiltered_df, filtered_df),) = filter_calls
    assert (
        filtered_df.where("term = 'often'").agg(F.sum(col("texts")[0])).first()[0] == 40
    )
    assert filtered_df.count() < unfiltered_df.count() / 10


def test_root_split_matches_exhaustive_search():
    rng = np.random.default_rng(2)
    features = rng.integers(8, size=(300, 4)).astype(float)
    labels = (features[:, 2] + rng.normal(size=300) > 4).astype(int)
    prior = (labels.sum() + 1) / 302

    def compute_gain(feature, threshold):
        children = (
            labels[features[:, feature] < threshold],
            labels[features[:, feature] > threshold],
        )
        return sum(
            (child - prior).sum() ** 2 / (len(child) * prior * (1 - prior) + 1)
            for child in children
        )

    trees = BoostedTrees.fit(features, labels)
    best_split = max(
        product(range(4), np.arange(7) + 0.5), key=lambda split: compute_gain(*split)
    )
    assert (trees.features[0, 0], trees.thresholds[0, 0]) == best_split
