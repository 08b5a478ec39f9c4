import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from lendscope.models.late_repayment import SCORECARD_SCHEMA, label_loans, with_risk
from lendscope.queries import catalog, lending
from lendscope.queries.period import MID_YEAR
from lendscope.queries.specs import load_spec_sql
from lendscope.sources.literals import create_literal_df
from lendscope.sources.tables import read_tables
from tests.builders import make_late_repayment
from tests.support import (
    to_multiset,
    day,
    index_by_key,
    get_published_path,
    to_records,
    run_sql,
    read_table_rows,
)


@pytest.fixture(scope="module")
def large_sample(sample_root):
    return str(sample_root / "sf0.1")


def area_under_curve(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_risk_model_holdout_auc_meets_client_score_baseline(
    spark, large_sample, output
):
    scored_df = lending.late_repayment_model(spark, large_sample, output=output)
    test_rows = [row for row in to_records(scored_df) if row["fold"] == "test"]
    labels = [row["is_late"] for row in test_rows]
    sql = "SELECT loan_id, coalesce(points, 600) p FROM loans LEFT JOIN persons USING (client_id)"
    points = index_by_key(run_sql(large_sample, sql), "loan_id", "p")
    auc = area_under_curve([row["risk"] for row in test_rows], labels)
    assert (
        auc
        >= area_under_curve([-points[row["loan_id"]] for row in test_rows], labels)
        > 0.7
    )

    (metrics,) = to_records(pq.read_table(get_published_path(spark, output, "quality")))
    assert (metrics["loans"], metrics["auc"]) == (
        len(test_rows),
        pytest.approx(auc, abs=1e-4),
    )
    assert to_multiset(
        lending.late_repayment_model(spark, large_sample)
    ) == to_multiset(scored_df)


def test_every_edge_case_loan_gets_label_fold_and_risk(spark, odd_dir):
    history = run_sql(odd_dir, load_spec_sql("loan_repayment_history"))
    counts = index_by_key(history, "loan_id", "repayments", "late_repayments")
    result = lending.late_repayment_model(spark, odd_dir)
    predictions = index_by_key(result, "loan_id", "fold", "is_late", "risk")
    assert len(predictions) == len(counts)
    for loan in read_table_rows(odd_dir, "loans"):
        (repayment_count, late_count), issued_on = (
            counts[loan["loan_id"]],
            loan["issued_on"],
        )
        fold, is_late, risk = predictions[loan["loan_id"]]
        assert is_late == (late_count > 0 if repayment_count else None)
        if repayment_count and issued_on:
            assert fold == ("train" if issued_on < MID_YEAR else "test")
        else:
            assert fold == "unlabelled"
        assert 0 <= risk <= 1


@pytest.mark.parametrize(("issued_on", "risk"), [(day(0), 1 / 2), (day(-300), 2 / 3)])
def test_risk_falls_back_to_base_rate_without_both_training_classes(
    spark, tables, issued_on, risk
):
    loans = [{"loan_id": 1, "issued_on": issued_on}, {"loan_id": 2}]
    data_dir = tables(loans=loans, operations=[make_late_repayment(1, 1, 5)])
    risks = index_by_key(
        lending.late_repayment_model(spark, data_dir), "loan_id", "risk"
    )
    assert risks == pytest.approx({1: risk, 2: risk})


def test_category_model_holdout_accuracy_beats_majority_class_baseline(
    spark, large_sample, output
):
    predictions = to_records(
        catalog.procedure_category_model(spark, large_sample, output=output)
    )
    test_rows = [row for row in predictions if row["fold"] == "test"]
    accuracy = np.mean([row["suggested"] == row["category"] for row in test_rows])
    baseline_accuracy = max(
        Counter(row["category"] for row in test_rows).values()
    ) / len(test_rows)
    assert accuracy > baseline_accuracy + 0.3
    (metrics,) = to_records(pq.read_table(get_published_path(spark, output, "quality")))
    assert list(metrics.values()) == pytest.approx(
        [len(test_rows), accuracy, baseline_accuracy]
    )


def get_suggestions(spark, tables, sources):
    rows = [
        {"db_id": 1, "kind": "procedure", "object_name": name, "source_text": source}
        for name, source in sources.items()
    ]
    result = catalog.procedure_category_model(spark, tables(catalog_rows=rows))
    return index_by_key(result, "procedure_name", "fold", "suggested")


def test_suggestions_use_source_text_not_procedure_names(spark, tables):
    training = {"hp_a ": "update t", "GET_AB": "select x"}
    sources = training | {"HP_AB": "select", "Z": "UPDATE", "N": None}
    assert get_suggestions(spark, tables, sources) == {
        "hp_a": ("train", "HP_"),
        "GET_AB": ("train", "GET_"),
        "HP_AB": ("test", "GET_"),
        "Z": ("unlabelled", "HP_"),
    }


@pytest.mark.parametrize(
    ("training", "suggested"),
    [({}, None), ({"HP_A": ""}, "HP_"), ({"HP_A": "a"}, "HP_")],
)
def test_suggestions_with_empty_or_minimal_training_data(
    spark, tables, training, suggested
):
    assert get_suggestions(spark, tables, {"Z": "x", **training})["Z"] == (
        "unlabelled",
        suggested,
    )


def test_category_model_learns_from_rare_predictive_tokens(spark, tables, as_if_large):
    rng, sources = random.Random(0), {}
    for index in range(4000):
        prefix = rng.choice(["HP_", "GET_", "FIND_", "PRINT_"])
        name = f"{prefix}{index}{'X' * rng.randrange(5)}"
        sources[name] = f"begin select v{index} from t_{prefix}{rng.randrange(30)} end"
    suggestions = get_suggestions(spark, tables, sources)
    is_correct = [
        name.startswith(category)
        for name, (fold, category) in suggestions.items()
        if fold == "test"
    ]
    assert len(is_correct) > 300 and np.mean(is_correct) > 0.95


def test_high_cardinality_product_codes_get_individual_weights(
    spark, tables, output, as_if_large
):
    loans = [
        {
            "loan_id": n,
            "product_code": f"p{n % 200}",
            "issued_on": day(-300 if n < 4000 else 0),
        }
        for n in range(4400)
    ]
    operations = [make_late_repayment(n, n, 5 * (n % 2)) for n in range(4400)]
    data_dir = tables(loans=loans, operations=operations)
    predictions = to_records(
        lending.late_repayment_model(spark, data_dir, output=output)
    )
    assert all((row["risk"] > 0.5) == row["is_late"] for row in predictions)
    scorecard = pq.read_table(get_published_path(spark, output, "scorecard"))
    assert to_multiset(scorecard, "feature")[("product_code",)] == 200


def test_outlier_features_are_clipped_unless_clipping_is_disabled(spark, tables):
    person = {"client_id": 1, "points": 1600}
    data_dir = tables(loans=[{"loan_id": 1, "client_id": 1}], persons=[person])
    inputs = read_tables(spark, data_dir, "loans", "persons", "operations")
    scorecard_df = create_literal_df(spark, [("points", None, 0.1)], SCORECARD_SCHEMA)
    for max_distance, log_odds in ((5, 0.5), (math.inf, 1)):
        labelled_df = label_loans(*inputs, day(), max_distance)
        (loan,) = to_records(with_risk(labelled_df, scorecard_df))
        assert loan["risk"] == pytest.approx(1 / (1 + math.exp(-log_odds)))
