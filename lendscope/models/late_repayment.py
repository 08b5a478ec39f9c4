"""A scorecard for late-repayment risk.

The model is a logistic regression stored as a human-readable table of weights: one per numeric
feature, and one for every country, product and citizenship seen in training, however rare.
"""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    ln,
    signum,
    sqrt,
    when,
    year,
)

from lendscope.functions.nulls import or_zero
from lendscope.operators.lending.history import summarise_repayments
from lendscope.plans.lineage import materialize
from lendscope.plans.skew import lookup_join, salted_join
from lendscope.sources.literals import create_literal_df

SCORECARD_SCHEMA = "feature string, level string, weight double"
QUALITY_SCHEMA = "loans bigint, late_loans bigint, auc double, brier_score double"

INTERCEPT = "intercept"
NUMERIC_COLUMNS = ("amount", "points", "birth_date", "salary")
CATEGORICAL_COLUMNS = ("country", "product_code", "citizenship")

# Shrink each level's weight by this many standard errors, so noise alone rarely makes it non-zero.
_LEVEL_REGULARIZATION = 2.0

# Floating-point sums across partitions vary slightly by run; rounding keeps weights reproducible.
_WEIGHT_DECIMALS = 5

# Clip scaled features to this magnitude, so that outliers such as typos cannot distort the fit.
MAX_DISTANCE = 5.0


def _numeric_features() -> dict[str, Column]:
    """Return centred, scaled features and missing-value indicators. Nulls are later filled with 0."""
    return {
        "points": (col("points").cast("double") - 600) / 100,
        "log_amount": ln(col("amount").cast("double") / 20_000),
        "log_salary": ln(col("salary").cast("double") / 40_000),
        "birth_decade": (year("birth_date") - 1980) / 10,
        "points_missing": col("points").isNull(),
        "salary_missing": col("salary").isNull(),
    }


def _model_terms() -> dict[str, Column]:
    """Return the numeric features with nulls filled with 0 and clipped to ``max_distance``."""
    low = -col("max_distance")
    high = col("max_distance")
    return {
        name: greatest(least(or_zero(feature.cast("double")), high), low)
        for name, feature in _numeric_features().items()
    }


def label_loans(
    loans: DataFrame,
    persons: DataFrame,
    operations: DataFrame,
    test_from: date,
    max_distance: float = MAX_DISTANCE,
) -> DataFrame:
    """Return every loan with its features, ``fold`` and ``is_late`` (null without repayments).

    Labelled loans issued before ``test_from`` are used for training and later ones for testing.
    ``max_distance`` is the clipping bound for scaled numeric features; infinity disables clipping.
    """
    is_late = col("late_repayments") > 0
    fold = (
        when(is_late.isNull() | col("issued_on").isNull(), "unlabelled")
        .when(col("issued_on") < test_from, "train")
        .otherwise("test")
    )
    return (
        salted_join(loans, persons, ["client_id"], "left", spread_by="loan_id")
        .join(summarise_repayments(operations), "loan_id", "left")
        .select(
            "loan_id",
            fold.alias("fold"),
            is_late.alias("is_late"),
            lit(float(max_distance)).alias("max_distance"),
            *NUMERIC_COLUMNS,
            *CATEGORICAL_COLUMNS,
        )
    )


def fit_scorecard(training: DataFrame) -> DataFrame:
    """Fit the scorecard weights. If either class is missing, fit only a smoothed base rate."""
    spark = training.sparkSession
    loan_count, late_count = training.agg(count("*"), count_if("is_late")).first()
    if late_count in (0, loan_count):
        log_odds = math.log((late_count + 1) / (loan_count - late_count + 1))
        return create_literal_df(spark, [(INTERCEPT, None, log_odds)], SCORECARD_SCHEMA)
    examples = training.select(
        col("is_late").cast("double").alias("label"),
        array_to_vector(array(*_model_terms().values())).alias("features"),
    )
    # The lasso penalty limits overfitting on small samples and decays as the sample grows.
    estimator = LogisticRegression(
        regParam=0.5 / math.sqrt(loan_count), elasticNetParam=1.0, tol=1e-5
    )
    model = estimator.fit(examples)
    weights = zip(
        [INTERCEPT, *_model_terms()],
        [model.intercept, *model.coefficients],
        strict=True,
    )
    rows = [
        (name, None, round(float(weight), _WEIGHT_DECIMALS)) for name, weight in weights
    ]
    scorecard = create_literal_df(spark, rows, SCORECARD_SCHEMA)
    scored = _with_numeric_log_odds(training, scorecard)
    for feature in CATEGORICAL_COLUMNS:
        level_weights = materialize(_fit_level_weights(scored, feature))
        scorecard = scorecard.union(level_weights)
        scored = _with_categorical_log_odds(scored, level_weights, feature)
    return scorecard


def with_risk(labelled: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Add ``risk``, the predicted probability of late repayment. It is never null."""
    scored = _with_numeric_log_odds(labelled, scorecard)
    for feature in CATEGORICAL_COLUMNS:
        scored = _with_categorical_log_odds(scored, scorecard, feature)
    return scored.select(*labelled.columns, _risk_probability().alias("risk"))


def _risk_probability() -> Column:
    return 1 / (1 + exp(-col("log_odds")))


def _with_numeric_log_odds(loans: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Add ``log_odds`` from the intercept and numeric weights, which are few enough to collect."""
    terms = {**_model_terms(), INTERCEPT: lit(1.0)}
    weights = sorted(scorecard.where(col("feature").isin(*terms)).collect())
    return loans.withColumn(
        "log_odds", sum(terms[row.feature] * row.weight for row in weights)
    )


def _with_categorical_log_odds(
    scored: DataFrame, scorecard: DataFrame, feature: str
) -> DataFrame:
    """Add a categorical feature's weight to each loan's ``log_odds``. Unseen levels add 0."""
    level_weights = scorecard.where(col("feature") == feature).select("level", "weight")
    joined = lookup_join(
        scored,
        level_weights.toDF(feature, "weight"),
        [feature],
        "left",
        spread_by="loan_id",
    )
    return joined.withColumn("log_odds", col("log_odds") + or_zero("weight")).drop(
        "weight"
    )


def _fit_level_weights(scored: DataFrame, feature: str) -> DataFrame:
    """Fit each categorical level's weight with one soft-thresholded Newton step on the residuals."""
    residual_sum = F.sum(col("is_late").cast("double") - _risk_probability())
    variance = F.sum(_risk_probability() * (1 - _risk_probability())) + 1
    shrunk_magnitude = greatest(
        F.abs(residual_sum) - _LEVEL_REGULARIZATION * sqrt(variance), lit(0.0)
    )
    return (
        scored.where(col(feature).isNotNull())
        .groupBy(lit(feature).alias("feature"), col(feature).alias("level"))
        .agg(
            F.round(
                signum(residual_sum) * shrunk_magnitude / variance, _WEIGHT_DECIMALS
            ).alias("weight")
        )
    )


def evaluate_risk_scores(scored: DataFrame) -> DataFrame:
    """Return one row with the loan count, late loan count, ROC AUC and Brier score."""
    predictions = scored.select("risk", col("is_late").cast("double").alias("label"))
    loan_count, late_count, brier_score = predictions.agg(
        count("*"), count_if(col("label") > 0), avg((col("risk") - col("label")) ** 2)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
    auc = evaluator.evaluate(predictions) if 0 < late_count < loan_count else None
    return create_literal_df(
        scored.sparkSession,
        [(loan_count, late_count, auc, brier_score)],
        QUALITY_SCHEMA,
    )
