"""Train the models and publish them with their evaluation metrics on the test fold."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lendscope.models.late_repayment import (
    fit_scorecard,
    evaluate_risk_scores,
    with_risk,
)
from lendscope.models.procedure_category import suggest_categories, evaluate_suggestions
from lendscope.plans.lineage import materialize
from lendscope.sinks.runs import Run, new_run, write_parquet

log = logging.getLogger(__name__)


def train_late_repayment(labelled_df: DataFrame, output: str) -> DataFrame:
    """Publish a ``scorecard`` and its ``quality`` metrics; score all loans with the saved model."""
    loans = materialize(labelled_df)
    with new_run(loans.sparkSession, output) as run:
        scorecard = fit_scorecard(loans.where(col("fold") == "train"))
        scored_loans = with_risk(
            loans, write_parquet(scorecard, f"{run.path}/scorecard")
        )
        _report_quality(
            evaluate_risk_scores(scored_loans.where(col("fold") == "test")), run
        )
        return scored_loans


def train_procedure_categories(labelled_df: DataFrame, output: str) -> DataFrame:
    """Publish ``suggestions`` for all procedures and ``quality`` metrics; return the suggestions."""
    with new_run(labelled_df.sparkSession, output) as run:
        suggestions = suggest_categories(labelled_df).drop("source_text")
        stored_df = write_parquet(suggestions, f"{run.path}/suggestions")
        _report_quality(
            evaluate_suggestions(stored_df.where(col("fold") == "test")), run
        )
        return stored_df


def _report_quality(metrics: DataFrame, run: Run) -> None:
    stored_df = write_parquet(metrics, f"{run.path}/quality")
    log.info("quality on the test fold: %s", stored_df.first().asDict())
