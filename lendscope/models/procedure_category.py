"""A naive Bayes classifier that suggests a procedure's category from the words in its source."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    lit,
    ln,
    when,
    xxhash64,
)

from lendscope.functions.nulls import or_zero
from lendscope.functions.text import first_matching_prefix, words
from lendscope.operators.catalog.model import PROCEDURE_KEY, Catalog
from lendscope.operators.catalog.procedures import KNOWN_PREFIXES
from lendscope.plans.lineage import materialize
from lendscope.plans.skew import lookup_join

# Smoothing pseudo-count: every word starts with this many category-neutral sources. This
# down-weights identifiers that a few sources share by chance, without dropping any word.
PRIOR_SOURCES = 50

# Hold out by name length modulo this value, which keeps a procedure's snapshots in the same fold.
_NUM_FOLDS = 5


def label_procedures(
    catalog: Catalog, prefixes: Sequence[str] = KNOWN_PREFIXES
) -> DataFrame:
    """Return procedures that have source text, with a prefix-based ``category`` and a ``fold``."""
    category = first_matching_prefix(col("procedure_name"), prefixes)
    fold = (
        when(category.isNull(), "unlabelled")
        .when(length("procedure_name") % _NUM_FOLDS == 0, "test")
        .otherwise("train")
    )
    with_source = catalog.procedures.where(col("source_text").isNotNull())
    return with_source.withColumns({"category": category, "fold": fold})


def suggest_categories(labelled: DataFrame) -> DataFrame:
    """Fit on the training fold and add the ``suggested`` category to every row."""
    # Deduplicate so that a source repeated across snapshots counts as one example.
    training = materialize(
        labelled.where(col("fold") == "train")
        .select("category", "source_text")
        .distinct()
    )
    category_counts = dict(training.groupBy("category").count().collect())
    categories = sorted(
        category_counts, key=lambda category: (-category_counts[category], category)
    )
    if not categories:
        return labelled.withColumn("suggested", lit(None).cast("string"))

    weights = _fit_word_weights(training, categories)
    occurrences = labelled.select(
        *PROCEDURE_KEY, explode(words("source_text")).alias("word")
    )
    weight_sums = (F.sum(col("weights")[index]) for index in range(len(categories)))
    evidence = (
        lookup_join(occurrences, weights, ["word"], spread_by="procedure_name")
        .groupBy(*PROCEDURE_KEY)
        .agg(array(*weight_sums).alias("evidence"))
    )
    scores = array(
        *(
            or_zero(col("evidence")[index]) + math.log(category_counts[category])
            for index, category in enumerate(categories)
        )
    )
    suggested = lit(categories)[array_position(scores, array_max(scores)) - 1]
    return labelled.join(evidence, PROCEDURE_KEY, "left").select(
        *labelled.columns, suggested.alias("suggested")
    )


def evaluate_suggestions(predictions: DataFrame) -> DataFrame:
    """Return one row with the procedure count, accuracy and majority-class baseline."""
    per_category = predictions.groupBy("category").agg(
        count("*").alias("size"),
        count_if(col("suggested") == col("category")).alias("right"),
    )
    return per_category.agg(
        or_zero(F.sum("size")).alias("procedures"),
        (F.sum("right") / F.sum("size")).alias("accuracy"),
        (F.max("size") / F.sum("size")).alias("largest_category_share"),
    )


def _fit_word_weights(training: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Compute each training word's smoothed log lift for every category."""
    category_indices = range(len(categories))
    word_counts = materialize(
        training.select(
            "category", xxhash64("source_text"), explode(words("source_text"))
        )
        .toDF("category", "source", "word")
        .groupBy("word")
        .agg(
            array(*(count_if(col("category") == name) for name in categories)).alias(
                "uses"
            ),
            count("*").alias("total"),
            count_distinct("source").alias("sources"),
        )
    )
    term_freqs = col("uses")
    doc_freq = col("sources")
    category_shares = word_counts.agg(
        *((F.sum(term_freqs[i]) + 1) / (F.sum("total") + 1) for i in category_indices)
    ).first()
    lifts = (
        term_freqs[i] / col("total") / (category_shares[i] or 1)
        for i in category_indices
    )
    log_lifts = (
        ln((doc_freq * lift + PRIOR_SOURCES) / (doc_freq + PRIOR_SOURCES))
        for lift in lifts
    )
    # Decimal sums are order-independent, so identical sources get identical suggestions.
    weights = array(*(log_lift.cast("decimal(8, 6)") for log_lift in log_lifts))
    return materialize(word_counts.select("word", weights.alias("weights")))
