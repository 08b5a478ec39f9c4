"""Toxicity scoring with calibrated gradient-boosted trees over dense features.

The feature lexicons are learned from labelled texts in any language. A lexicon overfits the texts
it was learned from, so the trees are trained on out-of-fold features to avoid target leakage: each
training text is featurized with a lexicon learned from the other folds.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from lendscope.llm.arrays import (
    to_list_array,
    rebatch_by_bytes,
    release_memory,
    slices_by_bytes,
)
from lendscope.llm.boosting import BoostedTrees, CalibratedTrees
from lendscope.llm.corpus import select_with_doc_id, valid_text, row_struct
from lendscope.llm.toxicity_features import FEATURES, Lexicon, extract_text_features
from lendscope.llm.toxicity_lexicon import NUM_FOLDS, learn_lexicons
from lendscope.plans.lineage import materialize, materialize_selection

THRESHOLD = 0.5

_BATCH_BYTES = 8 * 1024**2
_FEATURES_SCHEMA = "text_hash long, toxic int, fold int, features array<float>"


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon and trees needed for scoring, small enough to serialize with every task."""

    lexicon: Lexicon
    trees: CalibratedTrees

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> Self:
        def to_arrays(fields: dict) -> dict:
            return {name: np.array(values) for name, values in fields.items()}

        payload = json.loads(text)
        boosted = BoostedTrees(**to_arrays(payload["trees"].pop("trees")))
        calibrated = CalibratedTrees(boosted, **to_arrays(payload["trees"]))
        return cls(Lexicon(**payload["lexicon"]), calibrated)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 100_000
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1 in ``labels`` (columns ``doc_id`` and ``toxic``).

    At most ``max_training_rows`` labelled rows are sampled by hash, which bounds the data that is
    broadcast or collected to the driver. Scores depend only on the text.

    Null labels are ignored, and an id with conflicting labels is treated as toxic. Duplicate
    (text, label) pairs count once; all other texts are used. Long texts are not truncated and have
    the same weight as short ones, and shared boilerplate lines do not mask toxic content. With
    single-class labels every text scores close to that label; with no labels, close to 0.
    """
    labels_df = select_with_doc_id(labels, col("toxic").cast("int").alias("toxic"))
    labels_df = (
        labels_df.where(col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic"))
    )
    sample_df = materialize(
        labels_df.toDF("doc_id", "toxic")
        .join(select_with_doc_id(docs), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_training_rows)
    )
    text_hash = xxhash64("text", "toxic")
    labelled_df = materialize_selection(
        select_with_doc_id(docs, valid_text())
        .join(broadcast(sample_df), "doc_id")
        .select("text", "toxic")
        .withColumns(
            {
                "text_hash": text_hash,
                "fold": pmod(text_hash, lit(NUM_FOLDS)).cast("int"),
            }
        )
    )
    examples_df = _deduplicate_sample(labelled_df)
    *out_of_fold_lexicons, lexicon = learn_lexicons(examples_df)
    features_df = examples_df.mapInArrow(
        partial(_describe, out_of_fold_lexicons), _FEATURES_SCHEMA
    )
    table = features_df.toArrow().sort_by("text_hash")
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    trees = CalibratedTrees.fit(
        features, table["toxic"].to_numpy(), table["fold"].to_numpy() % 2 == 0
    )
    return ToxicityModel(lexicon, trees)


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Return the probability that the full text is toxic. Null text is scored as empty."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        chunks = slices_by_bytes(texts, _BATCH_BYTES)
        features = [
            extract_text_features(texts[chunk], model.lexicon) for chunk in chunks
        ]
        release_memory()
        return pa.array(
            model.trees.probabilities(
                np.vstack([np.empty((0, len(FEATURES))), *features])
            )
        )

    return score(make_valid_utf8(coalesce(text.cast("string"), lit(""))))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the ``doc_id`` and toxicity ``score`` of each row.

    Identical texts get identical scores, including null and empty ones. Long texts are not
    truncated. Rows with a null id and extra columns are ignored; empty input yields an empty result.
    """
    return select_with_doc_id(docs, toxicity(model, col("text")).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return rows with a non-null id and a score below ``threshold``, preserving all columns."""
    rows_df = select_with_doc_id(docs, row_struct())
    return rows_df.where(toxicity(model, col("row.text")) < threshold).select("row.*")


def _deduplicate_sample(labelled_df: DataFrame) -> DataFrame:
    """Deduplicate a materialized sample, shuffling only texts with a duplicate ``text_hash``."""
    hash_counts_df = labelled_df.groupBy("text_hash").count()
    # Safe to broadcast: bounded by the sample size, which does not grow with the corpus.
    duplicate_hashes_df = broadcast(
        materialize(hash_counts_df.where(col("count") > 1).select("text_hash"))
    )
    deduplicated_df = materialize_selection(
        labelled_df.join(duplicate_hashes_df, "text_hash", "left_semi").distinct()
    )
    return labelled_df.join(duplicate_hashes_df, "text_hash", "left_anti").unionByName(
        deduplicated_df
    )


def _describe(
    lexicons: Sequence[Lexicon], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
        for fold, lexicon in enumerate(lexicons):
            fold_batch = batch.filter(batch["fold"].to_numpy() == fold)
            if len(fold_batch):
                features = to_list_array(
                    extract_text_features(fold_batch["text"], lexicon)
                )
                yield fold_batch.select(["text_hash", "toxic", "fold"]).append_column(
                    "features", features
                )
