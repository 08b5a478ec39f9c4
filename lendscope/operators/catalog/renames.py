"""Detection of procedures renamed or copied between consecutive snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, stack, unhex, when

from lendscope.functions.text import word_ngrams
from lendscope.operators.catalog.model import Catalog
from lendscope.plans.lineage import materialize
from lendscope.plans.set_similarity import find_similar_sets
from lendscope.plans.skew import salted_join

SHINGLE_WORDS = 3

_SNAPSHOT_PAIR_KEY = ["db_id", "previous_db_id"]
_SIDES = {"left_id": ("old_name", "is_gone"), "right_id": ("new_name", "is_fresh")}


def detect_renames_and_copies(catalog: Catalog, min_percent: int = 70) -> DataFrame:
    """Find pairs of old and new procedures with different names and similar sources.

    ``similarity`` is the Jaccard similarity of their three-word shingles. ``verdict`` depends on
    whether the old name was dropped and the new name was added: 'renamed' if both, 'copied' if only
    added, 'merged' if only dropped, else 'twin'. Sources are deduplicated before comparison.
    """
    sides = stack(lit(2), "db_id", lit(True), "previous_db_id", lit(False))
    pair_sides = catalog.snapshot_pairs.select(
        *_SNAPSHOT_PAIR_KEY, sides.alias("snapshot", "is_new")
    )
    procedures = catalog.procedures.toDF("snapshot", "name", "source_text")
    procedures = procedures.withColumn("set_id", unhex(sha2("source_text", 256)))
    digests = materialize(
        salted_join(procedures, pair_sides, ["snapshot"], spread_by="name")
        .groupBy(*_SNAPSHOT_PAIR_KEY, "name")
        .agg(
            F.max(when(~col("is_new"), col("set_id"))).alias("left_id"),
            F.max(when(col("is_new"), col("set_id"))).alias("right_id"),
            (F.min("is_new") == F.max("is_new")).alias("is_one_sided"),
        )
    )
    sources = procedures.select("set_id", "source_text").dropna().distinct()
    shingles = word_ngrams("source_text", SHINGLE_WORDS).alias("elements")
    shingle_sets = materialize(sources.select("set_id", shingles))
    old_ids, new_ids = (
        digests.select(*_SNAPSHOT_PAIR_KEY, col(side).alias("set_id")).distinct()
        for side in _SIDES
    )
    similar_pairs = find_similar_sets(
        shingle_sets, old_ids, new_ids, _SNAPSHOT_PAIR_KEY, min_percent
    )
    for side, output_cols in _SIDES.items():
        join_key = [*_SNAPSHOT_PAIR_KEY, side]
        side_names = digests.select(*join_key, "name", "is_one_sided").toDF(
            *join_key, *output_cols
        )
        similar_pairs = salted_join(
            side_names, similar_pairs, join_key, spread_by=output_cols[0]
        )

    is_dropped = col("is_gone")
    is_added = col("is_fresh")
    verdict = (
        when(is_dropped & is_added, "renamed")
        .when(is_added, "copied")
        .when(is_dropped, "merged")
    )
    return similar_pairs.where(col("old_name") != col("new_name")).select(
        *_SNAPSHOT_PAIR_KEY,
        "old_name",
        "new_name",
        "similarity",
        verdict.otherwise("twin").alias("verdict")
    )
