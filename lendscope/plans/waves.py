"""Split graph searches into batches (waves) whose state fits on the cluster.

Each search is one bit of a bitset word, and a word needs one state row for every node that any of
its searches reaches. The number of reachable nodes is estimated up front from MinHash sketches
(Cohen, "Size-Estimation Framework", 1997). Searches with the same sketch, such as those starting in
one cycle, reach mostly the same nodes, so they are packed into the same words to share state rows.
The estimates only affect the plan: every search runs to completion regardless of its batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    least,
    lit,
    log1p,
    try_divide,
    xxhash64,
)

from lendscope.plans.graphs import min_over_reachable
from lendscope.plans.lineage import materialize
from lendscope.plans.ordering import number_rows, running_total_by_ranges
from lendscope.plans.propagation import NODE_KEY
from lendscope.plans.sizing import get_shuffle_partitions, shuffle_unless_tiny
from lendscope.plans.skew import shuffled_join

LABEL_KEY = ["graph", "label"]

# Minimum row budget of a batch per shuffle partition, so larger clusters need fewer batches.
ROWS_PER_TASK = 250_000

_NUM_MIN_HASHES = 8


def has_at_most_n_labels(start_nodes: DataFrame, max_labels: float) -> bool:
    """Return whether every graph has at most ``max_labels`` distinct labels."""
    label_counts = start_nodes.select(LABEL_KEY).distinct().groupBy("graph").count()
    return label_counts.where(col("count") > max_labels).isEmpty()


def plan_search_batches(
    start_nodes: DataFrame, edges: DataFrame, word_bits: int, rows_per_node: float
) -> tuple[DataFrame, int]:
    """Return each label's per-graph bit index (``number``) and batch (``wave``), and the batch count.

    The search for a ``label`` begins at its ``start_nodes`` and follows ``edges``. A batch holds
    about ``rows_per_node`` state rows per node or ``ROWS_PER_TASK`` per task, whichever is larger.
    """
    if has_at_most_n_labels(start_nodes, word_bits * rows_per_node):
        labels = _number_labels(start_nodes.select(LABEL_KEY).distinct(), ["label"])
        return labels.withColumn("wave", lit(0)), 1

    hashes = {
        f"rank_{seed}": xxhash64("node", lit(seed)) for seed in range(_NUM_MIN_HASHES)
    }
    min_hashes = min_over_reachable(edges, hashes)
    sketches = materialize(
        shuffled_join(start_nodes, min_hashes, NODE_KEY, "left", spread_by="label")
        .groupBy(LABEL_KEY)
        .agg(
            *(
                F.min(coalesce(name, node_hash)).alias(name)
                for name, node_hash in hashes.items()
            )
        )
    )
    labels = _number_labels(sketches, [*hashes, "label"])
    labels = labels.withColumn("word", floor(col("number") / word_bits))

    num_nodes = (
        min_hashes.select(NODE_KEY)
        .union(start_nodes.select(NODE_KEY))
        .distinct()
        .count()
    )
    row_budget = max(
        rows_per_node * num_nodes, ROWS_PER_TASK * get_shuffle_partitions(edges)
    )
    word_key = ["graph", "word"]
    cardinality = _estimate_cardinality([F.min(name) for name in hashes])
    state_sizes = labels.groupBy(word_key).agg(
        ceil(least(cardinality, lit(num_nodes))).alias("rows")
    )
    batches = running_total_by_ranges(
        state_sizes, [], word_key, col("rows"), "filled"
    ).select(*word_key, floor((col("filled") - col("rows")) / row_budget).alias("wave"))
    batch_plan = materialize(
        shuffle_unless_tiny(labels)
        .join(batches, word_key)
        .select(*LABEL_KEY, "number", "wave")
    )
    return batch_plan, batch_plan.agg(F.max("wave")).first()[0] + 1


def _number_labels(labels: DataFrame, order_by: Sequence[str]) -> DataFrame:
    numbered = number_rows(labels, ["graph"], order_by, "number")
    return materialize(numbered.withColumn("number", col("number") - 1))


def _estimate_cardinality(min_hashes: Sequence[Column]) -> Column:
    """Estimate the number of distinct nodes from their 64-bit MinHash values."""
    exponential_samples = (
        -log1p(-(min_hash / 2.0**64 + 0.5)) for min_hash in min_hashes
    )
    return try_divide(lit(len(min_hashes) - 1), sum(exponential_samples))
