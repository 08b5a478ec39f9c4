"""All-pairs shortest paths by path doubling, for many graphs whose nodes each reach few others.

Each pass doubles the maximum known path length, since any longer shortest path has a prefix of
exactly that length. The number of passes is therefore logarithmic in the graphs' depth, regardless
of their size. Each pass's row count is computed before its rows are generated.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, stack

from lendscope.plans.lineage import materialize_counting
from lendscope.plans.propagation import NODE_KEY
from lendscope.plans.sizing import shuffle_unless_tiny
from lendscope.plans.skew import HotKeys, find_hot_keys_after_split, salted_join
from lendscope.plans.waves import ROWS_PER_TASK

_NODE_PAIR_KEY = ["graph", "src", "dst"]


def try_all_pairs_distances(edges: DataFrame, rows_per_node: float) -> DataFrame | None:
    """Return every reachable ``(graph, src, dst)`` with its shortest path length as ``depth``.

    A node is paired with itself if it lies on a cycle. Returns ``None``, never a partial result, if
    a pass would exceed ``rows_per_node`` times the node count, or if one node has more than
    ``ROWS_PER_TASK`` outgoing paths.
    """
    pairs = edges.select(*_NODE_PAIR_KEY, lit(1).alias("depth"))
    length = 1
    should_continue = True
    while should_continue:
        size = _estimate_pass_size(pairs, length)
        if size.rows > rows_per_node * size.nodes or size.most_leaving > ROWS_PER_TASK:
            return None
        extended = _extend_paths(
            pairs, length, has_hubs=size.most_passing > ROWS_PER_TASK
        )
        shortest = (
            pairs.unionByName(extended)
            .groupBy(*_NODE_PAIR_KEY)
            .agg(F.min("depth").alias("depth"))
        )
        length *= 2
        pairs, (should_continue,) = materialize_counting(
            shortest, col("depth") == length
        )
    return pairs


def _estimate_pass_size(pairs: DataFrame, length: int) -> Row:
    """Return the node count, next pass's row count, and maximum paths from and through a node."""
    src_fields = ("src", lit(True), lit(False))
    dst_fields = ("dst", lit(False), col("depth") == length)
    endpoints = stack(lit(2), *src_fields, *dst_fields).alias(
        "node", "leaves", "arrives"
    )
    outgoing = col("leaving")
    incoming = col("arriving")
    return (
        pairs.select("graph", endpoints)
        .groupBy(*NODE_KEY)
        .agg(count_if("leaves").alias("leaving"), count_if("arrives").alias("arriving"))
        .agg(
            count("*").alias("nodes"),
            F.sum(outgoing + incoming * outgoing).alias("rows"),
            F.max(outgoing).alias("most_leaving"),
            F.max(incoming * greatest(outgoing, lit(1))).alias("most_passing"),
        )
        .fillna(0)
        .first()
    )


def _extend_paths(pairs: DataFrame, length: int, *, has_hubs: bool) -> DataFrame:
    """Extend each path of exactly ``length`` edges with every known path from its destination."""
    prefixes = (
        pairs.where(col("depth") == length)
        .select(*_NODE_PAIR_KEY)
        .toDF("graph", "src", "node")
    )
    suffixes = shuffle_unless_tiny(pairs.withColumnRenamed("src", "node"))
    hot_keys = HotKeys()
    if has_hubs:
        # A node's row count is the product of both sides, so estimate skew on the join output.
        hot_keys = find_hot_keys_after_split(
            prefixes, lambda df: df.join(suffixes, NODE_KEY, "left"), NODE_KEY
        )
    joined = salted_join(prefixes, suffixes, NODE_KEY, spread_by="src", hot=hot_keys)
    return joined.select(*_NODE_PAIR_KEY, (col("depth") + length).alias("depth"))
