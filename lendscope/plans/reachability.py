"""Reachability over many graphs at once, even when there are too many reachable pairs to list.

Uses multi-source breadth-first search (Then et al., "The More the Merrier", 2014). Each search is
one bit, each state row holds a word of bits, and only newly set bits are propagated. Searches run
in batches (waves), each aggregated on completion. A batch is sized to produce about
``WORDS_PER_WAVE`` rows per node, or more if the cluster has the capacity.
"""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    floor,
    getbit,
    lit,
    posexplode,
    struct,
    when,
)

from lendscope.plans.distances import try_all_pairs_distances
from lendscope.plans.graphs import (
    connected_components,
    label_endpoints,
    reverse_edges,
    materialize_edges,
)
from lendscope.plans.lineage import materialize
from lendscope.plans.propagation import NODE_KEY, is_own_state, propagate
from lendscope.plans.sizing import shuffle_unless_tiny
from lendscope.plans.skew import shuffled_join
from lendscope.plans.waves import LABEL_KEY, has_at_most_n_labels, plan_search_batches

WORDS_PER_WAVE = 32

# Number of 64-bit columns per word.
LANES = 4
_LANE_BITS = 64


def summarize_reachability(edges: DataFrame) -> DataFrame:
    """Compute reachability statistics for every node with an edge.

    ``reach_count`` is the number of other reachable nodes, ``max_depth`` is the maximum
    shortest-path distance to them, and ``is_cyclic`` is whether the node is on a cycle.

    If the reachable pairs need no more rows than one batch, they are enumerated, which takes far
    fewer iterations. Otherwise they are encoded as bitsets. If a graph then has more targets than a
    batch has bits, its connected components are searched in parallel, reusing the same bits.
    """
    distances = try_all_pairs_distances(edges, WORDS_PER_WAVE)
    if distances is not None:
        return _summarize_from_distances(distances, edges)
    if has_at_most_n_labels(
        _get_target_nodes(edges), WORDS_PER_WAVE * LANES * _LANE_BITS
    ):
        return _summarize_by_bfs(edges)
    labelled = label_endpoints(edges, connected_components(edges), "component")
    subgraphs = materialize_edges(
        labelled.select(struct("graph", "src_component"), "src", "dst")
    )
    return _summarize_by_bfs(subgraphs).withColumn("graph", col("graph.graph"))


def _summarize_from_distances(distances: DataFrame, edges: DataFrame) -> DataFrame:
    is_other_node = col("dst") != col("node")
    return (
        distances.withColumnRenamed("src", "node")
        .unionByName(
            edges.select("graph", "dst").toDF(*NODE_KEY), allowMissingColumns=True
        )
        .groupBy(*NODE_KEY)
        .agg(
            count_if(is_other_node).alias("reach_count"),
            F.max(when(is_other_node, col("depth")).otherwise(0)).alias("max_depth"),
            (count_if(~is_other_node) > 0).alias("is_cyclic"),
        )
    )


def _summarize_by_bfs(edges: DataFrame) -> DataFrame:
    lanes = list(zip(_get_lane_columns("own"), _get_lane_columns("heard")))
    reach_count = sum(
        bit_count(_clear_bits(seen_bits, seed_bits)) for seed_bits, seen_bits in lanes
    )
    is_cyclic = _any_bit_set(
        [seen_bits.bitwiseAND(seed_bits) for seed_bits, seen_bits in lanes]
    )

    def aggregate_by_node(df: DataFrame) -> DataFrame:
        return df.groupBy(*NODE_KEY).agg(
            F.sum("reach_count").alias("reach_count"),
            F.max("max_depth").alias("max_depth"),
            bool_or("is_cyclic").alias("is_cyclic"),
        )

    def summarize_batch(bits: DataFrame) -> DataFrame:
        metrics = {
            "reach_count": reach_count,
            "max_depth": col("depth"),
            "is_cyclic": is_cyclic,
        }
        return aggregate_by_node(bits.withColumns(metrics))

    # Propagate along reversed edges, so each node receives the bit of every target it can reach.
    reversed_edges = reverse_edges(edges)
    targets, num_batches = plan_search_batches(
        _get_target_nodes(edges), reversed_edges, LANES * _LANE_BITS, WORDS_PER_WAVE
    )
    searches = targets.withColumnRenamed("label", "node")
    return aggregate_by_node(
        _search_in_batches(
            searches, num_batches, reversed_edges, summarize_batch, shortcuts=False
        )
    )


def _get_target_nodes(edges: DataFrame) -> DataFrame:
    return edges.select("graph", "dst", "dst").toDF(*NODE_KEY, "label").distinct()


def count_reachable(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Count each label's start nodes and the nodes reachable from them.

    ``start_nodes`` holds distinct rows of ``(graph, node, label)``. The result has ``graph``,
    ``label``, ``start_count`` and ``reached_count``, which includes the start nodes.
    """

    def summarize_batch(bits: DataFrame) -> DataFrame:
        discovered = array(
            *map(_clear_bits, _get_lane_columns("heard"), _get_lane_columns("own"))
        )
        counts = array(*(F.sum(getbit("bits", lit(bit))) for bit in range(_LANE_BITS)))
        search_id = (col("word") * LANES + col("lane")) * _LANE_BITS + col("bit")
        return (
            bits.select("graph", "word", posexplode(discovered).alias("lane", "bits"))
            .where(col("bits") != 0)
            .groupBy("graph", "word", "lane")
            .agg(counts.alias("counts"))
            .select("*", posexplode("counts").alias("bit", "further"))
            .select("graph", search_id.alias("number"), "further")
        )

    start_nodes = materialize(start_nodes)
    labels, num_batches = plan_search_batches(
        start_nodes, edges, LANES * _LANE_BITS, WORDS_PER_WAVE
    )
    searches = shuffled_join(start_nodes, labels, LABEL_KEY, spread_by="node")
    discovered_counts = _search_in_batches(
        searches, num_batches, edges, summarize_batch, shortcuts=True
    )
    start_counts = start_nodes.groupBy(*LABEL_KEY).agg(count("*").alias("start_count"))
    return (
        labels.join(shuffle_unless_tiny(start_counts), LABEL_KEY)
        .join(shuffle_unless_tiny(discovered_counts), ["graph", "number"], "left")
        .withColumn("reached_count", col("start_count") + coalesce("further", lit(0)))
        .select(*LABEL_KEY, "start_count", "reached_count")
    )


def _search_in_batches(
    searches: DataFrame,
    num_batches: int,
    edges: DataFrame,
    summarize_batch: Callable[[DataFrame], DataFrame],
    *,
    shortcuts: bool,
) -> DataFrame:
    """Run each search ``number`` from its start nodes and union the per-batch summaries.

    ``summarize_batch`` gets one row per node and ``word``, with the node's seed bits (``own``) and
    received bits (``heard``). Without shortcuts, ``depth`` is the hop count of its last new bit.
    """
    search_id = col("number")
    word = floor(search_id / (LANES * _LANE_BITS))
    lane = floor(search_id / _LANE_BITS) % LANES
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (search_id % _LANE_BITS).cast("int")
    )
    initial_values = {"depth": lit(0), "active": lit(True)}
    for index in range(LANES):
        seed_bits = bit_or(when(lane == index, mask).otherwise(0))
        initial_values |= {
            f"own_{index}": seed_bits,
            f"fresh_{index}": seed_bits,
            f"heard_{index}": seed_bits * 0,
        }

    summaries = []
    for batch in range(num_batches):
        state = (
            searches.where(col("wave") == batch)
            .groupBy(*NODE_KEY, word.alias("word"))
            .agg(*(value.alias(name) for name, value in initial_values.items()))
        )
        final_state = propagate(
            state, edges, ["graph", "word"], _merge_bitsets(), shortcuts=shortcuts
        )
        summaries.append(materialize(summarize_batch(final_state)))
    return reduce(DataFrame.unionByName, summaries)


def _merge_bitsets() -> list[Column]:
    def get_previous(column: str) -> Column:
        return when(is_own_state(), col(column)).otherwise(0)

    state = {}
    for lane in range(LANES):
        seed_bits = bit_or(get_previous(f"own_{lane}"))
        seen_bits = bit_or(get_previous(f"heard_{lane}"))
        incoming_bits = bit_or(when(is_own_state(), 0).otherwise(col(f"fresh_{lane}")))
        state[f"own_{lane}"], state[f"heard_{lane}"] = seed_bits, seen_bits.bitwiseOR(
            incoming_bits
        )
        state[f"fresh_{lane}"] = _clear_bits(
            incoming_bits, seed_bits.bitwiseOR(seen_bits)
        )
    state["active"] = _any_bit_set([state[f"fresh_{lane}"] for lane in range(LANES)])
    # Every sender was updated in the previous hop, so their maximum depth is that hop's number.
    state["depth"] = when(state["active"], F.max("depth") + 1).otherwise(
        F.max(get_previous("depth"))
    )
    return [value.alias(name) for name, value in state.items()]


def _get_lane_columns(prefix: str) -> list[Column]:
    return [col(f"{prefix}_{lane}") for lane in range(LANES)]


def _any_bit_set(lanes: list[Column]) -> Column:
    return reduce(operator.or_, (bits != 0 for bits in lanes))


def _clear_bits(bits: Column, others: Column) -> Column:
    return bits.bitwiseAND(bitwise_not(others))
