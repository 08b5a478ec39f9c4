"""Graph algorithms implemented as iterative joins, processing many graphs at once.

Edges are rows of ``(graph, src, dst)``; results are keyed by ``(graph, node)``. No graph has to
fit in a single task, and every loop runs to convergence regardless of graph depth.
"""

import operator
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    least,
    lit,
    stack,
    struct,
    when,
)

from lendscope.plans.lineage import materialize, materialize_counting
from lendscope.plans.propagation import NODE_KEY, is_own_state, get_nodes, propagate
from lendscope.plans.skew import HotKeys, find_hot_keys, shuffled_join

# Each random node ordering prunes more edges per iteration of strongly_connected_components.
_HASH_ORDERINGS = 8


def materialize_edges(df: DataFrame) -> DataFrame:
    """Convert three columns to deduplicated edges and materialize them for repeated reads."""
    return materialize(df.toDF("graph", "src", "dst").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the minimum node ID in its ``component``.

    Edges are treated as undirected. Each iteration hooks and flattens the label trees
    (Zhang, Azad and Hu, "FastSV", 2020), so long chains converge in few iterations.
    """
    undirected = materialize_edges(
        edges.select("graph", stack(lit(2), "src", "dst", "dst", "src"))
    )
    labels = undirected.groupBy("graph", col("src").alias("node")).agg(
        F.min(least("src", "dst")).alias("component")
    )
    hot_keys = find_hot_keys(undirected, ["graph", "src"])
    changed = True
    while changed:
        labels, (changed,) = materialize_counting(
            _hook_and_flatten(labels, undirected, hot_keys),
            col("component") != col("previous"),
        )
        labels = labels.drop("previous")
    return labels


def _hook_and_flatten(
    labels: DataFrame, edges: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    parents = labels.select(
        "graph", col("node").alias("component"), col("component").alias("offer")
    )
    grandparents = shuffled_join(
        labels, parents, ["graph", "component"], spread_by="node"
    )
    candidates = grandparents.select("graph", col("node").alias("src"), "offer")
    messages = shuffled_join(
        edges, candidates, ["graph", "src"], spread_by="dst", hot=hot_keys
    )
    neighbour_labels = messages.select("graph", col("dst").alias("node"), "offer")
    min_labels = (
        grandparents.unionByName(neighbour_labels, allowMissingColumns=True)
        .groupBy(*NODE_KEY)
        .agg(F.min("offer").alias("offer"), F.max("component").alias("previous"))
    )
    # Apply each node's minimum candidate label to both the node and its previous parent.
    return (
        min_labels.withColumn("taker", explode(array("node", "previous")))
        .groupBy("graph", "taker")
        .agg(
            F.min("offer").alias("component"),
            F.max(when(col("taker") == col("node"), col("previous"))).alias("previous"),
        )
        .withColumnRenamed("taker", "node")
    )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes with the minimum node ID in their strongly connected ``component``.

    Nodes missing from the result are singleton components. Each iteration finds every node's
    minimum descendant and minimum ancestor. If they are equal, the component is resolved.
    All members of a component share these two minima under any ordering, so an edge whose
    endpoints have different minima is not on a cycle and is pruned before the next iteration.
    """
    components = edges.select(
        "graph", col("src").alias("node"), col("src").alias("component")
    )
    components = components.limit(0)
    edges = materialize(_trim_sources_and_sinks(edges.where(col("src") != col("dst"))))
    while not edges.isEmpty():
        bounds = _min_reachable_both_directions(edges)
        min_descendant = col("bounds.ahead.by_name")
        min_ancestor = col("bounds.behind.by_name")
        components = components.unionByName(
            bounds.where(min_descendant == min_ancestor).select(
                *NODE_KEY, min_descendant.alias("component")
            )
        )
        edges = materialize(
            label_endpoints(
                edges, bounds.where(min_descendant != min_ancestor), "bounds"
            )
            .where(col("src_bounds") == col("dst_bounds"))
            .select("graph", "src", "dst")
        )
    return components


def _trim_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Drop the edges of source and sink nodes, which cannot be part of a cycle."""
    endpoints = stack(lit(2), "src", lit(True), "dst", lit(False)).alias(
        "node", "leaves"
    )
    has_in_and_out = bool_or("leaves") & bool_or(~col("leaves"))
    nodes = (
        edges.select("graph", endpoints)
        .groupBy(*NODE_KEY)
        .agg(has_in_and_out.alias("passable"))
    )
    return (
        label_endpoints(edges, nodes, "passable")
        .where(col("src_passable") & col("dst_passable"))
        .select("graph", "src", "dst")
    )


def _min_reachable_both_directions(edges: DataFrame) -> DataFrame:
    """Find each node's minimum descendant (``ahead``) and ancestor (``behind``) per ordering."""

    def tag_direction(directed_edges: DataFrame, is_reversed: bool) -> DataFrame:
        graph_key = struct(
            col("graph").alias("id"), lit(is_reversed).alias("is_reversed")
        )
        return directed_edges.withColumn("graph", graph_key)

    tagged_edges = tag_direction(edges, False).unionByName(
        tag_direction(reverse_edges(edges), True)
    )
    ranks = {"by_name": col("node")}
    ranks |= {
        f"by_hash_{seed}": F.hash("node", lit(seed)) for seed in range(_HASH_ORDERINGS)
    }
    is_reversed = col("graph.is_reversed")
    min_ranks = struct(*ranks)
    bounds = struct(
        F.max(when(is_reversed, min_ranks)).alias("ahead"),
        F.max(when(~is_reversed, min_ranks)).alias("behind"),
    )
    return (
        _propagate_best_values(tagged_edges, ranks, F.min)
        .groupBy(col("graph.id").alias("graph"), "node")
        .agg(bounds.alias("bounds"))
    )


def longest_path_levels(edges: DataFrame) -> DataFrame:
    """Compute ``level``, the longest incoming path length, for each node with an edge in a DAG."""
    return _propagate_best_values(
        materialize_edges(edges),
        {"level": lit(0)},
        F.max,
        lambda level: level + col("length"),
    )


def min_over_reachable(edges: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """For each node with an edge, return each value's minimum over the node and its descendants."""
    return _propagate_best_values(reverse_edges(edges), values, F.min)


def _propagate_best_values(
    edges: DataFrame,
    initial_values: Mapping[str, Column],
    agg_func: Callable[[Column], Column],
    message_func: Callable[[Column], Column] = lambda value: value,
) -> DataFrame:
    """Reduce each node's own and incoming values with ``agg_func`` until every column converges."""
    current = {name: when(is_own_state(), col(name)) for name in initial_values}
    updated = {name: agg_func(message_func(col(name))) for name in initial_values}
    improved = reduce(
        operator.or_,
        (updated[name] != agg_func(current[name]) for name in initial_values),
    )
    agg_exprs = [
        value.alias(name) for name, value in {**updated, "active": improved}.items()
    ]
    state = get_nodes(edges).withColumns({**initial_values, "active": lit(True)})
    return propagate(state, edges, ["graph"], agg_exprs)


def reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select("graph", col("dst").alias("src"), col("src").alias("dst"))


def label_endpoints(edges: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Join a node column onto both edge endpoints, as ``src_<column>`` and ``dst_<column>``."""
    labelled = edges
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        join_key = ["graph", endpoint]
        lookup = labels.select(*NODE_KEY, column).toDF(
            *join_key, f"{endpoint}_{column}"
        )
        hot_keys = find_hot_keys(edges, join_key)
        labelled = shuffled_join(
            labelled, lookup, join_key, "left", spread_by=other_endpoint, hot=hot_keys
        )
    return labelled
