"""Modularity-based community detection on many graphs, without loading a graph into a single task.

Communities are merged while modularity improves, then refined by moving individual nodes. Each pass
applies many moves at once, but only non-conflicting ones, so every pass increases modularity and
none is ever rolled back.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    stack,
    struct,
    xxhash64,
)

from lendscope.plans.graphs import (
    connected_components,
    label_endpoints,
    materialize_edges,
)
from lendscope.plans.lineage import materialize, materialize_counting
from lendscope.plans.ordering import running_total
from lendscope.plans.skew import find_hot_keys, lookup_join, shuffled_join


def find_communities(
    edges: DataFrame, attempts: int = 3, refinement_passes: int = 3
) -> DataFrame:
    """Label every node that has an edge with the smallest node in its community, as ``component``.

    Edges are treated as undirected and deduplicated, and self-loops are ignored. Each community is
    connected, and every row includes its graph's ``modularity``. Several ``attempts`` run in
    parallel and the best is kept. Each breaks ties by node hashes, so row order does not matter.
    ``refinement_passes`` is the maximum number of passes that move individual nodes.
    """
    symmetric_edges = edges.select("graph", stack(lit(2), "src", "dst", "dst", "src"))
    half_edges = materialize_edges(symmetric_edges).where(col("src") != col("dst"))
    state = _init_singleton_communities(half_edges, attempts)
    while (merged := _run_move_pass(state, whole_communities=True)) is not None:
        state = merged
    for _ in range(refinement_passes):
        if (refined := _run_move_pass(state, whole_communities=False)) is None:
            break
        state = refined

    best = F.max(struct("scaled", "graph"))["graph"].alias("graph")
    best_attempts = materialize(
        _compute_modularity(state).groupBy("graph.id").agg(best)
    )
    intra_edges = lookup_join(
        state.where(_is_intra_community()),
        best_attempts,
        ["graph"],
        "left_semi",
        spread_by="src",
    )
    # Moving a node can disconnect its old community; splitting that up only increases modularity.
    labels = connected_components(
        intra_edges.select(col("graph.id").alias("graph"), "src", "dst").union(
            half_edges.select("graph", "src", col("src").alias("dst"))
        )
    )
    scores = materialize(
        _compute_modularity(label_endpoints(half_edges, labels, "component")).drop(
            "scaled"
        )
    )
    return lookup_join(labels, scores, ["graph"], spread_by="node")


def _is_intra_community() -> Column:
    return col("src_component") == col("dst_component")


def _init_singleton_communities(half_edges: DataFrame, attempts: int) -> DataFrame:
    """Replicate half-edges per attempt, with their graph's ``total`` and one community per node."""
    totals = materialize(half_edges.groupBy("graph").agg(F.count("*").alias("total")))
    return materialize(
        lookup_join(half_edges, totals, ["graph"], spread_by="src")
        .withColumn("attempt", explode(sequence(lit(1), lit(attempts))))
        .withColumns(
            {f"{endpoint}_component": col(endpoint) for endpoint in ("src", "dst")}
        )
        .withColumn("graph", struct(col("graph").alias("id"), "attempt"))
        .drop("attempt")
    )


def _compute_modularity(half_edges: DataFrame) -> DataFrame:
    """Compute ``modularity`` per graph: the exact ``scaled`` sum / half-edge count squared."""
    total, volume = F.sum("volume"), col("volume")
    scaled = total * F.sum("inner") - F.sum(volume * volume)
    return (
        half_edges.groupBy("graph", "src_component")
        .agg(
            F.count("*").alias("volume"), count_if(_is_intra_community()).alias("inner")
        )
        .groupBy("graph")
        .agg(scaled.alias("scaled"), (scaled / (total * total)).alias("modularity"))
    )


def _run_move_pass(state: DataFrame, *, whole_communities: bool) -> DataFrame | None:
    """Return the state after one pass of moves, or ``None`` if no move improves modularity."""
    unit_template = "{}_component" if whole_communities else "{}"
    proposals, (count,) = materialize_counting(
        _propose_moves(state, unit_template), lit(True)
    )
    if not count:
        return None
    moves = materialize(_select_compatible_moves(proposals))
    next_state = state
    for endpoint, opposite in (("src", "dst"), ("dst", "src")):
        join_key = ["graph", unit_template.format(endpoint)]
        label = f"{endpoint}_component"
        endpoint_moves = moves.toDF(*join_key, "target")
        hot_keys = find_hot_keys(state, join_key)
        next_state = shuffled_join(
            next_state,
            endpoint_moves,
            join_key,
            "left",
            spread_by=opposite,
            hot=hot_keys,
        )
        next_state = next_state.withColumn(label, coalesce("target", label)).drop(
            "target"
        )
    return materialize(next_state)


def _propose_moves(state: DataFrame, unit_template: str) -> DataFrame:
    """Return each ``mover``'s best move from ``home`` to ``target``, if ``gain`` is positive."""
    half_edges = state.select(
        "graph",
        "total",
        col(unit_template.format("src")).alias("mover"),
        col("src_component").alias("home"),
        col("dst_component").alias("target"),
        (
            _is_intra_community()
            & (col(unit_template.format("src")) != col(unit_template.format("dst")))
        ).alias("is_lost"),
    )

    def join_stats(
        df: DataFrame, stats: DataFrame, key_column: str, spread_by: str
    ) -> DataFrame:
        join_key = ["graph", key_column]
        return shuffled_join(
            df,
            stats,
            join_key,
            spread_by=spread_by,
            hot=find_hot_keys(half_edges, join_key),
        )

    volumes = half_edges.groupBy("graph", "home").agg(F.count("*").alias("volume"))
    mover_stats = half_edges.groupBy("graph", "mover", "home", "total").agg(
        F.count("*").alias("degree"), count_if("is_lost").alias("lost")
    )
    edge_counts = (
        half_edges.where(col("home") != col("target"))
        .groupBy("graph", "mover", "target")
        .count()
    )
    edge_counts = join_stats(
        edge_counts, volumes.withColumnRenamed("home", "target"), "target", "mover"
    )

    total, degree, volume = map(col, ("total", "degree", "volume"))
    tiebreaker = xxhash64(
        "graph.attempt", least("home", "target"), greatest("home", "target")
    )
    insertion_gain = total * col("count") - degree * volume
    candidate = struct(insertion_gain.alias("pull"), tiebreaker.alias("lot"), "target")
    best_moves = (
        join_stats(edge_counts, mover_stats, "mover", "target")
        .groupBy(*mover_stats.columns)
        .agg(F.max(candidate).alias("best"))
    )
    gain = col("best.pull") - (total * col("lost") - degree * (volume - degree))
    return (
        join_stats(best_moves, volumes, "home", "mover")
        .select(
            "graph",
            "mover",
            "home",
            "best.target",
            "best.lot",
            degree,
            gain.alias("gain"),
        )
        .where(col("gain") > 0)
    )


def _select_compatible_moves(proposals: DataFrame) -> DataFrame:
    """Select the proposals that still improve modularity when applied together.

    Within a pass, a community is either a source or a target, as set by the best proposal involving
    it. Two moves that share a community then reduce each other's gain by at most the product of
    their degrees. A move is accepted if its gain exceeds that penalty, summed over all
    higher-priority moves at both its source and its target.
    """
    community_key = ["graph", "community"]
    priority = struct(col("gain") / col("degree"), "lot", "mover").alias("merit")
    endpoints = stack(lit(2), "home", lit(True), "target", lit(False))
    community_moves = proposals.select(
        "*", priority, endpoints.alias("community", "gives")
    )
    hot_keys = find_hot_keys(community_moves, community_key)
    roles = community_moves.groupBy(*community_key).agg(
        max_by("gives", "merit").alias("role")
    )
    eligible = shuffled_join(
        community_moves, roles, community_key, spread_by="mover", hot=hot_keys
    ).where("gives = role")
    return (
        running_total(
            eligible,
            community_key,
            [desc("merit")],
            col("degree"),
            "load",
            hot=hot_keys,
        )
        .groupBy("graph", "mover", "target", "gain", "degree")
        .agg(
            F.count("*").alias("ends"),
            F.sum(col("load") - col("degree")).alias("ahead"),
        )
        .where("ends = 2 AND gain > degree * ahead")
        .select("graph", "mover", "target")
    )
