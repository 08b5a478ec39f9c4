"""Resolve hierarchies of any depth by pointer jumping, in a logarithmic number of joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, when

from lendscope.plans.lineage import materialize_counting
from lendscope.plans.sizing import is_broadcastable_count
from lendscope.plans.skew import salted_join


def find_roots(nodes: DataFrame) -> DataFrame:
    """Resolve ``(node, parent, tag)`` rows to their roots as ``(node, root, depth, root_tag)``.

    A node is a root if its parent is null, itself or missing. Nodes that lead into a cycle get
    nulls. Each pass points the unresolved nodes at their ancestor's ancestor, doubling the distance
    covered, and materializes only those nodes. If a pass resolves none, the rest lead into cycles.
    """
    is_resolved = col("settled")
    updated, (unresolved_count,) = materialize_counting(
        _init_pointers(nodes), ~is_resolved
    )
    pointers = updated
    while unresolved_count:
        updated, (newly_resolved_count, unresolved_count) = materialize_counting(
            _jump_pointers(pointers, unresolved_count), is_resolved, ~is_resolved
        )
        pointers = pointers.where(is_resolved).unionByName(updated)
        if not newly_resolved_count:
            break
    return pointers.select(
        "node",
        when(is_resolved, col("ancestor")).alias("root"),
        when(is_resolved, col("depth")).alias("depth"),
        when(is_resolved, col("tag")).alias("root_tag"),
    )


def _init_pointers(nodes: DataFrame) -> DataFrame:
    """Point each root at itself and every other node at its parent."""
    has_parent = coalesce(col("parent") != col("node"), lit(False))
    parents = nodes.select(
        col("node").alias("parent"),
        struct(
            col("node").alias("ancestor"),
            lit(1).alias("depth"),
            "tag",
            (~has_parent).alias("settled"),
        ).alias("step"),
    )
    self_pointer = struct(
        col("node").alias("ancestor"),
        lit(0).alias("depth"),
        "tag",
        lit(True).alias("settled"),
    )
    return (
        salted_join(
            nodes.where(has_parent), parents, ["parent"], "left", spread_by="node"
        )
        .unionByName(nodes.where(~has_parent), allowMissingColumns=True)
        .select("node", coalesce("step", self_pointer).alias("step"))
        .select("node", "step.*")
    )


def _jump_pointers(pointers: DataFrame, unresolved_count: int) -> DataFrame:
    """Return the unresolved nodes, each advanced to its ancestor's ancestor."""
    unresolved = pointers.where(~col("settled"))
    first_hop = unresolved.select(
        "node", col("ancestor").alias("via"), col("depth").alias("covered")
    )
    second_hop = pointers.withColumnRenamed("node", "via")
    if is_broadcastable_count(unresolved_count):
        joined = second_hop.join(broadcast(first_hop), "via")
    else:
        joined = salted_join(first_hop, second_hop, ["via"], spread_by="node")
    return joined.select(
        "node",
        "ancestor",
        (col("covered") + col("depth")).alias("depth"),
        "tag",
        "settled",
    )
