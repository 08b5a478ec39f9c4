"""Transitive closure over parent-child edges between the rows of multiple tables."""

from collections.abc import Sequence
from functools import cache, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit

from lendscope.plans.lineage import materialize_counting
from lendscope.plans.sieve import sieved
from lendscope.plans.sizing import is_broadcastable_count
from lendscope.plans.skew import HotKeys, find_hot_keys, salted_join

MEMBER_KEY = ["kind", "id"]

# Most traversals finish within this many passes, so shortcut edges would only add overhead.
_PASSES_WITHOUT_SHORTCUTS = 3


class EdgeSet(NamedTuple):
    """Edges from a ``child`` node kind to a ``parent`` node kind, as id pairs in ``rows``."""

    child: str
    parent: str
    rows: DataFrame


def find_newly_reachable(
    start: DataFrame, pointers: Sequence[EdgeSet], *, downward: bool
) -> DataFrame:
    """Return the ``kind`` and ``id`` of every node reachable from ``start`` but not already in it.

    Edges are traversed from child to parent, or from parent to child if ``downward``. Each pass
    semi-joins only the current frontier and reads only the tables with edges leading out of it.
    Visited nodes are excluded, so cycles terminate. Self-referencing edge sets gain shortcuts that
    double in length each pass, so the number of passes is logarithmic in the length of a chain.
    """
    src_col, dst_col = ("parent", "child") if downward else ("child", "parent")
    kinds = sorted({getattr(edges, src_col) for edges in pointers})

    def materialize_frontier(nodes: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        nodes, (_, *counts) = materialize_counting(
            nodes, lit(True), *map(_has_kind, kinds)
        )
        return nodes, {kind: count for kind, count in zip(kinds, counts) if count}

    @cache
    def get_hot_keys(edges: EdgeSet) -> HotKeys:
        return find_hot_keys(edges.rows, [src_col])

    def traverse(edges: EdgeSet) -> DataFrame:
        kind = getattr(edges, src_col)
        ids = frontier.where(_has_kind(kind)).select(col("id").alias(src_col))
        if is_broadcastable_count(frontier_counts[kind]):
            matched = edges.rows.join(broadcast(ids), src_col, "left_semi")
        else:
            candidates = sieved(edges.rows, ids, src_col, frontier_counts[kind])
            matched = salted_join(
                candidates, ids, [src_col], spread_by=dst_col, hot=get_hot_keys(edges)
            )
        return matched.select(lit(getattr(edges, dst_col)), dst_col).toDF(*MEMBER_KEY)

    frontier, frontier_counts = materialize_frontier(start.select(MEMBER_KEY))
    start = frontier
    discovered = frontier.limit(0)
    passes = 0
    edge_sets, self_refs = list(pointers), [
        edges for edges in pointers if edges.child == edges.parent
    ]
    while active_sets := [
        edges for edges in edge_sets if getattr(edges, src_col) in frontier_counts
    ]:
        reached = reduce(DataFrame.union, map(traverse, active_sets)).distinct()
        visited = start.union(discovered).where(
            col("kind").isin([getattr(edges, dst_col) for edges in active_sets])
        )
        frontier, frontier_counts = materialize_frontier(
            reached.join(visited, MEMBER_KEY, "left_anti")
        )
        discovered = discovered.union(frontier)
        passes = passes + 1
        if passes >= _PASSES_WITHOUT_SHORTCUTS:
            shortcuts = list(
                filter(
                    None,
                    (
                        _double_edges(edges)
                        for edges in self_refs
                        if edges.child in frontier_counts
                    ),
                )
            )
            self_refs = shortcuts + [
                edges for edges in self_refs if edges.child not in frontier_counts
            ]
            edge_sets += shortcuts
    return discovered


def _has_kind(kind: str) -> Column:
    return col("kind") == kind


def _double_edges(edges: EdgeSet) -> EdgeSet | None:
    """Self-join the edges into two-hop shortcuts, or return ``None`` if there are none."""
    first_hop = edges.rows.where(col("child") != col("parent"))
    second_hop = first_hop.select("child", "parent").toDF("parent", "beyond")
    joined = salted_join(first_hop, second_hop, ["parent"], spread_by="child")
    shortcuts = joined.select("child", col("beyond").alias("parent"))
    shortcuts, (count,) = materialize_counting(shortcuts, lit(True))
    return edges._replace(rows=shortcuts) if count else None
