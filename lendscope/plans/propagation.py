"""Iterative message passing over many graphs, run to convergence regardless of graph depth."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, explode, lit, struct

from lendscope.plans.lineage import materialize, materialize_counting
from lendscope.plans.sizing import is_broadcastable_count, shuffle_unless_tiny
from lendscope.plans.skew import HotKeys, find_hot_keys, salted_join, shuffled_join

NODE_KEY = ["graph", "node"]
_ROUTE_COLUMNS = [*NODE_KEY, "dst", "length"]

# Each hop is one shuffle, so amortize the cost of writing the state over several hops.
HOPS_PER_WRITE = 4

# Most graphs converge within this many writes, so building shortcuts would only add overhead.
_WRITES_WITHOUT_SHORTCUTS = 4

# Below this fraction of active rows, it is cheaper to first find the rows they can affect.
_SPARSE_FRONTIER_RATIO = 1 / 16


def propagate(
    state: DataFrame,
    edges: DataFrame,
    search: Sequence[str],
    absorb: Sequence[Column],
    *,
    shortcuts: bool = True,
) -> DataFrame:
    """Propagate node states along ``edges`` until no state row is ``active``.

    In each hop, every state row is sent to its own node with ``length`` 0, and active rows are also
    sent to the node's successors. Messages are grouped by node and the ``search`` columns, which
    include the graph, and the ``absorb`` aggregates compute the next state.

    When the state is large, converged searches are excluded from later iterations, and rows that a
    sparse frontier cannot reach skip the shuffles. With ``shortcuts``, messages also traverse whole
    paths in one hop, with ``length`` set to the number of edges. Path lengths quadruple with every
    write, so long chains converge in few writes.
    """
    self_loops = get_nodes(edges).select(
        "graph", "node", col("node").alias("dst"), lit(0)
    )
    routes = _Routes.stored(
        self_loops.union(edges.select("graph", "src", "dst", lit(1)))
    )
    key = [*search, "node"]
    converged_dfs = []
    skipped_dfs = []
    paths = None
    for iteration in count(1):
        for _ in range(HOPS_PER_WRITE):
            state = routes.deliver(state).groupBy(*key).agg(*absorb)
        state, (active_count, row_count) = materialize_counting(
            reduce(DataFrame.unionByName, skipped_dfs, state), col("active"), lit(True)
        )
        if not active_count:
            return reduce(DataFrame.unionByName, converged_dfs, state).drop("active")

        skipped_dfs = []
        if not is_broadcastable_count(row_count):
            state, converged = _split(
                state, state.where("active").select(*search).distinct()
            )
            converged_dfs.append(converged)
        doublings = 2 * (iteration - _WRITES_WITHOUT_SHORTCUTS + 1)
        if shortcuts and doublings > 0 and 2**doublings < routes.count:
            paths = routes.ways_in(state) if paths is None else paths
            paths = materialize(_double_paths(_double_paths(paths)))
            routes = _Routes.stored(routes.rows.union(paths))
            state = state.withColumn("active", lit(True))
        elif (
            not is_broadcastable_count(row_count)
            and active_count < _SPARSE_FRONTIER_RATIO * row_count
        ):
            state, *skipped_dfs = _split(
                state, routes.within_a_write(state.where("active"), key)
            )


def is_own_state() -> Column:
    """Check whether a message is the node's own previous state. For use within ``absorb``."""
    return col("length") == 0


def get_nodes(edges: DataFrame) -> DataFrame:
    return edges.select("graph", explode(array("src", "dst")).alias("node")).distinct()


@dataclass(frozen=True)
class _Routes:
    """Routing table of each node's one-hop destinations and their distances in edges."""

    rows: DataFrame
    count: int
    hubs: HotKeys

    @classmethod
    def stored(cls, rows: DataFrame) -> "_Routes":
        rows, (row_count,) = materialize_counting(rows.toDF(*_ROUTE_COLUMNS), lit(True))
        return cls(rows, row_count, find_hot_keys(rows, NODE_KEY))

    def deliver(self, state: DataFrame) -> DataFrame:
        rows = shuffle_unless_tiny(self.rows)
        return (
            salted_join(rows, state, NODE_KEY, spread_by="dst", hot=self.hubs)
            .where(is_own_state() | col("active"))
            .withColumn("node", col("dst"))
        )

    def within_a_write(self, frontier: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the keys of all rows reachable from the frontier before the next state write."""
        for _ in range(HOPS_PER_WRITE):
            frontier = self.deliver(frontier).select(*key, "active").distinct()
        return frontier.select(*key)

    def ways_in(self, state: DataFrame) -> DataFrame:
        """Select one incoming edge per node, preferring edges from active nodes."""
        node_activity = state.groupBy(*NODE_KEY).agg(bool_or("active").alias("active"))
        edges = self.rows.where(col("node") != col("dst"))
        return (
            shuffled_join(
                edges, node_activity, NODE_KEY, "left", spread_by="dst", hot=self.hubs
            )
            .groupBy("graph", "dst", "length")
            .agg(F.max(struct("active", "node"))["node"].alias("node"))
        )


def _split(state: DataFrame, keys: DataFrame) -> tuple[DataFrame, ...]:
    """Split the state into rows that match ``keys`` and rows that do not."""
    keys = materialize(keys)
    return tuple(
        shuffled_join(state, keys, keys.columns, how, spread_by="node")
        for how in ("left_semi", "left_anti")
    )


def _double_paths(paths: DataFrame) -> DataFrame:
    """Double each path by prepending the path that ends at its start node (pointer jumping)."""
    prefixes = paths.select(*_ROUTE_COLUMNS).toDF("graph", "start", "node", "before")
    return (
        shuffled_join(paths, prefixes, NODE_KEY, spread_by="dst")
        .select("graph", "start", "dst", col("before") + col("length"))
        .toDF(*_ROUTE_COLUMNS)
    )
