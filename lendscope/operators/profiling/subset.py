"""Sample multiple tables while preserving referential integrity.

Rows are identified by their table's first column, an integer. Rows that share an id, such as
duplicates of a message or the lines of a debt list, are sampled together.
"""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lendscope.operators.profiling.columns import column_named
from lendscope.operators.profiling.integrity import REFERENCES, Reference
from lendscope.plans.closure import MEMBER_KEY, EdgeSet, find_newly_reachable

# Foreign keys where the child row is owned by the parent row it references.
OWNERSHIP_REFERENCES = (
    Reference("participants", "loan_id", "loans", "loan_id"),
    Reference("debt_lines", "loan_id", "loans", "loan_id"),
    Reference("gateway_messages", "loan_id", "loans", "loan_id"),
    Reference("operations", "loan_id", "loans", "loan_id"),
    Reference("operations", "parent_id", "operations", "operation_id"),
    Reference("postings", "operation_id", "operations", "operation_id"),
    Reference("assignments", "folder_id", "loans", "folder_id"),
)

PRESERVED_REFERENCES = (
    *REFERENCES,
    Reference("operations", "loan_id", "loans", "loan_id"),
    Reference("operations", "message_id", "gateway_messages", "message_id"),
    Reference("operations", "account_id", "accounts", "account_id"),
    Reference("accounts", "common_id", "accounts", "account_id"),
)


def compute_consistent_subset(
    read_table: Callable[[str], DataFrame],
    seed_table: str,
    seeds: DataFrame,
    ownerships: Sequence[Reference],
    references: Sequence[Reference],
) -> DataFrame:
    """Return the ``table_name``, ``row_id`` and ``reason`` of every row the subset must include.

    ``seeds`` are rows of ``seed_table``. Rows they own, at any depth, are marked 'owned'. Any other
    row that a sampled row references, directly or transitively, is marked 'referenced' and does not
    pull in the rows it owns. Orphaned ids are also listed, but match no rows.
    """

    def build_edge_sets(foreign_keys: Sequence[Reference]) -> list[EdgeSet]:
        return [
            edges
            for reference in foreign_keys
            for edges in _iter_reference_edges(read_table, reference)
        ]

    seed_ids = seeds.select(lit(seed_table), seeds[0].cast("bigint"))
    return expand_seed_rows(
        seed_ids, build_edge_sets(ownerships), build_edge_sets(references)
    )


def expand_seed_rows(
    seeds: DataFrame, ownerships: Sequence[EdgeSet], references: Sequence[EdgeSet]
) -> DataFrame:
    """Transitively expand (table name, id) seeds over ownerships, then over all references."""
    seed_ids = seeds.toDF(*MEMBER_KEY).distinct()
    owned = find_newly_reachable(seed_ids, ownerships, downward=True)
    referenced = find_newly_reachable(seed_ids.union(owned), references, downward=False)
    return (
        seed_ids.withColumn("reason", lit("seed"))
        .union(owned.withColumn("reason", lit("owned")))
        .union(referenced.withColumn("reason", lit("referenced")))
        .toDF("table_name", "row_id", "reason")
    )


def _iter_reference_edges(
    read_table: Callable[[str], DataFrame], reference: Reference
) -> Iterator[EdgeSet]:
    """Yield a reference's edge sets, using a non-id target key's values as intermediate nodes."""

    def read_edges(table: str, child: str, parent: str) -> DataFrame:
        endpoints = (column_named(name).cast("bigint") for name in (child, parent))
        return read_table(table).select(*endpoints).toDF("child", "parent").dropna()

    table, column, target, key = reference
    source_id = read_table(table).columns[0]
    target_id = read_table(target).columns[0]
    if key == target_id:
        yield EdgeSet(table, target, read_edges(table, source_id, column))
    else:
        yield EdgeSet(table, f"{target}.{key}", read_edges(table, source_id, column))
        yield EdgeSet(f"{target}.{key}", target, read_edges(target, key, target_id))
