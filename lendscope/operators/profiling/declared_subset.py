"""Select a referentially consistent subset of any database using its declared keys.

Keys may be composite and of any type. A row is identified by a hash of its primary key, or of all
its scalar columns if it has none. Rows with the same id are sampled together.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, md5, rtrim, to_json, unhex
from pyspark.sql.types import BinaryType, DecimalType, StringType

from lendscope.operators.profiling.columns import column_named, get_scalar_fields
from lendscope.operators.profiling.integrity import Reference
from lendscope.operators.profiling.subset import expand_seed_rows
from lendscope.plans.closure import EdgeSet

_BIGINT_DIGITS = 18


class ForeignKey(NamedTuple):
    """Columns that reference a target table's key, in key order, unless any of them is null."""

    table: str
    columns: tuple[str, ...]
    target: str
    key: tuple[str, ...]

    @classmethod
    def parse(cls, text: str) -> "ForeignKey":
        """Parse a foreign key of the form ``table.a,b=target.x,y``."""
        table, columns, target, key = Reference.parse(text)
        if columns.count(",") != key.count(","):
            raise ValueError(
                f"the two ends of {text!r} differ in their number of columns"
            )
        return cls(table, tuple(columns.split(",")), target, tuple(key.split(",")))


@dataclass(frozen=True)
class Constraints:
    """A database's primary and foreign keys, with all names spelled as in its data."""

    primary_keys: Mapping[str, tuple[str, ...]]
    foreign_keys: Sequence[ForeignKey]

    def tables_around(self, seed_table: str) -> list[str]:
        """Return the tables reachable from ``seed_table``, traversing children and then parents."""
        parent_edges = [(fk.table, fk.target) for fk in self.foreign_keys]
        owned_tables = _find_reachable_tables(
            {seed_table}, [edge[::-1] for edge in parent_edges]
        )
        return sorted(_find_reachable_tables(owned_tables, parent_edges))

    def key_columns(self, table: str) -> set[str]:
        """Return the table's columns that are in its primary key or either end of a foreign key."""
        endpoints = (
            endpoint for fk in self.foreign_keys for endpoint in (fk[:2], fk[2:])
        )
        fk_columns = (
            column for name, columns in endpoints if name == table for column in columns
        )
        return {*self.primary_keys.get(table, ()), *fk_columns}

    def linked_with(self, columns: set[str]) -> set[str]:
        """Return ``columns`` and all columns transitively linked by foreign keys, lowercased."""
        pairs = [pair for fk in self.foreign_keys for pair in zip(fk.columns, fk.key)]
        edges = [
            (a.lower(), b.lower()) for pair in pairs for a, b in (pair, pair[::-1])
        ]
        return _find_reachable_tables(set(map(str.lower, columns)), edges)

    def row_id(self, name: str, table: DataFrame) -> Column:
        scalar_columns = [field.name for field in get_scalar_fields(table)]
        return _hash_columns(table, self.primary_keys.get(name) or scalar_columns)


def compute_foreign_key_subset(
    read_table: Callable[[str], DataFrame],
    constraints: Constraints,
    seed_table: str,
    seeds: DataFrame,
) -> DataFrame:
    """Return ``table_name``, ``row_id`` and ``reason`` for each row a sample of ``seeds`` requires.

    Rows that reference a seed through any chain of foreign keys are 'owned'. Any other row that a
    sampled row references is 'referenced', and does not pull in its other children.
    """

    def select_id_and_key_hash(name: str, columns: Sequence[str]) -> DataFrame:
        df = read_table(name)
        for column in columns:
            df = df.where(column_named(column).isNotNull())
        return df.select(constraints.row_id(name, df), _hash_columns(df, columns))

    def iter_edge_sets(fk: ForeignKey) -> Iterator[EdgeSet]:
        outgoing_edges = select_id_and_key_hash(fk.table, fk.columns).toDF(
            "child", "parent"
        )
        if fk.key == constraints.primary_keys.get(fk.target):
            yield EdgeSet(fk.table, fk.target, outgoing_edges)
        else:
            bridge_table = f"{fk.target}{fk.key}"
            target_keys = select_id_and_key_hash(fk.target, fk.key)
            yield EdgeSet(fk.table, bridge_table, outgoing_edges)
            yield EdgeSet(bridge_table, fk.target, target_keys.toDF("parent", "child"))

    tables = constraints.tables_around(seed_table)
    foreign_keys = [fk for fk in constraints.foreign_keys if fk.table in tables]
    edge_sets = [edge_set for fk in foreign_keys for edge_set in iter_edge_sets(fk)]
    seed_ids = seeds.select(lit(seed_table), constraints.row_id(seed_table, seeds))
    return expand_seed_rows(seed_ids, edge_sets, edge_sets)


def normalize_key(table: DataFrame, name: str) -> Column:
    """Normalize a key column so it matches across a foreign key and can be written to a file.

    Strings are stripped of trailing spaces, which SQL ignores. Binary values are hex-encoded, and
    integral decimals are cast to bigint if they fit.
    """
    value = column_named(name)
    data_type = table.schema[name].dataType
    if isinstance(data_type, StringType):
        return rtrim(value)
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if (
        isinstance(data_type, DecimalType)
        and data_type.scale == 0
        and data_type.precision <= _BIGINT_DIGITS
    ):
        return value.cast("bigint")
    return value


def _hash_columns(table: DataFrame, columns: Sequence[str]) -> Column:
    normalized_values = array(
        *(normalize_key(table, name).cast("string") for name in columns)
    )
    return unhex(md5(to_json(normalized_values)))


def _find_reachable_tables(
    start_nodes: set[str], edges: Sequence[tuple[str, str]]
) -> set[str]:
    visited = set(start_nodes)
    while (
        frontier := {target for source, target in edges if source in visited} - visited
    ):
        visited |= frontier
    return visited
