"""JDBC source for relational database tables."""

from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import IntegralType

# JDBC type codes of the sortable non-integer types.
_SORTABLE_TYPES = {
    1: "CHAR",
    2: "NUMERIC",
    3: "DECIMAL",
    12: "VARCHAR",
    91: "DATE",
    93: "TIMESTAMP",
}


@dataclass(frozen=True)
class Database:
    """A JDBC table source. The driver jar must be on Spark's classpath.

    ``properties`` are passed to the connection unchanged (``user``, ``password``, character set).
    ``connections`` limits the number of concurrent connections per table scan. Table names are
    quoted, so they must exactly match the names stored in the database.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    fetch_size: int = 10_000

    def names(self) -> list[str]:
        """Return the sorted base table names, excluding views and system tables."""
        tables = self._describe("getTables", ["%", None], ["TABLE_NAME", "TABLE_TYPE"])
        return sorted(name for name, table_type in tables if table_type == "TABLE")

    def key(self, name: str) -> list[str]:
        segments = self._describe("getPrimaryKeys", [name], ["KEY_SEQ", "COLUMN_NAME"])
        return [
            column
            for _, column in sorted(segments, key=lambda segment: int(segment[0]))
        ]

    def foreign_keys(self, name: str) -> list[tuple[str, list[tuple[str, str]]]]:
        """Return each foreign key's referenced table and (column, referenced column) pairs."""
        fields = [
            "KEY_SEQ",
            "FK_NAME",
            "PKTABLE_NAME",
            "FKCOLUMN_NAME",
            "PKCOLUMN_NAME",
        ]
        segments = self._describe("getImportedKeys", [name], fields)
        column_pairs = {}
        for _, constraint, ref_table, *pair in sorted(
            segments, key=lambda row: int(row[0])
        ):
            column_pairs.setdefault((constraint, ref_table), []).append(tuple(pair))
        return [
            (ref_table, columns) for (_, ref_table), columns in column_pairs.items()
        ]

    def read(self, name: str, partition_column: str | None = None) -> DataFrame:
        """Read a table with its database schema, range-partitioned on one column.

        Uses ``partition_column`` if given, otherwise an integer column, otherwise any sortable
        column, preferring primary key columns. Integer ranges evenly divide the span from minimum
        to maximum. For other types, boundaries come from evenly spaced rows, fetched with the
        standard ``OFFSET`` clause. The outer ranges are unbounded and the first includes nulls,
        so every row is read exactly once.
        """
        reader = self._reader().option("dbtable", _quote_identifier(name))
        df = reader.load()
        integer_columns = [
            f.name for f in df.schema if isinstance(f.dataType, IntegralType)
        ]
        eligible = integer_columns or self._sortable_columns(name)
        column = partition_column or next(
            (c for c in self.key(name) + eligible if c in eligible), None
        )
        if column is None or self.connections == 1:
            return df
        if column not in integer_columns:
            predicates = _build_range_predicates(
                _quote_identifier(column), self._cuts(name, column)
            )
            return (
                reader.jdbc(self.url, _quote_identifier(name), predicates=predicates)
                if predicates
                else df
            )
        key = _quote_identifier(column)
        low, high = self._query(
            f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {_quote_identifier(name)}"
        ).first()
        if low is None:
            return df
        return reader.options(
            partitionColumn=column,
            lowerBound=low,
            upperBound=high,
            numPartitions=self.connections,
        ).load()

    def first_rows(self, name: str, count: int) -> DataFrame:
        return (
            self._reader()
            .option("dbtable", _quote_identifier(name))
            .load()
            .limit(count)
        )

    def row_count(self, name: str) -> int:
        return int(
            self._query(f"SELECT COUNT(*) AS n FROM {_quote_identifier(name)}").first()[
                0
            ]
        )

    def _sortable_columns(self, name: str) -> list[str]:
        fields = ["TABLE_NAME", "COLUMN_NAME", "DATA_TYPE"]
        rows = self._describe("getColumns", [name, "%"], fields)
        return [
            col
            for table, col, code in rows
            if table == name and int(code) in _SORTABLE_TYPES
        ]

    def _cuts(self, name: str, column: str) -> list[str]:
        """Return distinct partition boundaries as SQL literals, found by keyset pagination."""
        key, boundaries = _quote_identifier(column), []
        stride = self.row_count(name) // self.connections
        while len(boundaries) < self.connections - 1:
            predicate = (
                f"{key} > {boundaries[-1]}" if boundaries else f"{key} IS NOT NULL"
            )
            boundary_row = self._query(
                f"SELECT {key} FROM {_quote_identifier(name)} WHERE {predicate}"
                f" ORDER BY {key} OFFSET {stride} ROWS FETCH FIRST 1 ROW ONLY"
            ).first()
            if boundary_row is None:
                break
            boundaries.append(self._literal(boundary_row[0]))
        return boundaries

    def _literal(self, value: str | date | Decimal | float) -> str:
        if isinstance(value, str):
            dialects = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects
            return dialects.get(self.url).compileValue(value)
        if isinstance(value, date):
            return (
                f"{{ts '{value}'}}"
                if isinstance(value, datetime)
                else f"{{d '{value}'}}"
            )
        return f"{value:f}"

    def _describe(
        self, method: str, args: list[str | None], columns: list[str]
    ) -> list[list]:
        """Call a JDBC metadata method for the current schema and return the given columns."""
        jvm = self.spark._jvm
        props = jvm.java.util.Properties()
        props.putAll(dict(self.properties))
        rows = []
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, props)
        ) as connection:
            fetch_metadata = getattr(connection.getMetaData(), method)
            result_set = fetch_metadata(None, connection.getSchema(), *args)
            while result_set.next():
                rows.append([result_set.getString(column) for column in columns])
        return rows

    def _query(self, sql: str) -> DataFrame:
        return self._reader().option("query", sql).load()

    def _reader(self) -> DataFrameReader:
        return (
            self.spark.read.format("jdbc")
            .options(url=self.url, fetchsize=self.fetch_size, preferTimestampNTZ=True)
            .options(**self.properties)
        )


def _build_range_predicates(key: str, bounds: list[str]) -> list[str]:
    """Build predicates so each row matches exactly one, however the database orders the bounds."""
    if not bounds:
        return []
    upper, lower = ([f"{key} {op} {bound}" for bound in bounds] for op in ("<", ">="))
    remaining = (
        " AND ".join(lower[:i] + upper[i : i + 1]) for i in range(1, len(bounds) + 1)
    )
    return [f"({upper[0]} OR {key} IS NULL)", *remaining]


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'
