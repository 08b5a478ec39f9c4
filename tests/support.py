"""Helpers for building small test tables and comparing results."""

import csv
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lendscope.plans import sizing, skew
from lendscope.queries.period import REPORT_DATE
from lendscope.sinks.runs import get_latest_run
from lendscope.sources.schemas import SCHEMAS

MAX_DATE = date(2099, 12, 31)


def day(offset=0):
    """Return the date ``offset`` days after the report date."""
    return REPORT_DATE + timedelta(offset)


def make_timestamp(offset=0, hour=0, minute=0, second=0):
    return datetime.combine(day(offset), time(hour, minute, second))


def money(amount):
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))


@cache
def arrow_schema(name):
    ddl = (
        SCHEMAS[name]
        .replace("timestamp_ntz", "timestamp")
        .replace("array<date>", "date[]")
    )
    ddl = ddl.replace("array<struct<", "struct(").replace(">>", ")[]")
    with duckdb.connect() as connection:
        connection.execute(f"CREATE TABLE t ({ddl})")
        return pa.table(connection.sql("FROM t")).schema


def append_parquet_file(folder, name, rows):
    """Append one Parquet file to a table. Missing columns default to null."""
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"{uuid.uuid4().hex}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema(name)), path)


def write_tables(folder, **tables):
    assert set(tables) <= set(SCHEMAS)
    for name in SCHEMAS:
        append_parquet_file(folder, name, tables.get(name, []))
    return str(folder)


def read_table_rows(folder, name):
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def run_sql(folder, sql):
    """Run DuckDB SQL over a folder of tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            source = f"read_parquet('{folder}/{name}.parquet')"
            connection.execute(f"CREATE VIEW {name} AS FROM {source}")
        return pa.table(connection.sql(sql))


def to_records(result):
    """Convert a DataFrame or an Arrow table to a list of dicts."""
    return _as_arrow(result).to_pylist()


def to_multiset(result, *columns):
    """Return a Counter of row tuples, optionally restricted to ``columns``."""
    return Counter(
        tuple(_to_hashable(row[name]) for name in columns or row)
        for row in to_records(result)
    )


def index_by_key(result, key, *columns):
    """Map each row's key to the selected column value or tuple of values. Keys must be unique."""
    rows = to_records(result)
    indexed = {row[key]: tuple(row[name] for name in columns) for row in rows}
    assert len(indexed) == len(rows)
    return (
        indexed if len(columns) > 1 else {k: value for k, (value,) in indexed.items()}
    )


def assert_rows(result, *expected_rows):
    """Assert that the result contains exactly the expected tuples, in any order."""
    assert to_multiset(result) == Counter(expected_rows)


def assert_matches_sql(result, folder, sql):
    actual = _as_arrow(result)
    expected = run_sql(folder, sql)
    assert actual.column_names == expected.column_names
    assert to_multiset(actual) == to_multiset(expected)
    return actual


def get_published_path(spark, output, name):
    """Return the path of a dataset in the latest run under ``output``."""
    return Path(get_latest_run(spark, output).path, name)


def csv_records(folder):
    rows = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file, delimiter=";")
    return rows


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@contextmanager
def settings(spark, overrides):
    previous = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def large_data_paths(spark):
    """Force the large-data code paths (shuffle joins and hot key splitting) on small inputs."""
    overrides = {
        skew.MIN_INPUT_BYTES: "0",
        skew.ROWS_PER_SLICE: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides), pytest.MonkeyPatch.context() as patch:
        patch.setattr(sizing, "MAX_BROADCAST_BYTES", -1)
        patch.setattr(sizing, "MAX_BROADCAST_ROWS", -1)
        patch.setattr(sizing, "MAX_FILTER_VALUES", 1)
        yield


def _as_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def _to_hashable(value):
    return tuple(value) if isinstance(value, list) else value
