"""Tests for JDBC sources, using in-memory Derby databases in the test session's JVM."""

import uuid
from contextlib import closing

import pytest
from pyspark.sql.functions import col, spark_partition_id, trim

from lendscope.queries import catalog, snapshot
from lendscope.sources.jdbc import Database
from lendscope.sources.literals import create_literal_df
from lendscope.sources.system_tables import SYSTEM_PREFIX, SYSTEM_TABLES
from lendscope.sources.tables import TableFolder
from tests.support import to_multiset, day, index_by_key, money


def create_database(spark, *statements):
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex}"
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    ) as connection:
        for statement in statements:
            connection.createStatement().execute(statement)
    return url


@pytest.fixture(scope="module")
def database(spark):
    """Return a test database's JDBC URL and the DataFrame written to its CONTRACTS table."""
    keys = [None, -(2**40), 0, 1, 1, 2, 2**40]
    texts = [None, "", " edge ", "Ёж 📎", "a'b", "X", "x" * 40_000]
    rows = [
        (text, key, day(0), money("0.10"))
        for text, key in zip(texts, keys, strict=True)
    ]
    url = create_database(spark)
    contracts_df = create_literal_df(
        spark, rows, "note string, id bigint, made date, amount decimal(18,2)"
    )
    contracts_df.write.jdbc(url, "CONTRACTS")
    contracts_df.limit(0).write.jdbc(url, '"UX$Draft"')
    return url, contracts_df


@pytest.mark.parametrize(
    "options", [{"connections": 1}, {"connections": 5}, {"split_by": "made"}]
)
def test_table_copy_preserves_all_rows_regardless_of_partitioning(
    spark, database, options
):
    url, contracts_df = database
    copied_df = snapshot.database_table_copy(spark, url, table="CONTRACTS", **options)
    assert copied_df.dtypes == contracts_df.dtypes
    assert to_multiset(copied_df) == to_multiset(contracts_df)


def test_database_supports_parallel_reads_and_export(spark, database):
    url, _ = database
    source = Database(spark, url, connections=5)
    assert source.names() == ["CONTRACTS", "UX$Draft"]
    assert source.read("CONTRACTS").rdd.getNumPartitions() == 5
    assert source.read("UX$Draft").isEmpty()
    manifest = snapshot.snapshot_export(spark, url, tables=[], max_rows=3)
    assert index_by_key(manifest, "table_name", "rows_written", "rows_total") == {
        "CONTRACTS": (3, 7)
    }


@pytest.mark.parametrize("split_by", [None, "NOTE", "AMOUNT", "SEEN"])
def test_table_without_integer_columns_is_read_in_balanced_partitions(spark, split_by):
    def make_row_sql(n):
        note = "NULL" if n % 10 == 0 else f"'{'Ёa'[n % 2]}''{n // 3} '"
        return f"('long', {note}, 'K-{n * n}', {n - 20}.50, TIMESTAMP('2026-03-08 02:{n:02}:00.5'))"

    columns = (
        "body CLOB, note VARCHAR(9), code CHAR(9), amount DECIMAL(9, 2), seen TIMESTAMP"
    )
    url = create_database(
        spark,
        f"CREATE TABLE cards ({columns}, PRIMARY KEY (code))",
        f"INSERT INTO cards VALUES {', '.join(map(make_row_sql, range(60)))}",
    )
    partitioned_df = Database(spark, url, connections=4).read("CARDS", split_by)
    assert to_multiset(partitioned_df) == to_multiset(
        Database(spark, url, connections=1).read("CARDS")
    )
    partition_sizes = to_multiset(partitioned_df.select(spark_partition_id())).values()
    assert (len(partition_sizes), sum(partition_sizes)) == (4, 60) and max(
        partition_sizes
    ) <= 22


def test_unpartitionable_table_is_read_in_full(spark):
    ddl_statements = (
        "CREATE TABLE a_b (body CLOB)",
        "CREATE TABLE axb (code VARCHAR(9))",
    )
    source = Database(
        spark,
        create_database(spark, *ddl_statements, "INSERT INTO a_b VALUES ('x'), ('y')"),
    )
    assert (source.read("A_B").count(), source.read("AXB").count()) == (2, 0)


def test_dump_orders_by_primary_key_when_declared(spark):
    url = create_database(
        spark,
        "CREATE TABLE keyed (note VARCHAR(9), b INT, a INT, PRIMARY KEY (a, b))",
        "INSERT INTO keyed VALUES ('z', 9, 1), ('y', 1, 2), ('x', 2, 2)",
        "CREATE TABLE loose (note VARCHAR(9))",
        "INSERT INTO loose VALUES ('only')",
    )
    dump = snapshot.freshest_rows_dump(spark, url, tables=[], max_rows=2)
    assert [row.row_text for row in sorted(dump.collect())] == [
        *("NOTE|B|A", "A DESC (key)", "x|2|2", "y|1|2"),
        *("NOTE", "(none)", "only"),
    ]


def test_captured_catalog_is_complete_and_usable_by_downstream_jobs(
    spark, odd_dir, output
):
    original = TableFolder(spark, odd_dir).read("catalog_rows").where("db_id = 1")
    url = create_database(spark)
    for (kind, table), columns in SYSTEM_TABLES.items():
        system_df = original.where(col("kind") == kind).select(*columns)
        renamed_df = system_df.toDF(
            *(SYSTEM_PREFIX + column for column in columns.values())
        )
        renamed_df.write.jdbc(url, f'"{SYSTEM_PREFIX}{table}"')

    captured = catalog.catalog_capture(
        spark, url, output=output, db_id=1, previous_db_id=5
    )
    is_header = col("kind") == "snapshot"
    assert index_by_key(captured.where(is_header), "db_id", "previous_db_id") == {1: 5}
    name_columns = "object_name field_name relation_name field_source index_name const_name_uq".split()
    trimmed = original.withColumns({name: trim(name) for name in name_columns})
    assert to_multiset(captured.where(~is_header)) == to_multiset(
        trimmed.where(~is_header)
    )
    inventory = catalog.column_inventory(spark, output)
    assert to_multiset(inventory) == to_multiset(
        catalog.column_inventory(spark, odd_dir).where("db_id = 1")
    )
