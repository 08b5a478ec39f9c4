"""Small synthetic corpora for the tests."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

from lendscope.sources.literals import create_literal_df
from tests.support import to_multiset

# Column names that the operators use in their output and intermediate DataFrames.
CLASHING_COLUMNS = (
    "row text_hash shard key line dropped fingerprint component_id digest salt content size origin"
    " copies target length piece rank score fold toxic spans kind page host path column _range"
    " _slice"
).split()


def generate_text(seed, num_words=60):
    """Generate seeded random words, varied enough to avoid accidental duplicate passages."""
    rng = random.Random(seed)
    letters = "bcdfghklmnprstvaeioué"
    return " ".join(
        "".join(rng.sample(letters, rng.randint(2, 11))) for _ in range(num_words)
    )


def edge_case_rows():
    """Return rows with null, empty, blank and long texts, duplicate texts/rows/IDs and a null ID."""
    long_text = "\n".join(generate_text(seed, 40) for seed in range(100, 1100))
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f"),
        (-4, generate_text(4)),
        (5, generate_text(4)),
        (6, generate_text(6)),
        (6, generate_text(6)),
        (7, generate_text(7)),
        (7, f"{generate_text(70)}\n{generate_text(6)}"),
        (8, long_text),
        (9, f"{generate_text(9)}\n{generate_text(1099, 40)}"),
        (10, "a" * 70_000),
        (11, "a" * 60 + " \0 Ünïcödé 😀\u00a0\u2028 Привет\x1c"),
        (2**62, "one"),
        (None, generate_text(7)),
    ]


def drop_null_ids(rows):
    return [row for row in rows if row[0] is not None]


def table(spark, rows, schema="doc_id long, text string"):
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    rows = create_literal_df(spark, rows, schema).repartition(3)
    extra_columns = [name for name in CLASHING_COLUMNS if name not in rows.columns]
    return rows.withColumns(
        {name: lit(name) for name in [*extra_columns, "dotted.name"]}
    )


def assert_matches_sql(result_df, folder, table_name, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{folder}/{table_name}.parquet'"
        )
        expected = pa.table(connection.sql(sql))
    actual = result_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)
