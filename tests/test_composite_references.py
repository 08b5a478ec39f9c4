"""Tests for inferring composite foreign keys from data and following them when sampling."""

import random
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lendscope.operators.profiling.composite_references import (
    discover_composite_references,
)
from lendscope.operators.profiling.declared_subset import ForeignKey
from lendscope.queries import snapshot
from lendscope.sources.literals import create_literal_df
from tests.support import arrow_schema, assert_rows, read_table_rows


def reference_composite_foreign_keys(tables, keys, min_percent):
    """Yield foreign keys by checking each Arrow table's column permutations against every key."""
    columns = {name: table.to_pydict() for name, table in tables.items()}

    def project_rows(name, column_names):
        return list(zip(*(columns[name][column] for column in column_names)))

    for parent, key in keys.items():
        parent_values = {row for row in project_rows(parent, key) if None not in row}
        key_types = tables[parent].select(key).schema.types
        for name, table in tables.items():
            for candidate in permutations(table.column_names, len(key)):
                if table.select(candidate).schema.types != key_types or (
                    name,
                    candidate,
                ) == (parent, key):
                    continue
                populated_rows = [
                    row for row in project_rows(name, candidate) if set(row) != {None}
                ]
                matched_rows = [row for row in populated_rows if row in parent_values]
                if matched_rows and 100 * len(matched_rows) >= min_percent * len(
                    populated_rows
                ):
                    foreign_key = name, ",".join(candidate), parent, ",".join(key)
                    ratios = len(matched_rows) / len(populated_rows), len(
                        set(matched_rows)
                    ) / len(parent_values)
                    yield *foreign_key, len(populated_rows), len(matched_rows), *ratios


def test_per_column_matches_do_not_imply_composite_match(spark):
    seats = [(1, "a"), (2, "b"), (3, "c"), (4, "d")]
    tickets = [("a", 1, 2), ("b", 2, 1), ("b", 2, 1), (None, None, None)]
    tables = {
        "seats": create_literal_df(spark, seats, "hall int, `seat.no` string"),
        "tickets": create_literal_df(
            spark, tickets, "seat string, hall int, count int"
        ),
        "empty": create_literal_df(spark, [], "seat string, hall int"),
    }
    assert_rows(
        discover_composite_references(spark, tables, {"seats": ["hall", "seat.no"]}),
        ("tickets", "hall,seat", "seats", "hall,seat.no", 3, 3, 1.0, 0.5),
    )
    assert_rows(
        discover_composite_references(spark, tables, {"empty": ["seat", "hall"]})
    )


@pytest.mark.parametrize("min_percent", [20, 75])
def test_pruned_search_matches_brute_force(spark, min_percent):
    rng = random.Random(min_percent)

    def make_row(width):
        return tuple(
            rng.choice([None, *range(4), *range(3), *range(3)]) for _ in range(width)
        )

    parent_rows = list(dict.fromkeys(make_row(3) for _ in range(40)))
    child_rows = [
        (c, a, *make_row(1), b) for a, b, c in parent_rows * 3 if None not in (a, b, c)
    ]
    child_rows += [make_row(4) for _ in range(8)]
    tables = {
        "parent": create_literal_df(spark, parent_rows, "a int, b int, c int"),
        "child": create_literal_df(spark, child_rows, "w int, x int, y int, z int"),
    }
    keys = {"parent": ("a", "b", "c"), "child": ("z", "y")}
    arrow_tables = {name: df.toArrow() for name, df in tables.items()}
    expected = list(reference_composite_foreign_keys(arrow_tables, keys, min_percent))
    assert ("child", "x,z,w", "parent", "a,b,c") in {row[:4] for row in expected}
    assert_rows(
        discover_composite_references(spark, tables, keys, min_percent), *expected
    )


def test_discovery_on_sample_data_matches_brute_force(spark, sample_dir):
    tables = {
        name: pa.Table.from_pylist(
            read_table_rows(sample_dir, name), arrow_schema(name)
        )
        for name in snapshot.LINKED_TABLES
    }
    keys = {
        "debt_lines": ("loan_id", "list_mode", "line_no"),
        "loan_accounts": ("loan_id", "role"),
        "opening_debts": ("loan_id", "line_no"),
    }
    result = snapshot.composite_reference_discovery(
        spark, sample_dir, parents=list(keys)
    )
    assert_rows(result, *reference_composite_foreign_keys(tables, keys, 90))


def test_sample_follows_user_supplied_foreign_key(spark, tmp_path, output):
    seats = {"hall": [1, 1, 2], "seat": ["a", "b", "a"]}
    visits = {"visit": [7, 8], "room": [1, 2], "place": ["b", "a"]}
    for name, columns in {"seats": seats, "visits": visits}.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    manifest = snapshot.declared_sample_export(
        spark,
        str(tmp_path),
        output=output,
        seed_table="visits",
        where="visit = 7",
        references=["visits.room,place=seats.hall,seat"],
    )
    assert_rows(manifest, ("visits", 1, 0, 0, 1), ("seats", 0, 0, 1, 1))


def test_foreign_key_parse_rejects_mismatched_column_counts():
    with pytest.raises(ValueError, match="number of columns"):
        ForeignKey.parse("visits.room,place=seats.hall")
