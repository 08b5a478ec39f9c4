"""Tests for detecting sensitive content and keys from values. All identifiers are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from lendscope.operators.profiling import inclusions, keys
from lendscope.operators.profiling.content import scan_content
from lendscope.operators.profiling.inclusions import (
    COLUMN_PAIR_KEY,
    discover_references,
)
from lendscope.queries import snapshot
from lendscope.sources.literals import create_literal_df
from tests.support import (
    arrow_schema,
    assert_rows,
    to_multiset,
    csv_records,
    index_by_key,
    get_published_path,
    read_table_rows,
)


def test_content_scan_matches_patterns_and_validates_check_digits(spark):
    values = [
        "a.b+c@d-e.org",
        "a@b",
        "+7 (555) 010-00-00",
        "ab 1234567",
        "1" * 20,
        "1234567894",
    ]
    values += ["1234567895", "4111 1111 1111 1111", "4111111111111112", "4222222222222"]
    values += ["a@b.c\n", "a@b" + ".c" * 50_000, " - ", "", None]
    df = create_literal_df(
        spark, [(v, None, 1) for v in values], "`a.b` string, empty string, n int"
    )
    result = scan_content({"t": df, "numbers": spark.range(3)})
    counts = index_by_key(
        result.where("column_name = 'a.b' AND value_count = 12"), "shape", "match_count"
    )
    assert counts == {
        "email": 2,
        "phone": 3,
        "passport": 1,
        "account": 1,
        "card": 2,
        "tax_no": 1,
    }
    assert to_multiset(result.where("value_count = 0"), "column_name", "flagged") == {
        ("empty", False): 6
    }


def test_phone_column_with_non_sensitive_name_is_flagged_and_masked_by_content(
    spark, tables, output
):
    memos = ["+1 555 010 0001", "(555) 010-0002", "paid", "paid", None]
    data_dir = tables(
        operations=[{"operation_id": n, "memo": memo} for n, memo in enumerate(memos)]
    )
    scan_df = snapshot.sensitive_content_scan(spark, data_dir)
    assert_rows(
        scan_df.where("flagged"), ("operations", "memo", "phone", 4, 2, True, True)
    )
    plan = scan_df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == len(snapshot.TEXT_TABLES)

    snapshot.snapshot_export(
        spark, data_dir, output=output, tables=["operations"], by_content=True
    )
    exported = csv_records(get_published_path(spark, output, "data/operations"))
    assert {row["memo"] for row in exported} == {"********", "****", ""}


def distinct_rows(data_dir, table):
    return list({repr(row): row for row in read_table_rows(data_dir, table)}.values())


def reference_foreign_keys(data_dir):
    value_counts = {}
    for table in snapshot.LINKED_TABLES:
        rows = distinct_rows(data_dir, table)
        for column in arrow_schema(table):
            if column.type in (pa.int64(), pa.string()):
                value_counts[table, column.name] = Counter(
                    row[column.name] for row in rows
                )
                del value_counts[table, column.name][None]
    for parent, parent_counts in value_counts.items():
        for child, child_counts in value_counts.items():
            match_count = len(child_counts.keys() & parent_counts.keys())
            is_key = parent_counts.total() == len(parent_counts)
            if (
                is_key
                and child != parent
                and len(child_counts) >= 2
                and 10 * match_count >= 9 * len(child_counts)
            ):
                yield *child, *parent, len(
                    child_counts
                ), match_count, match_count / len(child_counts)


def test_foreign_key_discovery_matches_brute_force(spark, folder):
    result = snapshot.reference_discovery(spark, folder)
    assert_rows(result.drop("is_declared"), *reference_foreign_keys(folder))


def test_is_declared_requires_foreign_key_constraint(spark, tables):
    def make_constraint_rows(name, constraint_type, table, column):
        constraint = {
            "constraint_name": name,
            "constraint_type": constraint_type,
            "relation_name": table,
        }
        yield {"sys_table": "sys_constraint", "index_name": name, **constraint}
        yield dict(
            sys_table="sys_segment",
            index_name=name,
            field_name=column,
            field_position=0,
        )

    raw_rows = [
        *make_constraint_rows("PK", "PRIMARY KEY", "ACCOUNTS", "ACCOUNT_ID"),
        *make_constraint_rows("FK", "FOREIGN KEY ", "POSTINGS ", "DEBIT_ID"),
        {
            "sys_table": "sys_ref_constraint",
            "constraint_name": "FK",
            "const_name_uq": "PK",
        },
    ]
    data_dir = tables(
        accounts=[{"account_id": n} for n in range(9)],
        postings=[{"debit_id": n % 10, "credit_id": n % 2} for n in range(11)]
        + [{"debit_id": 0, "credit_id": 1}],
        sys_rows=[{"db_id": 4, **row} for row in raw_rows],
    )
    assert_rows(
        snapshot.reference_discovery(spark, data_dir),
        ("postings", "debit_id", "accounts", "account_id", 10, 9, 0.9, True),
        ("postings", "credit_id", "accounts", "account_id", 2, 2, 1.0, False),
    )


def test_key_uniqueness_ignores_exact_duplicates_but_not_conflicting_rows(spark):
    schema = "id string, a int, b int"
    duplicated_df = create_literal_df(
        spark, [("", 1, None), ("", 1, None), ("x", 2, 2), (None, 0, 0)], schema
    )
    conflicting_df = create_literal_df(
        spark, [("", 1, None), ("", None, 1), ("x", 2, 2)], schema
    )
    result = discover_references({"copied": duplicated_df, "clashing": conflicting_df})
    assert_rows(result.select(COLUMN_PAIR_KEY), ("clashing", "id", "copied", "id"))


def test_grouping_by_value_uses_only_hash_aggregation(spark, monkeypatch):
    materialized_dfs = []
    materialize = inclusions.materialize
    monkeypatch.setattr(
        inclusions,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    discover_references(
        {"t": spark.range(9).selectExpr("id", "string(id % 3) AS name")}
    )
    plan = materialized_dfs[0]._jdf.queryExecution().sparkPlan().toString()
    value_operators = [
        line.lstrip(" :+-") for line in plan.splitlines() if "[value#" in line
    ]
    assert {line.split("(")[0] for line in value_operators if "Aggregate" in line} == {
        "HashAggregate"
    }


@pytest.mark.parametrize("max_masks", [1, 2])
def test_per_column_counts_on_wide_table_with_nulls_and_duplicates(
    spark, monkeypatch, max_masks
):
    monkeypatch.setattr(inclusions, "_MAX_MASKS", max_masks)
    rows = [[n, 0, str(n)] for n in range(70)] + [[None, None, None], [0, 0, "0"]]
    parent_df = create_literal_df(spark, rows, "id long, same long, code string")
    column_exprs = (
        f"CASE WHEN id < {n + 2} THEN id % {n + 1} END AS c{n}" for n in range(70)
    )
    wide_df = spark.range(72).selectExpr(
        *column_exprs, "string(id % 2) AS code", "id AS other"
    )
    result = discover_references(
        {"wide": wide_df, "parent": parent_df, "empty": parent_df.limit(0)}
    )
    assert_rows(
        result.where("parent_table != 'wide'").select(
            *COLUMN_PAIR_KEY, "value_count", "found_count"
        ),
        *(("wide", f"c{n}", "parent", "id", n + 1, n + 1) for n in range(1, 70)),
        ("wide", "other", "parent", "id", 72, 70),
        ("wide", "code", "parent", "code", 2, 2),
    )


def reference_candidate_keys(table, column_names, rows):
    candidate_keys = []
    for width in range(1, len(column_names) + 1):
        for columns in combinations(column_names, width):
            if not any(set(key) <= set(columns) for key in candidate_keys):
                values = {tuple(row[name] for name in columns) for row in rows}
                candidate_keys += [columns] * (len(values) == len(rows))
    has_nulls = {
        key: any(row[name] is None for row in rows for name in key)
        for key in candidate_keys
    }
    preferred_key = min(candidate_keys, key=has_nulls.get)
    return [
        (table, ",".join(k), len(k), has_nulls[k], k == preferred_key, len(rows))
        for k in candidate_keys
    ]


def test_candidate_key_discovery_matches_brute_force(spark, folder):
    expected = [
        row
        for table in snapshot.UNKEYED_TABLES
        for row in reference_candidate_keys(
            table, arrow_schema(table).names, distinct_rows(folder, table)
        )
    ]
    assert_rows(snapshot.key_discovery(spark, folder), *expected)
    assert ("debt_lines", "loan_id,list_mode,line_no", 3, False, True) in {
        r[:5] for r in expected
    }


@pytest.mark.usefixtures("as_if_large")
def test_sampling_does_not_change_discovered_keys(spark, monkeypatch):
    monkeypatch.setattr(keys, "SAMPLE_ROWS", 10)
    rng = random.Random(0)
    column_names = list("abcdefg")
    rows_by_table = {
        "wide": [
            [rng.choice([None, *range(7)]) for _ in column_names] for _ in range(60)
        ]
        * 2,
        "one clash": [[n, 0, 0, 0, 0, 0, 0] for n in range(99)]
        + [[5, 0, 0, 0, 0, 0, None]],
        "one row": [[None, *range(6)]] * 3,
        "empty": [],
    }
    schema = ", ".join(f"{name} int" for name in column_names)
    input_dfs = {
        table: create_literal_df(spark, rows, schema)
        for table, rows in rows_by_table.items()
    }
    expected = (
        reference_candidate_keys(
            table,
            column_names,
            [dict(zip(column_names, row)) for row in set(map(tuple, rows))],
        )
        for table, rows in rows_by_table.items()
    )
    assert_rows(keys.discover_keys(spark, input_dfs), *sum(expected, []))
