"""Tests for exports and masked copies against a cell-by-cell Python reference implementation."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest

from lendscope.jobs import snapshot as jobs
from lendscope.operators.profiling.dump import choose_sort_column
from lendscope.operators.profiling.masking import EXPORT_MASK, mask_table
from lendscope.queries import snapshot
from lendscope.sources.literals import create_literal_df
from lendscope.sources.schemas import SCHEMAS
from lendscope.sources.tables import TableFolder
from tests.support import (
    arrow_schema,
    to_multiset,
    csv_records,
    day,
    index_by_key,
    get_published_path,
    to_records,
    read_table_rows,
)

SENSITIVE_COLUMNS = (
    "full_name birth_date passport_no phone email salary has_card passport_scan".split()
)
MASKED_IN_DUMPS = "passport card phone email account name birth salary amount".split()
SORT_COLUMNS = {
    "accounts": "account_id DESC (key)",
    "assignments": "valid_from DESC (date)",
    "loans": "issued_on DESC (date)",
    "operations": "op_date DESC (date)",
    "participants": "record_id DESC (key)",
    "persons": "updated_at DESC (date)",
    "postings": "posting_date DESC (date)",
}


def scalar_columns(table):
    return [
        field.name for field in arrow_schema(table) if not pa.types.is_list(field.type)
    ]


def masked_person(row):
    def mask_value(name, value):
        if value is None or isinstance(value, date):
            return value
        if name in SENSITIVE_COLUMNS:
            masks = {bytes: "***", bool: False, Decimal: Decimal("0.00")}
            return (
                "*" * len(value[:8]) if isinstance(value, str) else masks[type(value)]
            )
        if name == "note":
            return value.decode(errors="replace")
        return f"<BLOB BINARY, {len(value)} bytes>" if name == "photo" else value

    return {name: mask_value(name, row[name]) for name in scalar_columns("persons")}


def format_dump_cell(name, value):
    if any(keyword in name for keyword in MASKED_IN_DUMPS):
        return "*** MASKED ***"
    if name == "photo":
        return "<BLOB>"
    if isinstance(value, datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S")
    text = value.decode(errors="replace") if isinstance(value, bytes) else str(value)
    return "<NULL>" if value is None else text[:300]


def test_masked_copy_matches_reference(spark, folder):
    expected = Counter(
        tuple(masked_person(row).values()) for row in read_table_rows(folder, "persons")
    )
    assert to_multiset(snapshot.masked_person_copy(spark, folder)) == expected


def test_mask_policy_overrides(spark):
    schema = "hours int, `Фамилия` string, `a.b` string, birth_date date"
    df = create_literal_df(spark, [(8, "Example", "x", day(0))], schema)
    assert mask_table(df).first() == (0, "*******", "x", day(0))
    policy = replace(EXPORT_MASK, never=("hours",), always=("a.b",), hide_dates=True)
    assert mask_table(df, policy).first() == (8, "*******", "*", None)


def test_latest_rows_dump_matches_reference(spark, folder):
    expected = []
    for table, sort_by in SORT_COLUMNS.items():
        columns, sort_col = scalar_columns(table), sort_by.split()[0]
        keyed_rows = [
            ((row[sort_col] is not None, row[sort_col], row[columns[0]]), row)
            for row in read_table_rows(folder, table)
        ]
        expected += [
            (table, 0, "HEADER", "|".join(columns)),
            (table, 1, "SORTBY", sort_by),
        ]
        expected += [
            (
                table,
                seq,
                "DATA",
                "|".join(format_dump_cell(name, row[name]) for name in columns),
            )
            for seq, (_, row) in enumerate(sorted(keyed_rows, reverse=True)[:100], 2)
        ]
    assert to_multiset(snapshot.freshest_rows_dump(spark, folder)) == Counter(expected)


def test_dump_options_and_empty_tables(spark, tables, monkeypatch):
    monkeypatch.setattr(jobs, "TABLES_PER_PLAN", 1)
    folder = tables(accounts=[{"account_id": n, "title": "a|b"} for n in (1, 2)])
    dump_df = snapshot.freshest_rows_dump(
        spark, folder, tables=[], prefix="A", max_rows=1, mask=False
    )
    lines = {row[:3]: row.row_text for row in dump_df.collect()}
    assert sorted(lines) == [
        ("accounts", 0, "HEADER"),
        ("accounts", 1, "SORTBY"),
        ("accounts", 2, "DATA"),
        ("assignments", 0, "HEADER"),
        ("assignments", 1, "SORTBY"),
    ]
    assert lines["accounts", 2, "DATA"] == "2|<NULL>|a|b|<NULL>|<NULL>|<NULL>"
    assert to_records(snapshot.freshest_rows_dump(spark, folder, prefix="none")) == []


@pytest.mark.parametrize(
    ("schema", "choice"),
    [
        (
            "id int, seen date, PAY_DATE date, CREATED_AT timestamp",
            ("PAY_DATE", "date"),
        ),
        ("id int, created_at date, `Изменено` timestamp_ntz", ("Изменено", "date")),
        ("id int, updated_by string", ("id", "key")),
    ],
)
def test_choose_sort_column(spark, schema, choice):
    assert choose_sort_column(create_literal_df(spark, [], schema), ["id"]) == choice


def test_snapshot_export(spark, folder, output):
    requested_tables = [*SCHEMAS, "retired_loans"]
    manifest_df = snapshot.snapshot_export(
        spark, folder, output=output, tables=requested_tables
    )
    row_counts = {name: len(read_table_rows(folder, name)) for name in SCHEMAS}
    assert index_by_key(
        manifest_df, "table_name", "rows_written", "rows_total", "failed"
    ) == {
        **{
            name: (min(total, 1000), total, False) for name, total in row_counts.items()
        },
        "retired_loans": (0, None, True),
    }
    errors = index_by_key(manifest_df, "table_name", "error")
    assert [name for name, error in errors.items() if error is not None] == [
        "retired_loans"
    ]

    (counts_file,) = get_published_path(spark, output, "row_counts").glob("*.csv")
    expected_counts = sorted({**row_counts, "retired_loans": ""}.items())
    assert counts_file.read_text().splitlines() == [
        f"{name}\t{total}" for name, total in expected_counts
    ]

    def format_csv_value(value):
        return (
            ""
            if value is None
            else str(value).lower() if value is False else str(value)
        )

    expected_rows = map(masked_person, read_table_rows(folder, "persons"))
    exported_rows = csv_records(get_published_path(spark, output, "data/persons"))
    assert Counter(tuple(row.values()) for row in exported_rows) == Counter(
        tuple(map(format_csv_value, row.values())) for row in expected_rows
    )


def test_rerun_excludes_previous_files_and_continues_after_corrupt_table(
    spark, tables, output
):
    folder = tables(accounts=[{"account_id": n} for n in (1, 2, 3)])
    # Synthetic, deliberately corrupt Parquet file.
    Path(folder, "postings.parquet", "damaged.parquet").write_text("not a Parquet file")
    snapshot.snapshot_export(spark, folder, output=output, tables=["persons"])
    manifest_df = snapshot.snapshot_export(
        spark,
        folder,
        output=output,
        tables=["Accounts", "LOANS", "postings"],
        max_rows=2,
        mask=False,
        count_rows=False,
    )
    assert index_by_key(
        manifest_df, "table_name", "rows_written", "rows_total", "failed"
    ) == {
        "accounts": (2, None, False),
        "loans": (0, None, False),
        "postings": (0, None, True),
    }
    data_dir = get_published_path(spark, output, "data")
    assert not (data_dir / "persons").exists()
    assert {row["account_id"] for row in csv_records(data_dir / "accounts")} < {
        "1",
        "2",
        "3",
    }


def test_full_table_and_count_only_exports(spark, tables, output):
    source = TableFolder(
        spark, tables(accounts=[{"account_id": n} for n in range(1500)])
    )
    full_manifest_df = jobs.export_snapshot(
        source, ["accounts"], output, jobs.SamplingConfig(max_rows=None)
    )
    assert full_manifest_df.first()[1:3] == (1500, 1500)
    count_manifest_df = jobs.export_snapshot(
        source, ["accounts"], output, jobs.SamplingConfig(data=False)
    )
    assert count_manifest_df.first()[1:3] == (0, 1500)
    assert not get_published_path(spark, output, "data").exists()


def test_integrity_check_publishes_orphan_rows_and_lists_empty_tables(
    spark, tables, output
):
    debt_lines = [
        {"loan_id": loan_id, "list_mode": 1, "line_no": n}
        for n, loan_id in enumerate((1, 7, 7, 8))
    ]
    folder = tables(loans=[{"loan_id": 1}], debt_lines=debt_lines)
    result_df = snapshot.reference_integrity_check(spark, folder, output=output)
    summary = index_by_key(
        result_df, "reference", "row_count", "null_count", "orphan_count", "orphan_keys"
    )
    assert len(summary) == 11
    assert summary["debt_lines.loan_id"] == (4, 0, 3, 2)
    assert summary["loans.client_id"] == (1, 1, 0, 0)
    assert summary["postings.debit_id"] == (0, 0, 0, 0)
    orphans_df = spark.read.parquet(
        str(get_published_path(spark, output, "orphans/debt_lines.loan_id"))
    )
    assert index_by_key(orphans_df, "line_no", "loan_id") == {1: 7, 2: 7, 3: 8}


def test_operation_csv_round_trip_preserves_text_except_empty_strings(spark, tables):
    memos = {1: 'a;"b"\r\nc\n', 2: " Привет ", 3: "", 4: None}
    folder = tables(
        operations=[{"operation_id": n, "memo": memo} for n, memo in memos.items()]
    )
    round_trip_df = snapshot.operation_csv_round_trip(spark, folder)
    assert index_by_key(round_trip_df, "operation_id", "memo") == memos | {3: None}
