"""Test that jobs use partition pruning, predicate pushdown and column pruning."""

import re
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from lendscope.operators.ledger import accounts as account_joins
from lendscope.operators.ledger.export_rules import get_exported_postings
from lendscope.queries import catalog, ledger, lending, payments
from lendscope.queries.inputs import read_lookups
from lendscope.queries.specs import load_spec_sql
from lendscope.sources.tables import read_tables
from tests.support import assert_matches_sql, to_multiset, day, read_table_rows

PARTITION_COLUMNS = {
    "postings": ["posting_date"],
    "catalog_rows": ["kind"],
    "accounts": [],
    "lookups": [],
}


@pytest.fixture
def partitioned_dir(odd_dir, tmp_path):
    for name, columns in PARTITION_COLUMNS.items():
        table = pq.read_table(Path(odd_dir, f"{name}.parquet"))
        pq.write_to_dataset(table, tmp_path / f"{name}.parquet", columns)
    return str(tmp_path)


def get_scan_details(df, plan_field, capsys):
    df.explain("formatted")
    return re.findall(rf"^{plan_field}: (.*)$", capsys.readouterr().out, re.MULTILINE)


@pytest.mark.parametrize("job", [ledger.ledger_packet_stream, catalog.column_inventory])
def test_partitioned_tables_produce_same_results(spark, odd_dir, partitioned_dir, job):
    assert_matches_sql(
        job(spark, partitioned_dir), odd_dir, load_spec_sql(job.__name__)
    )


def test_refresh_prunes_posting_partitions_outside_date_range(
    spark, partitioned_dir, as_if_large
):
    # This synthetic file is deliberately corrupt, so reading it would fail the job.
    excluded_partition = Path(
        partitioned_dir, "postings.parquet", f"posting_date={day(-1)}"
    )
    (excluded_partition / "damaged.parquet").write_text("not a Parquet file")
    result = ledger.ledger_packet_refresh(
        spark, partitioned_dir, first_day=day(0), last_day=day(0)
    )
    assert result.first().line_count > 0


def test_loan_id_filter_is_pushed_down_to_debt_lines_scan(spark, sample_dir, capsys):
    result = lending.recommended_payment(spark, sample_dir, loan_id=5)
    scans = zip(
        *(
            get_scan_details(result, plan_field, capsys)
            for plan_field in ("ReadSchema", "PushedFilters")
        )
    )
    (debt_line_filters,) = (
        filters for schema, filters in scans if "list_mode" in schema
    )
    assert "EqualTo(loan_id,5)" in debt_line_filters


def test_unused_nested_fields_are_pruned(spark, sample_dir, capsys):
    read_schemas = get_scan_details(
        ledger.two_chart_reconciliation(spark, sample_dir), "ReadSchema", capsys
    )
    pruned_field = "legacy_postings:array<struct<amount:decimal(18,2),is_active:int>>"
    assert f"struct<operation_id:bigint,{pruned_field}>" in read_schemas


def test_contract_date_and_transaction_filters_are_pushed_down(
    spark, sample_dir, capsys
):
    lines = read_table_rows(sample_dir, "debt_lines")
    loan_id = next(row["loan_id"] for row in lines if row["list_mode"])
    (loan,) = (
        row for row in read_table_rows(sample_dir, "loans") if row["loan_id"] == loan_id
    )
    schedule_df = lending.debt_schedule(
        spark, sample_dir, contract_no=loan["contract_no"]
    )
    assert set(to_multiset(schedule_df, "loan_id")) == {(loan_id,)}
    results_by_predicate = {
        f"EqualTo(loan_id,{loan_id})": schedule_df,
        f"EqualTo(posting_date,{day(0)})": ledger.digital_account_turnover(
            spark, sample_dir, day=day(0)
        ),
        "Not(EqualTo(transaction_id,t1))": payments.recent_gateway_payments(
            spark, sample_dir, leave_out="t1"
        ),
    }
    for predicate, result in results_by_predicate.items():
        assert predicate in "".join(get_scan_details(result, "PushedFilters", capsys))


def packet_postings(spark, folder):
    ledger_dfs = read_tables(spark, folder, "postings", "accounts")
    return get_exported_postings(*ledger_dfs, read_lookups(spark, folder))


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (packet_postings, 2),
        (ledger.export_coverage_audit, 2),
        (payments.payment_postings, 1),
    ],
)
def test_skewed_account_joins_detect_hot_keys_once_and_limit_scans(
    spark, odd_dir, as_if_large, capsys, monkeypatch, job, scans
):
    find_hot_keys_spy = Mock(wraps=account_joins.find_hot_keys)
    monkeypatch.setattr(account_joins, "find_hot_keys", find_hot_keys_spy)
    result = job(spark, odd_dir)
    read_schemas = get_scan_details(result, "ReadSchema", capsys)
    assert sum("debit_id" in schema for schema in read_schemas) == scans
    assert find_hot_keys_spy.call_count == 1
    result.explain()
    assert "_slice" in capsys.readouterr().out
