"""Tests for approximate aggregations, checked against exact results computed with DuckDB."""

import math

import pytest

from lendscope.queries import payments, snapshot
from lendscope.queries.specs import prepend_dependencies
from tests.builders import message
from tests.support import assert_rows, money, to_records, run_sql, read_table_rows

PROCESSED_MESSAGES_SQL = prepend_dependencies("""-- uses: parsed_messages
    SELECT gateway, method_key AS method, m.amount, client_id,
        date_trunc('month', received_at)::DATE AS month_start
    FROM parsed_messages m LEFT JOIN loans USING (loan_id)
    WHERE request = 'pay' AND status = 1
    """)


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    groups = {}
    for row in to_records(run_sql(folder, PROCESSED_MESSAGES_SQL)):
        if row["amount"] is not None:
            groups.setdefault((row["gateway"], row["method"]), []).append(row["amount"])
    result = to_records(payments.payment_amount_quantiles(spark, folder))
    assert len(result) == len(groups)
    for row in result:
        amounts = sorted(groups[row["gateway"], row["method"]])
        assert row["payments"] == len(amounts)
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = max(math.floor((quantile - 0.005) * len(amounts)), 1)
            assert (
                row[name]
                in amounts[min_rank - 1 : math.ceil((quantile + 0.005) * len(amounts))]
            )


def test_quantiles_preserve_eighteen_digit_precision(spark, tables, as_if_large):
    amounts = [money(f"9999999999999999.{cents:02d}") for cents in range(100)]
    messages = [
        message(n, amount=amount, gateway=None) for n, amount in enumerate(amounts)
    ]
    result = payments.payment_amount_quantiles(spark, tables(gateway_messages=messages))
    assert_rows(result, (None, "card", 100, amounts[49], amounts[89], amounts[98]))


def test_method_adoption(spark, folder):
    clients = {}
    for row in to_records(run_sql(folder, PROCESSED_MESSAGES_SQL)):
        if row["client_id"] is not None:
            clients.setdefault((row["method"], row["month_start"]), []).append(
                row["client_id"]
            )
    result = to_records(payments.payment_method_adoption(spark, folder))
    assert len(result) == len(clients)
    for row in result:
        method, month = row["method"], row["month_start"]
        client_ids_to_date = [
            ids for key, ids in clients.items() if key[0] == method and key[1] <= month
        ]
        assert row["payments"] == len(clients[method, month])
        assert row["clients_month"] == approx_estimate(len(set(clients[method, month])))
        assert row["clients_to_date"] == approx_estimate(
            len(set().union(*client_ids_to_date))
        )


def test_column_profile(spark, folder):
    expected = {}
    for table in snapshot.PROFILED_TABLES:
        rows = read_table_rows(folder, table)
        for column in rows[0]:
            values = [row[column] for row in rows if row[column] is not None]
            if not any(isinstance(value, list) for value in values):
                null_count = len(rows) - len(values)
                expected[table, column] = (
                    len(rows),
                    null_count,
                    approx_estimate(len(set(values))),
                )
    result = snapshot.column_profile(spark, folder).collect()
    assert {row[:2]: row[2:] for row in result} == expected


def test_profile_of_empty_tables_and_columns(spark, tables):
    data_dir = tables(accounts=[{"account_id": 1, "title": ""}])
    result = snapshot.column_profile(
        spark, data_dir, tables=["ACCOUNTS", "loans"]
    ).collect()
    profile = {row[:2]: row[2:] for row in result}
    assert profile["accounts", "title"] == (1, 0, 1)
    assert profile["accounts", "code"] == (1, 1, 0)
    assert profile["loans", "loan_id"] == (0, 0, 0)
