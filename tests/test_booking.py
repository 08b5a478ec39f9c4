from collections import Counter, defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest

from lendscope.queries import ledger, payments
from lendscope.sources.tables import TableFolder
from tests.builders import (
    DIGITAL,
    LOANS,
    make_gateway_lookup,
    make_legacy_lookup,
    message,
)
from tests.support import (
    assert_rows,
    day,
    index_by_key,
    make_timestamp,
    money,
    get_published_path,
    to_records,
    read_table_rows,
    write_tables,
)

LINKED_ACCOUNTS = {
    "USUAL": ("52-03/1", "20501", "bank.current"),
    "DIGITAL": ("57-03/1", "20701", "bank.digital"),
    "FEE": ("94", "71702", "costs.fees"),
    "INTEREST": ("62", "48802", "loans.interest"),
    "PRINCIPAL": ("61", "48801", "loans.principal"),
}
OPENING_DEBT = {"principal": money(150), "interest": money(30), "charges": money(4)}
INPUTS = {
    "loans": LOANS,
    "opening_debts": [{"loan_id": 1, "line_no": 1, **OPENING_DEBT}],
    "loan_accounts": [
        {
            "loan_id": loan_id,
            "role": role,
            "account_id": account_id,
            "legacy_id": role.upper(),
        }
        for loan_id in (1, 2, 3)
        for role, account_id in (("interest", 3), ("principal", 4))
    ],
    "accounts": [
        {"account_id": account_id, "code": code, "system_key": system_key}
        for account_id, (_, code, system_key) in enumerate(LINKED_ACCOUNTS.values())
    ],
    "lookups": [
        make_gateway_lookup("gate_a"),
        make_gateway_lookup("gate_c", fee_key="UNLINKED"),
        *(
            make_legacy_lookup(k, row[0], account_id=n)
            for n, (k, row) in enumerate(LINKED_ACCOUNTS.items())
        ),
        *(
            {
                "kind": "system",
                "ref_key": code,
                "code": code,
                "tax_kind": int("bank" in code),
            }
            for *_, code in LINKED_ACCOUNTS.values()
        ),
    ],
    "gateway_messages": [
        message(2, DIGITAL, received_at=make_timestamp(-1)),
        message(1),
        message(1),
        message(3, transaction_id="t2"),
        message(4, status=2),
        message(5, gateway="unknown"),
        message(6, "MNT_FEE=x"),
        message(7, amount=None),
        message(8, amount=money(0)),
        message(9, loan_id=404),
        message(10, loan_id=2),
        message(11, gateway="gate_c"),
    ],
}


@pytest.fixture(scope="module")
def booking(spark, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("booking"))
    folder = write_tables(tmp_path_factory.mktemp("inputs"), **INPUTS)
    payments.payment_booking(spark, folder, output=output)
    return lambda name: get_published_path(spark, output, name)


def test_allocates_payments_to_debt_in_arrival_order(booking):
    entries = pq.read_table(booking("entries"))
    assert_rows(
        entries.select(["message_id", "purpose", "debit_key", "credit_key", "amount"]),
        (2, "charges", "DIGITAL", "INTEREST", 4),
        (2, "interest", "DIGITAL", "INTEREST", 30),
        (2, "principal", "DIGITAL", "PRINCIPAL", 66),
        (1, "principal", "USUAL", "PRINCIPAL", 84),
        (1, "excess", "USUAL", "PRINCIPAL", 16),
        (1, "fee", "FEE", "USUAL", money("1.50")),
    )


def test_unbookable_payments_are_held_with_reason(booking):
    assert index_by_key(pq.read_table(booking("held")), "message_id", "reason") == {
        3: "duplicate",
        6: "bad_amount",
        7: "bad_amount",
        8: "bad_amount",
        9: "no_loan",
        10: "no_account",
        11: "no_account",
    }


def test_since_filter_excludes_earlier_payments_and_their_retries(spark, tables):
    entries_df = payments.payment_booking(spark, tables(**INPUTS), since=day(0))
    assert index_by_key(
        entries_df.dropna(subset="amount"), "entry", "message_id", "amount"
    ) == {
        "principal": (1, 84),
        "excess": (1, 16),
        "fee": (1, money("1.50")),
    }


def test_scheduled_repayments_credit_loan_account_without_overpayment(spark, tables):
    instalments = [(1, 0, 10, 90), (2, -30, 20, 80)]
    inputs = INPUTS | {
        "loans": [*LOANS, {"loan_id": 3}, {"loan_id": 4}],
        "opening_debts": [
            dict(
                loan_id=1,
                line_no=n,
                due=day(due),
                interest=money(i),
                principal=money(p),
            )
            for n, due, i, p in instalments
        ],
        "accounts": [*INPUTS["accounts"], {"account_id": 50}],
        "loan_accounts": [
            {
                "loan_id": 1,
                "role": "principal",
                "account_id": 50,
                "legacy_id": "PRINCIPAL",
            },
            {
                "loan_id": 4,
                "role": "principal",
                "account_id": 4,
                "legacy_id": "PRINCIPAL",
            },
            {
                "loan_id": 4,
                "role": "interest",
                "account_id": 404,
                "legacy_id": "INTEREST",
            },
            INPUTS["loan_accounts"][0],
            *INPUTS["loan_accounts"][2:],
        ],
        "gateway_messages": [
            message(1, DIGITAL, received_at=make_timestamp(-30)),
            message(2, DIGITAL, status=0),
            message(3, DIGITAL, loan_id=3),
            message(4, DIGITAL, loan_id=4),
        ],
    }
    folder = tables(**inputs)
    columns = ["message_id", "entry", "amount", "credit_id"]
    assert_rows(
        payments.payment_booking(spark, folder).select(columns),
        (1, "interest", 20, 3),
        (1, "receipt", 20, None),
        (1, "principal", 80, 50),
        (3, "excess", 100, 4),
        (4, "no_account", None, None),
    )
    assert_rows(
        payments.payment_booking(spark, folder, waiting=True).select(columns),
        (2, "interest", 10, 3),
        (2, "receipt", 10, None),
        (2, "principal", 90, 50),
    )


def test_sample_data_overpayment_is_below_two_percent(spark, sample_dir):
    totals = Counter()
    for entry in to_records(payments.payment_booking(spark, sample_dir)):
        totals[entry["entry"]] += entry["amount"] if entry["debit_key"] else 0
    assert 0 < totals["excess"] < totals.total() / 50


def test_booked_journal_passes_all_audits(spark, tables, booking):
    journal = {
        name: to_records(pq.read_table(booking(name)))
        for name in ("operations", "postings")
    }
    folder = tables(
        **INPUTS | {"gateway_messages": INPUTS["gateway_messages"][:3]}, **journal
    )
    for name in journal:
        dtypes = spark.read.parquet(str(booking(name))).dtypes
        assert dtypes == TableFolder(spark, folder).read(name).dtypes

    reconciliation_df = payments.digital_payment_reconciliation(spark, folder)
    assert index_by_key(reconciliation_df, "message_id", "passed") == {2: True}
    receipts_df = payments.payment_fiscal_receipts(spark, folder)
    assert index_by_key(receipts_df, "message_id", "amount") == {2: 30}
    fees = to_records(payments.gateway_fee_reconciliation(spark, folder))
    assert [row["mismatched"] for row in fees] == [0, 0]
    audits = (
        payments.payment_routing_audit,
        ledger.two_chart_reconciliation,
        ledger.posting_tax_audit,
    )
    assert [to_records(audit(spark, folder)) for audit in audits] == [[], [], []]


def test_edge_case_allocation_matches_sequential_reference(
    spark, odd_dir, output, as_if_large
):
    entries = to_records(payments.payment_booking(spark, odd_dir, output=output))
    repayments = [
        entry for entry in entries if entry["debit_key"] and entry["entry"] != "fee"
    ]
    messages = {
        m["message_id"]: m for m in read_table_rows(odd_dir, "gateway_messages")
    }
    booked = [
        messages[message_id]
        for message_id in {entry["message_id"] for entry in repayments}
    ]
    assert len(booked) > len({m["loan_id"] for m in booked}) > 1

    lines_by_loan = defaultdict(list)
    balances_by_loan = {}
    debts = read_table_rows(odd_dir, "opening_debts")
    for line in sorted(debts, key=lambda row: (row["due"] or date.min, row["line_no"])):
        lines_by_loan[line["loan_id"]].append(line)
    for loan in read_table_rows(odd_dir, "loans"):
        balances_by_loan[loan["loan_id"]] = [
            [purpose, max(line.get(purpose) or 0, 0)]
            for line in lines_by_loan[loan["loan_id"]]
            for purpose in ("charges", "interest", "principal")
        ]
    expected = Counter()
    for payment in sorted(booked, key=lambda m: (m["received_at"], m["message_id"])):
        remaining = payment["amount"]
        for balance in balances_by_loan[payment["loan_id"]]:
            allocated = min(remaining, balance[1])
            expected[payment["message_id"], balance[0]] += allocated
            balance[1] -= allocated
            remaining -= allocated
        expected[payment["message_id"], "excess"] = remaining
    actual = {
        (entry["message_id"], entry["entry"]): entry["amount"] for entry in repayments
    }
    assert actual == {key: amount for key, amount in expected.items() if amount}
