"""Payment routing, tracing and reconciliation tests. Payloads and account numbers are synthetic."""

import pytest

from lendscope.queries import payments
from tests.builders import DIGITAL, LOANS, LOOKUPS, message
from tests.support import day, index_by_key, make_timestamp, money, to_records


def test_extracts_payload_fields(spark, tables):
    fee_by_payload = {
        "MNT_FEE=1&MNT_FEE=2": "1",
        "X_MNT_FEE=1&mnt_fee=2&MNT_FEE_2=3&MNT_FEE= a=b ": " a=b ",
        "NOTE=x\nMNT_FEE=1": "",
        "<R><MNT_FEE>1\n</MNT_FEE><MNT_FEE>2</MNT_FEE><BROKEN": "1\n",
        "<R><MNT_FEE>&amp;<MNT_FEE>2</MNT_FEE>": "&amp;<MNT_FEE>2",
        "<R><MNT_FEE>1</MNT_F": "",
        "<R>&MNT_FEE=1": "",
        None: "",
    }
    messages = [
        message(message_id, payload)
        for message_id, payload in enumerate(fee_by_payload)
    ] * 2
    data_dir = tables(gateway_messages=messages)
    result = payments.payment_message_fields(spark, data_dir)
    assert index_by_key(result, "message_id", "fee_text") == dict(
        enumerate(fee_by_payload.values())
    )
    filtered_df = payments.payment_message_fields(spark, data_dir, transaction="t0")
    assert index_by_key(filtered_df, "message_id", "fee_text") == {0: "1"}


def test_routing(spark, tables):
    fee = money("1.50")
    cases = [
        ({}, ("USUAL", fee, True, 2)),
        ({"payload": DIGITAL}, ("DIGITAL", 0, False, 2)),
        ({"payload": DIGITAL, "loan_id": 2}, ("DIGITAL", 0, False, 2)),
        ({"payload": DIGITAL, "gateway": "kiosk"}, ("DIGITAL", 0, False, 3)),
        ({"payload": DIGITAL, "country": "KZ"}, ("USUAL", 2, True, 2)),
        ({"loan_id": 2}, ("PARTNER", fee, True, 2)),
        ({"loan_id": 2, "country": None}, ("USUAL", fee, True, 2)),
        ({"loan_id": 2, "gateway": "gate_b"}, (None, fee, True, 2)),
        ({"loan_id": 404, "gateway": "kiosk"}, ("USUAL", 0, False, 3)),
        ({"payload": "MNT_FEE=-1,50"}, ("USUAL", None, False, 2)),
        ({"payload": "MNT_FEE=" + "9" * 17}, ("USUAL", None, False, 2)),
        ({"payload": None}, ("USUAL", 0, False, 2)),
        ({"gateway": "unnamed"}, None),
        ({"gateway": "GATE_A"}, None),
        ({"request": "check"}, None),
    ]
    messages = [
        message(message_id, **columns) for message_id, (columns, _) in enumerate(cases)
    ]
    data_dir = tables(gateway_messages=messages * 2, lookups=LOOKUPS, loans=LOANS)
    result = payments.payment_routing(spark, data_dir)
    assert index_by_key(
        result, "message_id", "debit_key", "fee", "fee_due", "account_kind"
    ) == {message_id: route for message_id, (_, route) in enumerate(cases) if route}


def test_digital_payments_incur_fees_after_waiver_ends(spark, tables):
    messages = [
        message(1, DIGITAL, received_at=make_timestamp(-1, 23, 59)),
        message(2, DIGITAL),
    ]
    data_dir = tables(gateway_messages=messages, lookups=LOOKUPS)
    result = payments.payment_routing(spark, data_dir, waiver_ends=day(0))
    assert index_by_key(result, "message_id", "debit_key", "fee") == {
        1: ("DIGITAL", 0),
        2: ("DIGITAL", 2),
    }


def test_trace_stops_at_direct_children_and_has_no_duplicates(spark, tables):
    operation_links = {
        10: (10, 1),
        11: (10, None),
        12: (10, 1),
        13: (11, None),
        14: (12, None),
    }
    operations = [
        {"operation_id": operation_id, "parent_id": parent_id, "message_id": message_id}
        for operation_id, (parent_id, message_id) in operation_links.items()
    ]
    data_dir = tables(
        gateway_messages=[message(1), message(1), message(2)], operations=operations
    )
    traced = index_by_key(
        payments.payment_operations(spark, data_dir), "operation_id", "is_linked"
    )
    assert traced == {10: True, 11: False, 12: True, 14: False}


RECEIPT = {"register_kind": 1, "is_return": 0, "is_correction": 0, "is_deleted": 0}
POSTING = {"debit_key": "DIGITAL", "amount": money(50), "is_active": 1}
FAILURE_CASES = {
    "none": ({}, {}, {}, set()),
    "waiting": ({"status": 0}, {}, {}, {"processed"}),
    "no repayment": ({}, {"op_type": 4}, {}, {"repaid"}),
    "fee operation": ({}, {"subtype": 36}, {}, {"no_fee"}),
    "fee posting": (
        {},
        {"legacy_postings": [POSTING, POSTING, POSTING | {"debit_key": "FEE"}]},
        {},
        {"no_fee"},
    ),
    "agent account": ({}, {"account_kind": 3}, {}, {"kind_ok"}),
    "old chart short": (
        {},
        {"legacy_postings": [POSTING, POSTING | {"is_active": 0}]},
        {},
        {"legacy_ok"},
    ),
    "unified chart short": ({}, {}, {"amount": money("99.99")}, {"unified_ok"}),
    "taxed": ({}, {}, {"tax_debit": money(100)}, {"tax_ok"}),
    "other account": ({}, {}, {"debit_id": 2}, {"unified_ok", "tax_ok"}),
    "two receipts": ({}, {"receipts": [RECEIPT, RECEIPT]}, {}, {"receipt_ok"}),
    "correction receipt": (
        {},
        {"receipts": [RECEIPT | {"is_correction": 1}]},
        {},
        {"receipt_ok"},
    ),
    "interest without receipt": ({}, {"receipts": None}, {}, {"receipt_ok"}),
    "no interest and no receipt": ({}, {"receipts": [], "splits": []}, {}, set()),
    "deleted": (
        {},
        {"is_deleted": 1},
        {},
        {"repaid", "kind_ok", "legacy_ok", "unified_ok", "tax_ok"},
    ),
}


def test_reconciliation_fails_only_expected_checks_for_each_case(spark, tables):
    valid_operation = {
        "op_type": 2,
        "is_deleted": 0,
        "account_kind": 2,
        "legacy_postings": [POSTING, POSTING],
        "receipts": [RECEIPT],
        "splits": [{"interest": money(-5)}],
    }
    valid_posting = {
        "is_active": 1,
        "debit_id": 1,
        "amount": money(100),
        "tax_debit": money(0),
    }
    cases = list(enumerate(FAILURE_CASES.values()))
    data_dir = tables(
        gateway_messages=[message(n, DIGITAL, **case[0]) for n, case in cases]
        + [message(99)],
        operations=[
            {"operation_id": n, "message_id": n, **valid_operation, **case[1]}
            for n, case in cases
        ],
        postings=[
            {"posting_id": n, "operation_id": n, **valid_posting, **case[2]}
            for n, case in cases
        ],
        accounts=[
            {"account_id": 1, "code": "20701", "system_key": "S"},
            {"account_id": 2},
        ],
        lookups=LOOKUPS,
    )
    failed_checks = {
        row["message_id"]: {check for check, value in row.items() if value is False}
        for row in to_records(payments.digital_payment_reconciliation(spark, data_dir))
    }
    assert failed_checks == {n: case[3] and case[3] | {"passed"} for n, case in cases}


@pytest.mark.parametrize("first_amount", [None, money(7)])
def test_duplicate_payments_flags_retries_but_not_identical_rows(
    spark, tables, first_amount
):
    retries = [
        message(
            3, transaction_id="t", received_at=make_timestamp(-1), amount=first_amount
        ),
        message(2, transaction_id="t"),
        message(1, transaction_id="t"),
    ]
    unrelated = [
        message(4, transaction_id="t", gateway="gate_b"),
        message(5, transaction_id="t "),
    ]
    result = payments.duplicate_payments(
        spark, tables(gateway_messages=(retries + unrelated) * 2)
    )
    assert index_by_key(result, "gateway", "message_ids", "excess_amount") == {
        "gate_a": ([3, 1, 2], 200)
    }
