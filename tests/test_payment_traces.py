"""Tests that trace gateway messages through a synthetic journal, with hand-computed results."""

from datetime import date

import pytest

from lendscope.queries import payments
from tests.builders import (
    CARD,
    CHART,
    DIGITAL,
    IDS,
    make_legacy_lookup,
    message,
    posting,
)
from tests.support import assert_rows, to_multiset, make_timestamp, money, write_tables


def make_posting(debit_key, credit_key, amount, is_active=1):
    keys = {"debit_key": debit_key, "credit_key": credit_key}
    return {**keys, "amount": money(amount), "currency": "810", "is_active": is_active}


def operation(operation_id, message_id, parent_id, *entries, **columns):
    ids = {
        "operation_id": operation_id,
        "message_id": message_id,
        "parent_id": parent_id,
    }
    return {**ids, "legacy_postings": list(entries) or None, **columns}


@pytest.fixture(scope="module")
def journal(tmp_path_factory):
    """Write the synthetic journal tables and return their directory.

    Message 1 has a root operation, a deleted child, a child that also carries the message ID,
    and a grandchild.
    """
    bank_account_fields = {
        "account_kind": 2,
        "legacy_id": "BANK",
        "account_id": IDS["bank"],
    }
    duplicate_postings = [make_posting("BANK", "LOAN", 50)] * 2
    postings = [
        (10, posting(1) | {"tax_debit": money(0), "tax_credit": money(10)}),
        (11, posting(2, 0, "uncoded", "bank", None) | {"is_active": 0}),
        (12, posting(3, 0, "orphan", "loan")),
        (12, posting(4) | {"credit_id": 404}),
        (13, posting(5)),
        (40, posting(6)),
    ]
    return write_tables(
        tmp_path_factory.mktemp("journal"),
        gateway_messages=[
            message(1),
            message(1),
            message(2, DIGITAL),
            message(3, DIGITAL, transaction_id="retried"),
            message(4, CARD, transaction_id="retried"),
            message(5, gateway="kiosk"),
        ],
        operations=[
            operation(10, 1, None, *duplicate_postings, **bank_account_fields),
            operation(
                11,
                None,
                10,
                make_posting("NONE", None, 2, 0),
                is_deleted=1,
                account_kind=3,
            ),
            operation(12, 1, 10, account_kind=2, legacy_id="bank", account_id=404),
            operation(
                13, None, 11, make_posting("BANK", "LOAN", 1), **bank_account_fields
            ),
            operation(20, 2, None, make_posting("LOAN", "BANK", 7)),
            operation(30, 4, None, make_posting("BANK", "LOAN", 8)),
            operation(
                40, 99, None, make_posting("BANK", "LOAN", 9), **bank_account_fields
            ),
        ],
        postings=[
            row | {"operation_id": operation_id} for operation_id, row in postings
        ],
        accounts=CHART["accounts"],
        lookups=[
            *CHART["lookups"],
            make_legacy_lookup("BANK", "52"),
            make_legacy_lookup("LOAN", "61"),
        ],
    )


def test_receipt_accounts_retain_unmatched_rows(spark, journal):
    assert_rows(
        payments.payment_receipt_accounts(spark, journal),
        (1, 10, 2, "BANK", "52", "20501A"),
        (1, 11, 3, None, None, None),
        (1, 12, 2, "bank", None, None),
    )


def test_identical_legacy_postings_are_not_deduplicated(spark, journal):
    assert_rows(
        payments.payment_legacy_postings(spark, journal),
        (1, 10, 1, "52", "61", 50, "810", None, 1),
        (1, 10, 2, "52", "61", 50, "810", None, 1),
        (1, 11, 1, None, None, 2, "810", None, 0),
        (2, 20, 1, "61", "52", 7, "810", None, 1),
        (4, 30, 1, "52", "61", 8, "810", None, 1),
    )


def test_postings_require_both_accounts_and_their_system_accounts(spark, journal):
    assert_rows(
        payments.payment_postings(spark, journal),
        (1, 1, 10, "20501A", "bank.current", "48801", "loans", 10, 0, 10, 1),
        (1, 2, 11, "99", None, "20501A", "bank.current", None, None, None, 0),
    )


def test_recent_payments_omit_all_messages_of_excluded_transaction(spark, journal):
    assert_rows(
        payments.recent_gateway_payments(spark, journal, count=2),
        (2, 20, 1, "t2", 100, " CR ", "-2.00", "61", 7),
        (1, 10, 1, "t1", 100, "card", "-1.50", "52", 50),
    )
    filtered_df = payments.recent_gateway_payments(spark, journal, leave_out="t1")
    assert sorted(to_multiset(filtered_df, "message_id")) == [(2,), (4,)]


def test_waived_fees_count_only_processed_domestic_digital_payments(spark, tables):
    messages = [
        message(1, DIGITAL),
        message(1, DIGITAL),
        message(2, "MNT_PAYMENT_METHOD=cr", amount=None),
        message(3, "MNT_PAYMENT_METHOD=cr&MNT_FEE=x", received_at=make_timestamp(-15)),
        message(4, DIGITAL, status=0),
        message(5, DIGITAL, country="KZ"),
        message(6),
    ]
    assert_rows(
        payments.waived_digital_fees(spark, tables(gateway_messages=messages)),
        ("gate_a", date(2026, 6, 1), 2, 100, 1, 0, 2),
        ("gate_a", date(2026, 5, 1), 1, 100, 0, 1, 0),
    )
