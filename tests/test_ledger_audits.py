"""Ledger report and audit tests on small synthetic charts of accounts, with hand-computed results."""

from lendscope.queries import ledger
from tests.builders import CHART, IDS, make_legacy_lookup, posting
from tests.support import (
    assert_rows,
    day,
    get_file_mtimes,
    index_by_key,
    make_timestamp,
    money,
)


def make_packet_lookup(key, offset, kind=1, invalid=0):
    state = {"packet_kind": kind, "invalid": invalid, "excel_done": 1}
    return {"kind": "packet", "ref_key": key, "packet_date": day(offset), **state}


def test_only_valid_summary_packets_with_late_active_postings_are_stale(spark, tables):
    def make_entered_posting(posting_id, offset, entered_at, **columns):
        return posting(posting_id, offset) | {"entered_at": entered_at, **columns}

    data_dir = tables(
        postings=[
            make_entered_posting(1, 0, make_timestamp(1)),
            make_entered_posting(2, 0, make_timestamp(3, 9), amount=money(-4)),
            make_entered_posting(3, 0, make_timestamp(0, 23, 59, 59)),
            make_entered_posting(4, 0, make_timestamp(9), is_active=0),
            make_entered_posting(5, 1, make_timestamp(2), amount=None),
        ],
        lookups=[
            *(
                make_packet_lookup(key, offset)
                for key, offset in (("A", 0), ("B", 1), ("C", 2))
            ),
            make_packet_lookup("OTHER", 0, kind=2),
            make_packet_lookup("UNKNOWN", 0, invalid=None),
        ],
    )
    assert_rows(
        ledger.stale_packet_audit(spark, data_dir),
        ("A", day(0), 1, 2, 6, make_timestamp(3, 9)),
        ("B", day(1), 1, 1, 0, make_timestamp(2)),
    )


def test_digital_turnover_counts_each_posting_once_and_filters_by_day(spark, tables):
    postings = [
        posting(1, 0, "digital", "loan"),
        posting(2, 0, "digital", "loan", None),
        posting(3, 0, "digital", "orphan"),
        posting(4, 1, "cost", "digital", None),
        posting(5),
        posting(6, 0, "digital") | {"credit_id": 404},
        posting(7, 0, "digital") | {"is_active": None},
        posting(8, 0, "digital") | {"posting_date": None},
    ]
    data_dir = tables(postings=postings, **CHART)
    second_day_row = (day(1), "71702A", "20701A", None, 1)
    assert_rows(
        ledger.digital_account_turnover(spark, data_dir),
        (day(0), "20701A", "48801", 10, 2),
        (day(0), "20701A", "20701B", 10, 1),
        second_day_row,
    )
    assert_rows(
        ledger.digital_account_turnover(spark, data_dir, day=day(1)), second_day_row
    )


def test_running_balances_cover_only_days_with_account_activity(spark, tables):
    postings = [
        posting(1),
        posting(2, 5, "loan", "bank", 3),
        posting(3, 5, "bank", "bank", -1),
        posting(4, 6, amount=None),
        posting(5, 6) | {"credit_id": None},
    ]
    bank_account_id = IDS["bank"]
    loan_account_id = IDS["loan"]
    assert_rows(
        ledger.account_daily_balances(spark, tables(postings=postings)),
        (bank_account_id, day(0), 10, 0, 10),
        (loan_account_id, day(0), 0, 10, -10),
        (bank_account_id, day(5), -1, 2, 7),
        (loan_account_id, day(5), 3, 0, -7),
    )


def test_link_audit_includes_linked_and_unlinked_legacy_accounts(spark, tables):
    links = {"A": 1, "B": 1, "C": 2, "D": 404, "E": None}
    data_dir = tables(
        accounts=[
            {"account_id": 1, "code": "20501", "title": "Bank"},
            {"account_id": 2},
        ],
        lookups=[
            make_legacy_lookup(key, "52", account_id=account_id)
            for key, account_id in links.items()
        ],
    )
    assert_rows(
        ledger.account_link_audit(spark, data_dir),
        ("A", "52", 1, "20501", "Bank", True),
        ("B", "52", 1, "20501", "Bank", True),
        ("C", "52", 2, None, None, True),
        ("D", "52", 404, None, None, False),
        ("E", "52", None, None, None, False),
    )


def test_tax_overrides_are_distinct_and_keep_nulls(spark, tables):
    accounts = [
        ("20501A", "S"),
        ("20501B", "S"),
        ("20701", "N"),
        ("20202", "S "),
        ("48801", "S"),
    ]
    data_dir = tables(
        accounts=[
            dict(account_id=n, code=c, system_key=s)
            for n, (c, s) in enumerate(accounts)
        ],
        lookups=[
            {"kind": "system", "ref_key": "S", "code": "bank", "tax_kind": 1},
            {"kind": "system", "ref_key": "N"},
        ],
    )
    overrides_df = ledger.tax_override_listing(spark, data_dir)
    assert_rows(overrides_df, ("20501", "bank", 1), ("20701", None, None))


def test_changed_packets_are_invalidated_once_and_then_rebuilt(spark, tables, output):
    job_options = {"output": output, "first_day": day(0), "last_day": day(3)}
    initial_postings = [posting(1, 0), posting(2, 1), posting(3, 2)]
    ledger.ledger_packet_export(
        spark, tables(postings=initial_postings, **CHART), **job_options
    )
    updated_postings = [
        posting(1, 0),
        posting(2, 1) | {"tax_debit": money(0)},
        posting(4, 3),
        posting(5, 4),
    ]
    data_dir = tables(postings=updated_postings, **CHART)
    assert_rows(
        ledger.ledger_packet_invalidation(spark, data_dir, output=output),
        (day(0), 0, 0, False, 0, 0, 10, 10),
        (day(1), 0, 1, True, 0, 1, 10, 10),
        (day(2), 0, 1, True, 0, 1, 10, 0),
        (day(3), 0, 1, True, 0, 1, 0, 10),
    )
    mtimes = get_file_mtimes(output)
    rerun_df = ledger.ledger_packet_invalidation(spark, data_dir, output=output)
    assert not any(index_by_key(rerun_df, "packet_date", "marked").values())
    assert get_file_mtimes(output) == mtimes

    ledger.ledger_packet_refresh(spark, data_dir, **job_options)
    rebuilt_df = ledger.ledger_packet_invalidation(spark, data_dir, output=output)
    assert set(
        index_by_key(rebuilt_df, "packet_date", "invalid", "changed_lines").values()
    ) == {(0, 0)}


def test_loan_principal_is_reconciled_against_ledger(spark, tables):
    def make_movement(loan_id, offset, *amounts, member_no=0):
        splits = [
            {"principal": money(a), "member_no": member_no, "is_active": 1}
            for a in amounts
        ]
        return {
            "loan_id": loan_id,
            "op_date": day(offset),
            "splits": splits,
            "is_deleted": 1,
        }

    account_by_loan = {1: IDS["loan"], 2: IDS["loan"], 3: 404, 4: None}
    movements = [
        make_movement(1, -9, 50, 50),
        make_movement(1, 0, -30),
        make_movement(1, 1, -5),
    ]
    movements += [
        make_movement(1, 0, -30, member_no=1),
        make_movement(2, 0, "70.01", None),
    ]
    data_dir = tables(
        loans=[{"loan_id": loan_id} for loan_id in range(1, 6)],
        loan_accounts=[
            *(
                {"loan_id": n, "role": "principal", "account_id": a}
                for n, a in account_by_loan.items()
            ),
            {"loan_id": 5, "role": "interest", "account_id": IDS["loan"]},
        ],
        postings=[
            posting(1, -9, "loan", "bank", 100),
            posting(2, 0, amount=30),
            posting(3, 1),
        ],
        operations=[{"operation_id": n, **row} for n, row in enumerate(movements)],
        debt_lines=[
            {
                "loan_id": loan_id,
                "list_mode": mode,
                "line_no": 1,
                "principal": money(70),
            }
            for loan_id, mode in ((1, 1), (1, 0), (3, 1))
        ],
    )
    assert_rows(
        ledger.loan_principal_reconciliation(spark, data_dir),
        (1, IDS["loan"], 70, 70, 70, "agrees"),
        (2, IDS["loan"], 70, money("70.01"), 0, "ledger_differs"),
        (3, 404, 0, 0, 70, "list_differs"),
        (4, None, None, 0, 0, "no_account"),
        (5, None, None, 0, 0, "no_account"),
    )
