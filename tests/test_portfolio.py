"""Test lending reports on a small synthetic portfolio against hand-calculated results."""

from datetime import date

import pytest

from lendscope.queries import lending
from tests.support import (
    MAX_DATE,
    assert_rows,
    day,
    make_timestamp,
    money,
    write_tables,
)


def make_validity_interval(first=-90, last=None, **columns):
    interval = {
        "valid_from": day(first),
        "valid_to": MAX_DATE if last is None else day(last),
    }
    return {**interval, "is_deleted": 0, **columns}


def make_state(code, first=-90, last=None, **columns):
    return make_validity_interval(first, last, state=code, **columns) | {
        "valid_from": make_timestamp(first, 12)
    }


def make_schedule_line(loan_id, line_no, due, *amounts, list_mode=1):
    components = zip(
        ("principal", "interest", "accrued", "fine", "fee"), map(money, amounts)
    )
    key = {"loan_id": loan_id, "list_mode": list_mode, "line_no": line_no}
    return {**key, "due": None if due is None else day(due), **dict(components)}


def assignment(assignment_id, folder_id, officer_id, **columns):
    ids = {
        "assignment_id": assignment_id,
        "folder_id": folder_id,
        "officer_id": officer_id,
    }
    return make_validity_interval(**ids, region_code="R1", **columns)


@pytest.fixture(scope="module")
def portfolio(tmp_path_factory):
    def make_deportation_doc(first, last):
        return make_validity_interval(first, last, doc_type="deport_document")

    def make_staff_record(region):
        return make_validity_interval(region_code=region, status=1, is_working=1)

    active_moratoria = [make_validity_interval(0, 0, black_kind=2, is_active=1)]
    participant_rows = [
        (1, 1, 5),
        (1, 1, 5),
        (2, 1, 5),
        (3, 2, 5),
        (3, 3, 0),
        (6, 3, 5),
        (4, 4, 5),
    ]
    return write_tables(
        tmp_path_factory.mktemp("portfolio"),
        loans=[
            {
                "loan_id": 1,
                "folder_id": 1,
                "states": [make_state(1, 0), make_state(1, 0)],
            },
            {
                "loan_id": 2,
                "folder_id": 1,
                "states": [make_state(1, -9, 0)],
                "stop_operation_id": 1,
            },
            {"loan_id": 3, "folder_id": 2, "states": [make_state(1)]},
            {"loan_id": 4, "folder_id": 3, "states": [make_state(1)]},
            {"loan_id": 5, "folder_id": None, "states": [make_state(1)]},
            {
                "loan_id": 6,
                "folder_id": 4,
                "states": [make_state(1, is_deleted=1), make_state(2)],
            },
        ],
        operations=[{"operation_id": 1, "op_date": day(0), "is_deleted": 0}],
        debt_lines=[
            make_schedule_line(1, 1, -7, 100, 20, 10, 3, 1),
            make_schedule_line(1, 2, None, 0, 0, 0, 5, 0),
            make_schedule_line(1, 3, -30, None, 0, 0, 2, 0),
            make_schedule_line(1, 5, 0, 500, 50, 0, 0, 0),
            make_schedule_line(1, 4, 0, 40, 4, 2, 0, 1),
            make_schedule_line(2, 1, 30, 60, None, 6, 0, 0),
            make_schedule_line(3, 1, 30, 10, 1, 0, 0, 0),
            make_schedule_line(3, 1, 30, 12, 3, 0, 0, 0, list_mode=0),
            make_schedule_line(6, 1, 30, 9, 9, 9, 9, 9, list_mode=0),
        ],
        assignments=[
            assignment(1, 1, 10),
            assignment(2, 1, 11),
            assignment(3, 2, 404),
            assignment(4, 2, 11),
            assignment(5, 3, 10, last=-1),
            assignment(6, 3, 10, is_deleted=None),
        ],
        participants=[
            {
                "record_id": n,
                "loan_id": loan_id,
                "client_id": client_id,
                "amount_approved": money(amount),
            }
            for n, (loan_id, client_id, amount) in enumerate(participant_rows)
        ],
        persons=[
            {"client_id": 1, "stay_status": "", "moratoria": active_moratoria},
            {
                "client_id": 2,
                "stay_status": " ",
                "docs": [
                    make_deportation_doc(-9, 90),
                    make_deportation_doc(-5, 1),
                    make_deportation_doc(-5, 2),
                    make_deportation_doc(1, 99),
                ],
            },
            {"client_id": 3, "moratoria": active_moratoria},
            {
                "client_id": 4,
                "moratoria": [make_validity_interval(black_kind=1, is_active=1)],
            },
            {
                "client_id": 10,
                "staff": [make_staff_record("R1"), make_staff_record("R1")],
            },
            {"client_id": 11, "staff": [make_staff_record("R2")]},
        ],
    )


def test_arrears_skip_incomplete_lines_and_break_ties_by_line_number(spark, portfolio):
    assert_rows(
        lending.loan_arrears(spark, portfolio),
        (1, 114 + 5 + 500 + 43, 111, 3 + 5 + 2, 30, day(0), 45),
        (2, 66, 0, 0, 0, day(30), 0),
        (3, 10, 0, 0, 0, day(30), 11),
    )


def test_only_borrowers_of_active_loans_are_flagged(spark, portfolio):
    assert_rows(
        lending.flagged_active_borrowers(spark, portfolio),
        (1, 2, True, None, None, "No"),
        (2, 1, False, day(-5), day(2), " "),
    )


def test_coverage_prefers_staffed_assignment_over_later_one(spark, portfolio):
    assert_rows(
        lending.folder_officer_coverage(spark, portfolio),
        (1, 2, "covered", 1, "R1", 10),
        (2, 1, "officer_absent", 4, "R1", 11),
        (3, 1, "unassigned", None, None, None),
    )


def test_collection_totals_attribute_active_loans_to_latest_assignment(
    spark, portfolio
):
    overdue = 114 + 5 + 500 + 43
    terminated = 66
    current = 15
    assert_rows(
        lending.officer_collection_totals(spark, portfolio),
        ("R1", 11, 3, 1, 1, overdue + terminated + current),
        (None, None, 2, 2, 0, 0),
    )


def test_loan_is_counted_once_per_state_at_month_end(spark, tables):
    may_end = date(2026, 5, 31)
    june_end = date(2026, 6, 30)
    states = [
        make_state(1, -15),
        make_state(1, -15),
        make_state(2, 15),
        make_state(0, -40, -16),
        make_state(None, -20),
    ]
    loans = [
        {"loan_id": 1, "country": "RU", "amount": money(7), "states": states},
        {
            "loan_id": 2,
            "country": "RU",
            "amount": money(7),
            "states": [make_state(1, -20, -15)],
        },
        {"loan_id": 3, "states": [make_state(1, 0), make_state(2, 0, valid_to=None)]},
    ]
    assert_rows(
        lending.loan_states_by_month(spark, tables(loans=loans)),
        (may_end, "RU", 1, 2, 14),
        (june_end, "RU", 1, 1, 7),
        (june_end, "RU", 2, 1, 7),
        (june_end, None, 1, 1, 0),
    )
