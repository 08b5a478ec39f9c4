from lendscope.queries import lending
from tests.builders import make_late_repayment
from tests.support import (
    MAX_DATE,
    to_multiset,
    day,
    index_by_key,
    make_timestamp,
    money,
)

ALWAYS_VALID = {"valid_from": day(-99), "valid_to": MAX_DATE, "is_deleted": 0}
OFFICER_ID = 900


def make_state(code, start=make_timestamp(-99), end=MAX_DATE, is_deleted=0):
    return {
        "state": code,
        "valid_from": start,
        "valid_to": end,
        "is_deleted": is_deleted,
    }


def loan(loan_id, client_id=None, folder_id=None, **columns):
    """Build a closed loan whose client and folder IDs default to the loan ID."""
    return {
        "loan_id": loan_id,
        "client_id": client_id or loan_id,
        "folder_id": folder_id or loan_id,
        "states": [make_state(2)],
        "summary_ends": [day(-5)],
        **columns,
    }


def make_client_tables(
    tables, loans, *, people=None, participants=(), assignments=(), operations=()
):
    """Build tables where each loan has its client as a guarantor and an R1 officer on its folder."""
    staff_records = [
        {"region_code": r, "status": 1, "is_working": 1, **ALWAYS_VALID}
        for r in ("R1", "R1", "R2")
    ]
    clients = [
        {
            "client_id": client_id,
            "citizenship": "RU",
            **(people or {}).get(client_id, {}),
        }
        for client_id in {row["client_id"] for row in loans}
    ]
    folders = [
        {"folder_id": folder_id} for folder_id in {row["folder_id"] for row in loans}
    ]
    return tables(
        loans=loans,
        persons=[
            *clients,
            {"client_id": OFFICER_ID, "full_name": "Officer", "staff": staff_records},
        ],
        participants=[
            {"record_id": record_id, "amount_approved": money(0), **row}
            for record_id, row in enumerate([*loans, *participants])
        ],
        assignments=[
            {
                "assignment_id": assignment_id,
                "region_code": "R1",
                "officer_id": OFFICER_ID,
                **ALWAYS_VALID,
                **row,
            }
            for assignment_id, row in enumerate([*folders, *assignments])
        ],
        operations=operations,
    )


def test_closed_client_inclusion_and_exclusion_rules(spark, tables):
    loans = [
        loan(1, states=[make_state(2, make_timestamp(0, 12), day(0))]),
        loan(2, states=[make_state(2, end=day(-1))]),
        loan(3, states=[make_state(2, is_deleted=1)]),
        loan(4, summary_ends=[day(0)]),
        *(loan(loan_id) for loan_id in (5, 6, 7, 8)),
        loan(50, folder_id=5, states=[make_state(1, make_timestamp(0))]),
        loan(60, folder_id=6, states=[make_state(1, make_timestamp(0, 12))]),
    ]
    active_loan_participants = [
        {"loan_id": 60, "client_id": 7, "amount_approved": money(1)},
        {"loan_id": 60, "client_id": 8, "amount_approved": money(0)},
    ]
    data_dir = make_client_tables(tables, loans, participants=active_loan_participants)
    report = lending.closed_clients_report(spark, data_dir)
    assert index_by_key(report, "client_id", "counter") == {1: 1, 6: 2, 8: 3}
    exclusions = lending.closed_client_exclusions(spark, data_dir)
    reasons = index_by_key(exclusions, "loan_id", "folder_active", "client_active")
    assert (reasons[5], reasons[6], reasons[7]) == (
        (True, False),
        (False, False),
        (False, True),
    )


def test_selects_latest_loan_by_close_date_then_days_late_then_loan_id(spark, tables):
    loans = [
        loan(10, 1, summary_ends=[day(-1), day(3)]),
        loan(11, 1),
        *(loan(loan_id, 2) for loan_id in (20, 21)),
        *(loan(loan_id, 3) for loan_id in (30, 31)),
    ]
    operations = [
        make_late_repayment(1, 11, 30),
        make_late_repayment(2, 20, 4),
        make_late_repayment(3, 31, -4),
    ]
    report = lending.closed_clients_report(
        spark, make_client_tables(tables, loans, operations=operations)
    )
    assert index_by_key(report, "client_id", "loan_id", "days_late", "last_close") == {
        1: (10, 0, day(-1)),
        2: (20, 4, day(-5)),
        3: (31, 0, day(-5)),
    }


def test_client_without_documents_does_not_inherit_previous_client_values(
    spark, tables
):
    documents = [
        {"doc_type": "deport_document", **ALWAYS_VALID},
        {
            "doc_type": "deport_document",
            **ALWAYS_VALID,
            "valid_from": day(0),
            "valid_to": day(0),
        },
        {"doc_type": "visa", **ALWAYS_VALID, "valid_from": day(0)},
    ]
    flagged_client = {
        "docs": documents,
        "stay_status": "Deported",
        "moratoria": [{"black_kind": 2, "is_active": 1, **ALWAYS_VALID}],
    }
    data_dir = make_client_tables(
        tables, [loan(1), loan(2)], people={1: flagged_client, 2: {"stay_status": ""}}
    )
    report = lending.closed_clients_report(spark, data_dir)
    assert index_by_key(
        report, "client_id", "is_stoplist", "doc_from", "doc_to", "stay_status"
    ) == {
        1: (True, day(0), day(0), "Deported"),
        2: (False, None, None, "No"),
    }


def test_rows_are_numbered_per_region_and_require_officer_on_staff(spark, tables):
    other_region_assignments = [
        {"folder_id": 2, "region_code": "R2"},
        {"folder_id": 1, "region_code": "R3"},
    ]
    data_dir = make_client_tables(
        tables, [loan(1), loan(2)], assignments=other_region_assignments
    )
    columns = ("region_code", "client_id", "counter")
    all_regions = to_multiset(lending.closed_clients_report(spark, data_dir), *columns)
    assert sorted(all_regions.elements()) == [("R1", 1, 1), ("R1", 2, 2), ("R2", 2, 1)]
    one_region = to_multiset(
        lending.closed_clients_report(spark, data_dir, region="R2"), *columns
    )
    assert list(one_region.elements()) == [("R2", 2, 1)]


def test_state_history_audit_flags_overlaps_gaps_and_invalid_intervals(spark, tables):
    states = [
        make_state(1, make_timestamp(-20), day(-11)),
        make_state(0, make_timestamp(-30), day(-21)),
        make_state(9, make_timestamp(-25), day(-24), is_deleted=1),
        make_state(1, make_timestamp(-20, 12), day(-11)),
        make_state(2, make_timestamp(-9), MAX_DATE),
        make_state(2, None, MAX_DATE),
        make_state(2, make_timestamp(-1), day(-2)),
    ]
    data_dir = tables(loans=[loan(1, states=states), loan(2, states=None)])
    problems = lending.state_history_audit(spark, data_dir)
    assert index_by_key(problems, "state_pos", "problem", "covered_until") == {
        4: ("overlap", day(-11)),
        5: ("gap", day(-11)),
        6: ("broken", None),
        7: ("broken", None),
    }
