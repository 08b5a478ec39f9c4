from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from lendscope.operators.lending.recommendation import (
    COUNTRY_RULES,
    PaymentPolicy,
    compute_recommended_payments,
)
from lendscope.queries import lending
from lendscope.sources.tables import read_tables
from tests.support import (
    MAX_DATE,
    to_multiset,
    day,
    index_by_key,
    make_timestamp,
    money,
    write_tables,
)

INSURED_LOAN = {
    "country": "KG",
    "product_code": "micro.IPF.v1",
    "insurance_due": money(40),
    "states": [
        {
            "state": 1,
            "valid_from": make_timestamp(-9),
            "valid_to": MAX_DATE,
            "is_deleted": 0,
        }
    ],
}
STOP_OPERATIONS = [
    {"operation_id": 1, "op_date": day(0), "is_deleted": 0},
    {"operation_id": 2, "op_date": day(1), "is_deleted": 0},
    {"operation_id": 3, "op_date": day(-5), "is_deleted": 1},
]


def make_schedule_line(offset, principal=100, interest=25, accrued=10, fine=2, fee=3):
    components = dict(
        principal=principal, interest=interest, accrued=accrued, fine=fine, fee=fee
    )
    due_date = None if offset is None else day(offset)
    return {"due": due_date} | {
        name: money(amount) for name, amount in components.items()
    }


def make_zero_filled_line(offset, **amounts):
    return make_schedule_line(
        offset, **dict(principal=0, interest=0, accrued=0, fine=0, fee=0) | amounts
    )


def expand_list_modes(loan_id, lines):
    return [
        {"loan_id": loan_id, "list_mode": mode, "line_no": line_no, **row}
        for mode in (0, 1)
        for line_no, row in enumerate(lines)
    ]


def make_insured_loan(**state_overrides):
    return {**INSURED_LOAN, "states": [INSURED_LOAN["states"][0] | state_overrides]}


RU, KZ, KG, OTHER = ({"country": code} for code in ("RU", "KZ", "KG", "TJ"))
CASES = {
    "next line on day 10 is added": (
        RU,
        [make_schedule_line(-1), make_schedule_line(10)],
        "overdue",
        245,
    ),
    "next line on day 11 is not": (
        RU,
        [make_schedule_line(-1), make_schedule_line(11)],
        "overdue",
        115,
    ),
    "only one next line is added": (
        RU,
        [make_schedule_line(-1), make_schedule_line(2), make_schedule_line(3)],
        "overdue",
        245,
    ),
    "a fine alone ignores the window": (
        RU,
        [make_zero_filled_line(-1, fine=2), make_schedule_line(30)],
        "overdue",
        132,
    ),
    "a fine is part of the arrears": (
        RU,
        [make_zero_filled_line(-3, principal=3872, fine=2), make_schedule_line(11)],
        "overdue",
        3874,
    ),
    "fines of all past lines count": (
        RU,
        [
            make_zero_filled_line(-40, fine=9),
            make_zero_filled_line(-9, principal=14817, fine=8),
            make_schedule_line(21),
        ],
        "overdue",
        14834,
    ),
    "due today is current": (RU, [make_schedule_line(0)], "current", 125),
    "the lower line number comes first": (
        RU,
        [make_schedule_line(4, principal=7), make_schedule_line(4)],
        "current",
        32,
    ),
    "undated is overdue": (
        RU,
        [make_schedule_line(None), make_schedule_line(30)],
        "overdue",
        115,
    ),
    "a null part voids only its own sum": (
        RU,
        [make_schedule_line(-1, fee=None)],
        "overdue",
        2,
    ),
    "a void next line is not skipped": (
        RU,
        [make_schedule_line(1, interest=None), make_schedule_line(2)],
        "current",
        0,
    ),
    "stopped today": (
        {**RU, "stop_operation_id": 1},
        [make_schedule_line(-1), make_schedule_line(30)],
        "terminated",
        230,
    ),
    "stopped tomorrow": (
        {**RU, "stop_operation_id": 2},
        [make_schedule_line(30)],
        "current",
        125,
    ),
    "stop deleted": (
        {**RU, "stop_operation_id": 3},
        [make_schedule_line(30)],
        "current",
        125,
    ),
    "stop without a country": (
        {"stop_operation_id": 1},
        [make_schedule_line(30)],
        "terminated",
        115,
    ),
    "a stop means nothing in KZ": (
        {**KZ, "stop_operation_id": 1},
        [make_schedule_line(3)],
        "current",
        125,
    ),
    "nine days elsewhere": (
        OTHER,
        [make_schedule_line(-1), make_schedule_line(9), make_schedule_line(10)],
        "overdue",
        245,
    ),
    "due today bears accrued interest": (
        {},
        [make_schedule_line(-1), make_schedule_line(0)],
        "overdue",
        230,
    ),
    "twenty days in KZ": (
        KZ,
        [make_schedule_line(-1), make_schedule_line(20), make_schedule_line(21)],
        "overdue",
        245,
    ),
    "the surcharge rounds per line": (
        KG,
        [make_schedule_line(-1), make_schedule_line(20)],
        "overdue",
        247,
    ),
    "KZ disregards an undated line": (
        KZ,
        [make_schedule_line(None), make_schedule_line(19)],
        "current",
        125,
    ),
    "unless it has no other": (KZ, [make_schedule_line(None)], "overdue", 115),
    "a far instalment is hidden": (KZ, [make_schedule_line(20)], "current", 0),
    "but not if restructured": (
        {**KZ, "is_restructured": 1},
        [make_schedule_line(20)],
        "current",
        125,
    ),
    "which does not help in KG": (
        {**KG, "is_restructured": 1},
        [make_schedule_line(20)],
        "current",
        0,
    ),
    "no lines": (RU, [], "overdue", 0),
    "the premium is added": (INSURED_LOAN, [make_schedule_line(1)], "current", 166),
    "no premium outside KG": ({**INSURED_LOAN, **KZ}, [], "overdue", 0),
    "no negative premium": (
        {**INSURED_LOAN, "insurance_due": money(-1)},
        [],
        "overdue",
        0,
    ),
    "no premium if waived": (
        {**INSURED_LOAN, "product_code": "a.ipf.ignore_insurance.b"},
        [],
        "overdue",
        0,
    ),
    "no premium if closed by today": (
        make_insured_loan(valid_to=day(14)),
        [],
        "overdue",
        0,
    ),
    "no premium if active from noon": (
        make_insured_loan(valid_from=make_timestamp(15, 12)),
        [],
        "overdue",
        0,
    ),
}
LOAN_IDS = {case: loan_id for loan_id, case in enumerate(CASES)}


@pytest.fixture(scope="module")
def portfolio(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("portfolio"),
        loans=[
            {"loan_id": LOAN_IDS[case], **loan} for case, (loan, *_) in CASES.items()
        ],
        debt_lines=[
            row
            for case in CASES
            for row in expand_list_modes(LOAN_IDS[case], CASES[case][1])
        ],
        operations=STOP_OPERATIONS,
    )


@pytest.fixture(scope="module")
def recommended(spark, portfolio):
    return index_by_key(
        lending.recommended_payment(spark, portfolio), "loan_id", "branch", "amount"
    )


@pytest.mark.parametrize("case", CASES)
def test_returns_expected_branch_and_amount(recommended, case):
    assert recommended[LOAN_IDS[case]] == CASES[case][2:]


def test_single_loan_excludes_premium_when_insurance_is_disabled(spark, portfolio):
    loan_id = LOAN_IDS["the premium is added"]
    result = lending.recommended_payment(
        spark, portfolio, loan_id=loan_id, insurance=False
    )
    assert index_by_key(result, "loan_id", "amount") == {loan_id: 126}


def test_lookahead_window_is_relative_to_report_date(spark, tables):
    lines = [
        make_schedule_line(0) | {"due": date(2026, 4, day_of_month)}
        for day_of_month in (1, 11, 12)
    ]
    data_dir = tables(loans=[{"loan_id": 1}], debt_lines=expand_list_modes(1, lines))
    result = lending.recommended_payment(spark, data_dir, report_date=date(2026, 4, 2))
    assert index_by_key(result, "loan_id", "amount") == {1: 245}


def test_policy_supports_custom_country_rules(spark, portfolio):
    policy = PaymentPolicy(
        {"TJ": replace(COUNTRY_RULES["KG"], surcharge=Decimal("0.1"))}
    )
    inputs = read_tables(spark, portfolio, "loans", "debt_lines", "operations")
    result = compute_recommended_payments(*inputs, day(0), day(15), policy=policy)
    amounts = index_by_key(result, "loan_id", "recommended")
    assert amounts[LOAN_IDS["nine days elsewhere"]] == 115 + 130 + 130 + 3 * 3


def test_rule_change_covers_overdue_unterminated_loans_with_lines(spark, portfolio):
    result = lending.recommended_payment_rule_change(spark, portfolio)
    changes = index_by_key(result, "loan_id", "old_amount", "new_amount", "difference")
    assert changes[LOAN_IDS["next line on day 10 is added"]] == (115, 245, 130)
    assert changes[LOAN_IDS["only one next line is added"]] == (375, 245, -130)
    assert changes[LOAN_IDS["undated is overdue"]] == (115, 115, 0)
    excluded_cases = (
        "stopped today",
        "no lines",
        "due today is current",
        "twenty days in KZ",
    )
    assert not {LOAN_IDS[case] for case in excluded_cases} & set(changes)


def test_schedule_sorts_null_due_dates_first(spark, tables):
    lines = expand_list_modes(
        1,
        [
            make_schedule_line(5),
            make_schedule_line(None),
            make_schedule_line(-2),
            make_schedule_line(5),
        ],
    ) + expand_list_modes(9, [make_schedule_line(1)])
    result = lending.debt_schedule(
        spark, tables(loans=[{"loan_id": 1}], debt_lines=lines)
    )
    expected = [(1, 1, None), (2, 2, -2), (3, 0, 5), (4, 3, 5)]
    assert (
        sorted(to_multiset(result, "seq", "line_no", "days_left").elements())
        == expected
    )
