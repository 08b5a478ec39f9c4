import random
from itertools import groupby

from lendscope.queries import lending, payments
from tests.builders import message
from tests.support import MAX_DATE, assert_rows, day, make_timestamp, money


def make_repayment(operation_id, offset=0, loan_id=1, amounts=(100,), **columns):
    postings = [
        {"debit_key": "BANK", "amount": money(amount), "is_active": 1}
        for amount in amounts
    ]
    ignored_postings = [
        {"debit_key": "OTHER", "is_active": 1},
        {"debit_key": "BANK", "is_active": 0},
    ]
    return {
        "operation_id": operation_id,
        "op_date": day(offset),
        "loan_id": loan_id,
        "op_type": 2,
        "is_deleted": 0,
        "legacy_id": "BANK",
        "legacy_postings": postings
        + [{**posting, "amount": money(5)} for posting in ignored_postings],
        **columns,
    }


def test_matching_prioritizes_known_loans_and_uses_each_repayment_once(spark, tables):
    data_dir = tables(
        loans=[{"loan_id": 1}],
        gateway_messages=[
            message(1, received_at=make_timestamp(0, 12)),
            message(1, received_at=make_timestamp(0, 12)),
            message(2, received_at=make_timestamp(0, 9)),
            message(3, received_at=make_timestamp(-1), loan_id=404),
            message(4, received_at=make_timestamp(0, 13)),
            message(5),
            message(6, amount=None),
            message(7, status=0),
        ],
        operations=[
            make_repayment(10, 3, amounts=(50, 50, None)),
            make_repayment(11, 0),
            make_repayment(12, 4),
            make_repayment(13, 2, loan_id=2),
            make_repayment(14, message_id=5, is_deleted=1),
            make_repayment(15, is_deleted=1),
            make_repayment(16, amounts=()),
        ],
    )
    assert_rows(
        payments.unlinked_payment_matching(spark, data_dir),
        (2, 1, 100, 2, 11, 0),
        (1, 1, 100, 2, 10, 3),
        (4, 1, 100, 2, None, None),
        (3, 404, 100, 2, 13, 3),
        (6, 1, None, 0, None, None),
    )


def test_matching_with_skewed_amounts_equals_greedy_reference(
    spark, tables, as_if_large
):
    rng = random.Random(0)

    def generate_rows(count):
        for row_id in range(count):
            offset = rng.choice([rng.randrange(60), rng.randrange(4) * count // 25])
            yield offset, row_id, rng.choice([1, 1, 1, 2, 9, None]), rng.choice(
                [1, 1, 1, 2]
            )

    payment_rows = list(generate_rows(400))
    repayment_rows = sorted(generate_rows(350))
    expected, matched_ids = [], set()
    for offset, message_id, loan_id, amount in sorted(
        payment_rows, key=lambda row: (row[2] not in (1, 2), row)
    ):
        candidates = [
            (operation_id, op_offset - offset)
            for op_offset, operation_id, op_loan_id, op_amount in repayment_rows
            if 0 <= op_offset - offset <= 3 and op_amount == amount
            if op_loan_id == loan_id or loan_id not in (1, 2)
        ]
        best_match = next(
            (row for row in candidates if row[0] not in matched_ids), (None, None)
        )
        matched_ids.add(best_match[0])
        expected.append((message_id, loan_id, amount, len(candidates), *best_match))
    data_dir = tables(
        loans=[{"loan_id": 1}, {"loan_id": 2}],
        gateway_messages=[
            message(
                message_id,
                received_at=make_timestamp(offset),
                loan_id=loan_id,
                amount=money(amount),
            )
            for offset, message_id, loan_id, amount in payment_rows
        ],
        operations=[
            make_repayment(n, offset, loan_id, [amount])
            for offset, n, loan_id, amount in repayment_rows
        ],
    )
    assert_rows(payments.unlinked_payment_matching(spark, data_dir), *expected)


def make_state(start_offset, last):
    return {
        "state": 1,
        "is_deleted": 0,
        "valid_from": make_timestamp(start_offset, 15),
        "valid_to": last,
    }


def assignment(assignment_id, folder_id, officer_id, start_offset, last, region="R1"):
    ids = {
        "assignment_id": assignment_id,
        "folder_id": folder_id,
        "officer_id": officer_id,
    }
    return {**ids, **make_staff_position(start_offset, last, region), "is_deleted": 0}


def make_staff_position(start_offset, last, region="R1"):
    return dict(
        region_code=region,
        valid_from=day(start_offset),
        valid_to=last,
        status=1,
        is_working=1,
    )


def test_officer_history_reports_handovers_absences_and_gaps(spark, tables):
    states = [
        make_state(0, day(9)),
        make_state(10, day(39)),
        make_state(50, MAX_DATE),
        make_state(41, None),
    ]
    data_dir = tables(
        loans=[
            dict(loan_id=1, folder_id=1, states=states),
            dict(loan_id=2, states=states[:1]),
        ],
        assignments=[
            assignment(1, 1, 7, 5, day(14)),
            assignment(2, 1, 7, 15, day(29)),
            assignment(3, 1, 8, 20, day(34), "R2"),
        ],
        persons=[
            {"client_id": 7, "staff": [make_staff_position(0, day(24))] * 2},
            {"client_id": 8, "staff": [make_staff_position(0, MAX_DATE)]},
        ],
    )
    assert_rows(
        lending.loan_officer_history(spark, data_dir),
        (1, day(0), day(4), "unassigned", None, None),
        (1, day(5), day(24), "covered", "R1", 7),
        (1, day(25), day(34), "officer_absent", "R2", 8),
        (1, day(35), day(39), "unassigned", None, None),
        (1, day(50), MAX_DATE, "unassigned", None, None),
        (2, day(0), day(9), "unassigned", None, None),
    )


def test_officer_history_matches_day_by_day_reference(spark, tables, as_if_large):
    rng = random.Random(0)

    def sample_interval():
        start_offset = rng.randrange(80)
        return start_offset, day(start_offset + rng.randrange(-2, 20))

    def is_valid_on(interval, offset):
        start, end = (
            interval[bound].toordinal() for bound in ("valid_from", "valid_to")
        )
        return start <= day(offset).toordinal() <= end

    loans = [
        {
            "loan_id": n,
            "folder_id": n % 7 % 5,
            "states": [make_state(*sample_interval()) for _ in range(n % 5)],
        }
        for n in range(60)
    ]
    staff = {
        n: [make_staff_position(*sample_interval(), rng.choice("AB")) for _ in range(6)]
        for n in range(3)
    }
    assignments = [
        assignment(n, n % 7 % 4, n % 3, *sample_interval(), rng.choice("AAB"))
        for n in range(50)
    ]

    def get_daily_coverage(loan, offset):
        if not any(is_valid_on(state, offset) for state in loan["states"]):
            return None
        candidates = [(False, -1, "unassigned", None, None)]
        for row in assignments:
            if row["folder_id"] == loan["folder_id"] and is_valid_on(row, offset):
                region, officer_id = row["region_code"], row["officer_id"]
                is_working = any(
                    is_valid_on(p, offset) and p["region_code"] == region
                    for p in staff[officer_id]
                )
                coverage = "covered" if is_working else "officer_absent"
                candidates.append(
                    (is_working, row["assignment_id"], coverage, region, officer_id)
                )
        return max(candidates)[2:]

    expected = []
    for loan in loans:
        for value, offsets in groupby(
            range(101), lambda offset: get_daily_coverage(loan, offset)
        ):
            days = list(map(day, offsets))
            expected += [(loan["loan_id"], days[0], days[-1], *value)] if value else []
    persons = [{"client_id": n, "staff": positions} for n, positions in staff.items()]
    data_dir = tables(loans=loans, assignments=assignments, persons=persons)
    assert_rows(lending.loan_officer_history(spark, data_dir), *expected)
