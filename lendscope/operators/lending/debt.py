"""Outstanding loan amounts computed from debt lines.

If any component of an amount is null, the line contributes nothing to that amount.
"""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    col,
    datediff,
    greatest,
    lit,
    min_by,
    shiftleft,
    unix_date,
    when,
)

from lendscope.functions.nulls import money_or_zero, or_zero, sum_or_zero
from lendscope.plans.ordering import number_rows
from lendscope.plans.skew import find_hot_keys, salted_join

# Values of list_mode: current outstanding debt and the base repayment schedule.
DEBT_LIST = 1
SCHEDULE = 0

AMOUNT_COLUMNS = ("principal", "interest", "accrued", "fine", "fee")


def filter_debt_lines(debt_lines: DataFrame, list_mode: int) -> DataFrame:
    return debt_lines.where(col("list_mode") == list_mode)


class DebtMeasures:
    """Aggregate expressions over a loan's debt lines as of ``day``, for a single ``groupBy``.

    Each group must contain a single list, unless ``list_mode`` is given to ignore the others.
    """

    def __init__(self, day: date, list_mode: int | None = None):
        self._day = day
        self._is_listed = (
            lit(True) if list_mode is None else col("list_mode") == list_mode
        )
        self._due = when(self._is_listed, col("due"))
        self._undated = self._is_listed & self._due.isNull()
        self._past = self._undated | (self._due < day)

    def earliest_due(self) -> Column:
        return F.min(self._due)

    def has_undated_line(self) -> Column:
        return bool_or(self._undated)

    def has_past_line(self) -> Column:
        return bool_or(self._past)

    def payoff(self) -> Column:
        """Return the total outstanding amount, including interest accrued to date."""
        return sum_or_zero(
            when(self._is_listed, _sum_columns("principal", "accrued", "fine", "fee"))
        )

    def overdue_body(self) -> Column:
        return sum_or_zero(
            when(self._past, _sum_columns("principal", "accrued", "fee"))
        )

    def overdue_fine(self) -> Column:
        return sum_or_zero(when(self._past, col("fine")))

    def due_within(self, days: int, surcharge_rate: Decimal = Decimal(0)) -> Column:
        """Sum the lines that are undated, already due or due within ``days``.

        Future lines use scheduled interest; all others use accrued interest.
        """
        is_within_horizon = self._undated | (self._due <= self._day + timedelta(days))
        interest = when(self._due > self._day, col("interest")).otherwise(
            col("accrued")
        )
        amount = _with_surcharge(
            _sum_columns("principal", "fine", "fee") + interest, surcharge_rate
        )
        return sum_or_zero(when(is_within_horizon, amount))

    def next_due(self) -> Column:
        return F.min(when(~self._past, self._due))

    def next_amount(self) -> Column:
        """Return the total amount of the next line due."""
        return self._of_next_line(_sum_columns("principal", "interest", "fine", "fee"))

    def next_instalment(self, surcharge_rate: Decimal = Decimal(0)) -> Column:
        """Return the principal and interest of the next line due, plus any surcharge."""
        return self._of_next_line(
            _with_surcharge(_sum_columns("principal", "interest"), surcharge_rate)
        )

    def arrears_plus_next(self, days: int) -> Column:
        """Return arrears and fines, plus the next line where applicable.

        The next line is included if it is due within ``days`` or nothing other than fines is overdue.
        """
        is_due_soon = self.next_due() <= self._day + timedelta(days)
        upcoming_amount = when(
            is_due_soon | (self.overdue_body() <= 0), self.next_amount()
        )
        return money_or_zero(
            self.overdue_body() + self.overdue_fine() + or_zero(upcoming_amount)
        )

    def _of_next_line(self, amount: Column) -> Column:
        # Pack (due, line_no) into a bigint: ordering by a struct would force a sort-based aggregation.
        sort_key = shiftleft(unix_date(self._due).cast("bigint"), 32) + col("line_no")
        return money_or_zero(min_by(amount, when(~self._past, sort_key)))


def _sum_columns(first: str, *others: str) -> Column:
    return sum(map(col, others), col(first))


def _with_surcharge(amount: Column, rate: Decimal) -> Column:
    """Add a surcharge of ``rate`` times the line's scheduled interest, rounded to a whole unit."""
    return amount + F.round(col("interest") * lit(rate)) if rate else amount


def compute_loan_arrears(debt_lines: DataFrame, report_date: date) -> DataFrame:
    """Compute the payoff amount, arrears, fines, days past due and next payment per loan with debt."""
    measures = DebtMeasures(report_date)
    days_past_due = greatest(
        datediff(lit(report_date), measures.earliest_due()), lit(0)
    )
    return (
        filter_debt_lines(debt_lines, DEBT_LIST)
        .groupBy("loan_id")
        .agg(
            measures.payoff().alias("payoff"),
            measures.overdue_body().alias("overdue_body"),
            measures.overdue_fine().alias("overdue_fine"),
            days_past_due.alias("days_past_due"),
            measures.next_due().alias("next_due"),
            measures.next_amount().alias("next_amount"),
        )
    )


def build_debt_schedule(
    loans: DataFrame, debt_lines: DataFrame, report_date: date
) -> DataFrame:
    """Number each loan's debt lines by due date, nulls first, and add the days until each is due."""
    lines = filter_debt_lines(debt_lines, DEBT_LIST)
    hot_keys = find_hot_keys(lines, ["loan_id"])
    line_order = [asc_nulls_first("due"), "line_no"]
    numbered_lines = number_rows(lines, ["loan_id"], line_order, "seq", hot=hot_keys)
    contracts = loans.select("loan_id", "contract_no")
    return salted_join(
        numbered_lines, contracts, ["loan_id"], spread_by="line_no", hot=hot_keys
    ).select(
        "loan_id",
        "line_no",
        "contract_no",
        col("seq").cast("int"),
        "due",
        datediff("due", lit(report_date)).alias("days_left"),
        *AMOUNT_COLUMNS,
    )
