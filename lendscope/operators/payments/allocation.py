"""Allocate each payment to the debt outstanding on its loan when it is received."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, greatest, lit, stack, when

from lendscope.functions.nulls import MONEY, MONEY_TOTAL
from lendscope.plans.ordering import running_total, running_totals
from lendscope.plans.skew import find_hot_keys

# Debt components, in allocation order within an instalment.
DEBT_PARTS = ("charges", "interest", "principal")
EXCESS = "excess"

_LOAN_KEY = ["loan_id"]


def allocate_payments(payments: DataFrame, opening_debts: DataFrame) -> DataFrame:
    """Add columns with the amount allocated to each of ``DEBT_PARTS`` and to ``EXCESS``.

    Payments are applied in arrival order to the loan's instalments, ordered by due date with nulls
    first. Null and negative debts are treated as zero. Any amount above the total debt is excess.

    Debts and payments are modelled as consecutive intervals on a cumulative amount axis. A
    component's total at any point is derived from its preceding interval boundaries, so one
    sweep-line pass computes all allocations without joining every payment to every instalment.
    """
    hot_keys = find_hot_keys(
        payments.select(_LOAN_KEY).union(opening_debts.select(_LOAN_KEY)), _LOAN_KEY
    )
    part_amounts = [greatest(part, lit(0)) for part in DEBT_PARTS]
    due_order = [asc_nulls_first("due"), "line_no"]
    cumulative_debt = running_total(
        opening_debts, _LOAN_KEY, due_order, sum(part_amounts), "owed", hot=hot_keys
    )
    boundaries = list(accumulate(part_amounts, initial=col("owed") - sum(part_amounts)))
    debt_intervals = zip(DEBT_PARTS, boundaries, boundaries[1:])
    debt_events = cumulative_debt.select(
        *_LOAN_KEY, _interval_boundary_events(*debt_intervals)
    )

    arrival_order = ["received_at", "message_id"]
    cumulative_paid = running_total(
        payments, _LOAN_KEY, arrival_order, col("amount"), "paid", hot=hot_keys
    )
    payment_interval = ("payment", col("paid") - col("amount"), col("paid"))
    payment_events = cumulative_paid.select(
        *_LOAN_KEY, "message_id", _interval_boundary_events(payment_interval)
    )

    point, step = col("point"), col("step")
    deltas = {part: when(col("part") == part, step).otherwise(0) for part in DEBT_PARTS}
    sum_exprs = {f"{part}_open": delta for part, delta in deltas.items()}
    sum_exprs |= {f"{part}_passed": delta * point for part, delta in deltas.items()}
    events = debt_events.unionByName(payment_events, allowMissingColumns=True)

    def allocated_amount(part: str) -> Column:
        cumulative_amount = col(f"{part}_open").cast("int") * point - col(
            f"{part}_passed"
        )
        return F.sum(-step * cumulative_amount).cast(MONEY).alias(part)

    allocations = (
        running_totals(events, _LOAN_KEY, ["point"], sum_exprs, hot=hot_keys)
        .where(col("message_id").isNotNull())
        .groupBy("message_id")
        .agg(*map(allocated_amount, DEBT_PARTS))
    )
    excess = col("amount") - sum(map(col, DEBT_PARTS))
    return payments.join(allocations, "message_id").withColumn(
        EXCESS, excess.cast(MONEY)
    )


def _interval_boundary_events(*intervals: tuple[str, Column, Column]) -> Column:
    """Expand intervals into ``(part, point, step)`` rows: step 1 at the start, -1 at the end."""
    values = [
        value
        for part, start, end in intervals
        for point, step in ((start, 1), (end, -1))
        for value in (lit(part), point.cast(MONEY_TOTAL), lit(step))
    ]
    return stack(lit(2 * len(intervals)), *values).alias("part", "point", "step")
