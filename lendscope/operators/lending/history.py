"""Loan history: repayments, balance periods, debt sales and states."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from lendscope.functions.lists import any_element
from lendscope.functions.nulls import holds, or_zero, sum_or_zero
from lendscope.functions.validity import is_effective_on

# Split types at or above this value are debt transfers, not repayments.
FIRST_NON_REPAYMENT_SPLIT = 7
WHOLE_LOAN = 0


def summarise_repayments(operations: DataFrame) -> DataFrame:
    """Compute total and late repayment counts and the maximum days late per loan with repayments."""
    is_repayment = (
        (col("is_active") == 1)
        & (col("split_type") < FIRST_NON_REPAYMENT_SPLIT)
        & (col("principal") + col("interest") < 0)
        & (col("member_no") == WHOLE_LOAN)
    )
    days_late = datediff("op_date", "due")
    return (
        operations.select("loan_id", "op_date", inline("splits"))
        .where(is_repayment)
        .groupBy("loan_id")
        .agg(
            count("*").alias("repayments"),
            count_if(days_late > 0).alias("late_repayments"),
            greatest(F.max(days_late), lit(0)).alias("days_late"),
        )
    )


def last_close_before(day: date) -> Column:
    """Return the loan's latest balance period end date before ``day``."""
    return array_max(F.filter("summary_ends", lambda end: end < day))


def is_sold_by(day: date) -> Column:
    """Check whether the loan is in a confirmed debt-sale packet dated on or before ``day``."""
    return any_element(
        "cessions", lambda sale: (sale["status"] > 0) & (sale["packet_date"] <= day)
    )


def get_loans_with_participants(participants: DataFrame) -> DataFrame:
    return (
        participants.select("loan_id")
        .distinct()
        .withColumn("has_participant", lit(True))
    )


def build_repayment_history(
    loans: DataFrame, operations: DataFrame, participants: DataFrame, report_date: date
) -> DataFrame:
    """Return each loan's repayment statistics, last balance period end date and debt-sale flag."""
    return (
        loans.select(
            "loan_id",
            last_close_before(report_date).alias("last_close"),
            is_sold_by(report_date).alias("is_cession"),
        )
        .join(summarise_repayments(operations), "loan_id", "left")
        .join(get_loans_with_participants(participants), "loan_id", "left")
        .select(
            "loan_id",
            *(
                or_zero(name).alias(name)
                for name in ("repayments", "late_repayments", "days_late")
            ),
            when(col("has_participant"), col("last_close")).alias("last_close"),
            "is_cession",
        )
    )


def summarise_states_by_month(
    loans: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Aggregate month-end loan counts and amounts by country and state for each month in the range."""
    first_month = lit(first_day.replace(day=1))
    months = sequence(first_month, lit(last_day), expr("INTERVAL 1 MONTH"))
    effective_states = F.filter(
        "states", lambda state: is_effective_on(state, col("month_end"))
    )
    return (
        loans.withColumn("month", explode(months))
        .withColumn("month_end", F.last_day("month"))
        .withColumn("state", explode(array_distinct(effective_states["state"])))
        .where(col("state").isNotNull())
        .groupBy("month_end", "country", "state")
        .agg(count("*").alias("loan_count"), sum_or_zero("amount").alias("amount"))
    )


def audit_state_history(loans: DataFrame) -> DataFrame:
    """Find state intervals that have invalid bounds, overlap earlier intervals or follow a gap.

    Each loan's history is stored in an array column, so the audit needs no shuffle.
    """

    def to_interval(state: Column, index: Column) -> Column:
        starts_on = state["valid_from"].cast("date")
        is_valid = holds(starts_on <= state["valid_to"])
        interval = struct(
            starts_on.alias("starts_on"),
            when(is_valid, state["valid_to"]).alias("ends_on"),
            (index + 1).alias("state_pos"),
            state["state"].alias("state"),
        )
        return when(state["is_deleted"] == 0, interval)

    def with_covered_until(interval: Column, index: Column) -> Column:
        earlier_ends = F.slice(col("timeline.ends_on"), 1, index)
        is_valid = interval["ends_on"].isNotNull()
        return interval.withField(
            "covered_until", when(is_valid, array_max(earlier_ends))
        )

    timeline = sort_array(array_compact(transform("states", to_interval)))
    days_since_prior_end = datediff("starts_on", "covered_until")
    problem = (
        when(col("ends_on").isNull(), "broken")
        .when(days_since_prior_end <= 0, "overlap")
        .when(days_since_prior_end > 1, "gap")
    )
    return (
        loans.select("loan_id", timeline.alias("timeline"))
        .select("loan_id", inline(transform("timeline", with_covered_until)))
        .withColumn("problem", problem)
        .select(
            "loan_id", "state_pos", "state", "starts_on", "covered_until", "problem"
        )
        .where(col("problem").isNotNull())
    )
