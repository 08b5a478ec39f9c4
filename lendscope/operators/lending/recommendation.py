"""Compute the recommended payment for each loan using country-specific rules."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, when

from lendscope.functions.nulls import holds, money_or_zero, or_zero
from lendscope.functions.validity import ACTIVE, in_state
from lendscope.operators.lending.debt import (
    DEBT_LIST,
    SCHEDULE,
    DebtMeasures,
    filter_debt_lines,
)
from lendscope.plans.skew import salted_join

# Product code substrings that flag a loan as insured, or exclude its premium from the payment.
INSURED_MARKER = ".ipf."
IGNORE_INSURANCE_MARKER = ".ignore_insurance."


@dataclass(frozen=True)
class CountryRules:
    """Country-specific rules for deriving a recommended payment from outstanding debt.

    Attributes:
        horizon_days: Look-ahead window, in days, for debt lines included in an overdue payment.
        next_line_only: Limit an overdue payment to the arrears plus at most one upcoming debt
            line, instead of every line within the horizon.
        surcharge: Fraction of scheduled interest added to each debt line.
        pays_off_when_stopped: Whether a terminated contract owes the full payoff amount.
        undated_is_overdue: Whether a debt line with no due date makes the loan overdue.
        quiet_days: Omit a current loan's next instalment while it is at least this many days away.
        quiet_when_restructured: Whether ``quiet_days`` also applies to restructured loans.
        adds_insurance: Whether to add the unpaid premium for active, insured loans.
    """

    horizon_days: int = 9
    next_line_only: bool = False
    surcharge: Decimal = Decimal(0)
    pays_off_when_stopped: bool = True
    undated_is_overdue: bool = True
    quiet_days: int | None = None
    quiet_when_restructured: bool = True
    adds_insurance: bool = False

    def overdue_amount(self, debt: DebtMeasures) -> Column:
        if self.next_line_only:
            return debt.arrears_plus_next(self.horizon_days)
        return debt.due_within(self.horizon_days, self.surcharge)


COUNTRY_RULES = {
    "RU": CountryRules(horizon_days=10, next_line_only=True),
    "KZ": CountryRules(
        horizon_days=20,
        pays_off_when_stopped=False,
        undated_is_overdue=False,
        quiet_days=20,
        quiet_when_restructured=False,
    ),
    "KG": CountryRules(
        horizon_days=20,
        surcharge=Decimal("0.02"),
        pays_off_when_stopped=False,
        undated_is_overdue=False,
        quiet_days=20,
        adds_insurance=True,
    ),
}


@dataclass(frozen=True)
class PaymentPolicy:
    """Per-country rules, with a fallback for unlisted or unknown countries."""

    countries: Mapping[str, CountryRules] = field(default_factory=COUNTRY_RULES.copy)
    elsewhere: CountryRules = CountryRules()

    @property
    def variants(self) -> list[CountryRules]:
        return list(dict.fromkeys([*self.countries.values(), self.elsewhere]))

    def by_country(self, get_value: Callable[[CountryRules], Column | bool]) -> Column:
        """Build an expression that applies ``get_value`` to the rules for a row's ``country``."""
        case_expr = lit(get_value(self.elsewhere))
        for country, rules in self.countries.items():
            case_expr = when(col("country") == country, get_value(rules)).otherwise(
                case_expr
            )
        return case_expr


STANDARD_POLICY = PaymentPolicy()


def compute_recommended_payments(
    loans: DataFrame,
    debt_lines: DataFrame,
    operations: DataFrame,
    report_date: date,
    today: date,
    *,
    insurance: bool = True,
    policy: PaymentPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Add ``branch`` (terminated, overdue or current) and the ``recommended`` amount to each loan.

    Debt lines are aggregated to one row per loan before the join, with amounts precomputed for
    every rule variant. Insurance eligibility uses the loan's state as of ``today``.
    """
    debt = DebtMeasures(report_date, DEBT_LIST)
    schedule = DebtMeasures(report_date, SCHEDULE)
    variant_ids = {rules: index for index, rules in enumerate(policy.variants)}
    debt_by_loan = debt_lines.groupBy("loan_id").agg(
        debt.earliest_due().alias("earliest_due"),
        debt.has_undated_line().alias("has_undated_line"),
        debt.payoff().alias("payoff"),
        *(r.overdue_amount(debt).alias(f"overdue_{n}") for r, n in variant_ids.items()),
        schedule.next_due().alias("instalment_due"),
        *(
            schedule.next_instalment(r.surcharge).alias(f"current_{n}")
            for r, n in variant_ids.items()
        ),
    )

    requires_payoff = policy.by_country(lambda r: r.pays_off_when_stopped)
    is_terminated = holds(col("is_stopped")) & requires_payoff
    is_overdue = ~holds(col("earliest_due") >= report_date) | (
        col("has_undated_line") & policy.by_country(lambda r: r.undated_is_overdue)
    )
    branch = (
        when(is_terminated, "terminated")
        .when(is_overdue, "overdue")
        .otherwise("current")
    )
    amount = (
        when(is_terminated, col("payoff"))
        .when(is_overdue, policy.by_country(lambda r: col(f"overdue_{variant_ids[r]}")))
        .when(policy.by_country(lambda r: _is_before_payment_window(r, report_date)), 0)
        .otherwise(policy.by_country(lambda r: col(f"current_{variant_ids[r]}")))
    )
    include_premium = policy.by_country(lambda r: insurance and r.adds_insurance)
    return (
        loans.withColumn("premium", when(include_premium, _unpaid_premium(today)))
        .join(debt_by_loan, "loan_id", "left")
        .join(get_stopped_loans(loans, operations, report_date), "loan_id", "left")
        .select(
            *loans.columns,
            branch.alias("branch"),
            money_or_zero(or_zero(amount) + or_zero("premium")).alias("recommended"),
        )
    )


def compare_overdue_rules(
    loans: DataFrame,
    debt_lines: DataFrame,
    operations: DataFrame,
    report_date: date,
    old: CountryRules,
    new: CountryRules,
) -> DataFrame:
    """Compare payments under the old and new rules for each overdue, non-terminated loan."""
    debt = DebtMeasures(report_date)
    amounts = (
        filter_debt_lines(debt_lines, DEBT_LIST)
        .groupBy("loan_id")
        .agg(
            debt.has_past_line().alias("is_overdue"),
            old.overdue_amount(debt).alias("old_amount"),
            new.overdue_amount(debt).alias("new_amount"),
        )
    )
    difference = money_or_zero(col("new_amount") - col("old_amount"))
    return (
        amounts.where("is_overdue")
        .join(loans, "loan_id", "left_semi")
        .join(get_stopped_loans(loans, operations, report_date), "loan_id", "left_anti")
        .select("loan_id", "old_amount", "new_amount", difference.alias("difference"))
    )


def get_stopped_loans(
    loans: DataFrame, operations: DataFrame, report_date: date
) -> DataFrame:
    """Return loans with a non-deleted stop operation dated on or before the report date."""
    effective_ops = operations.where(
        (col("is_deleted") == 0) & (col("op_date") <= report_date)
    )
    stop_ids = effective_ops.select(col("operation_id").alias("stop_operation_id"))
    loans_with_stop = loans.where(col("stop_operation_id").isNotNull())
    stopped = salted_join(
        loans_with_stop, stop_ids, ["stop_operation_id"], spread_by="loan_id"
    )
    return stopped.select("loan_id", lit(True).alias("is_stopped"))


def _is_before_payment_window(rules: CountryRules, report_date: date) -> Column:
    if rules.quiet_days is None:
        return lit(False)
    is_before_window = col("instalment_due") >= report_date + timedelta(
        rules.quiet_days
    )
    if rules.quiet_when_restructured:
        return is_before_window
    return is_before_window & ~holds(col("is_restructured") == 1)


def _unpaid_premium(today: date) -> Column:
    product = lower("product_code")
    is_insured = product.contains(INSURED_MARKER) & ~product.contains(
        IGNORE_INSURANCE_MARKER
    )
    premium = col("insurance_due")
    return when(
        (premium > 0) & is_insured & in_state(ACTIVE, today, at_midnight=True), premium
    )
