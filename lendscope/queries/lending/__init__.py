"""Entry points for loans, clients and loan officers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendscope.functions.validity import ACTIVE, in_state
from lendscope.jobs.training import train_late_repayment
from lendscope.models.late_repayment import MAX_DISTANCE, label_loans
from lendscope.operators.lending import clients, debt, history, officers, recommendation
from lendscope.operators.lending.officer_history import build_officer_history
from lendscope.plans.sizing import prefilter
from lendscope.queries.period import FIRST_DAY, LAST_DAY, MID_YEAR, REPORT_DATE
from lendscope.sources.scratch import create_scratch_folder
from lendscope.sources.tables import read_tables


def recommended_payment(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    today: date = LAST_DAY,
    insurance: bool = True,
    loan_id: int | None = None,
) -> DataFrame:
    """Compute recommended payments using country-specific rules, optionally for a single loan."""
    loans, debt_lines, operations = read_tables(
        spark, data_dir, "loans", "debt_lines", "operations"
    )
    if loan_id is not None:
        loans, debt_lines = (
            df.where(col("loan_id") == loan_id) for df in (loans, debt_lines)
        )
    return recommendation.compute_recommended_payments(
        loans, debt_lines, operations, report_date, today, insurance=insurance
    ).select("loan_id", "country", "branch", col("recommended").alias("amount"))


def recommended_payment_rule_change(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    country: str = "RU",
) -> DataFrame:
    """Compare each loan's payment under the country-specific and default overdue rules."""
    loans, debt_lines, operations = read_tables(
        spark, data_dir, "loans", "debt_lines", "operations"
    )
    policy = recommendation.STANDARD_POLICY
    return recommendation.compare_overdue_rules(
        loans.where(col("country") == country),
        debt_lines,
        operations,
        report_date,
        old=policy.elsewhere,
        new=policy.countries.get(country, policy.elsewhere),
    )


def debt_schedule(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    contract_no: str | None = None,
) -> DataFrame:
    """List each recommended payment's debt lines and days until due, optionally for one contract."""
    loans, debt_lines = read_tables(spark, data_dir, "loans", "debt_lines")
    if contract_no is not None:
        loans = loans.where(col("contract_no") == contract_no)
        debt_lines = prefilter(debt_lines, ["loan_id"], loans.select("loan_id"))
    return debt.build_debt_schedule(loans, debt_lines, report_date)


def loan_arrears(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute each loan's payoff amount, arrears, fines, days past due and next instalment."""
    return debt.compute_loan_arrears(
        *read_tables(spark, data_dir, "debt_lines"), report_date
    )


def closed_clients_report(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    region: str | None = None,
) -> DataFrame:
    """List clients who have closed all their loans, optionally filtered by region."""
    loans, participants, assignments, persons, operations = read_tables(
        spark, data_dir, "loans", "participants", "assignments", "persons", "operations"
    )
    if region is not None:
        assignments = assignments.where(col("region_code") == region)
    return clients.get_closed_clients(
        loans, participants, assignments, persons, operations, report_date
    )


def closed_client_exclusions(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Flag closed loans excluded from the closed-client report by an active folder or client."""
    loans, participants = read_tables(spark, data_dir, "loans", "participants")
    return clients.flag_closed_loan_exclusions(loans, participants, report_date)


def flagged_active_borrowers(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """List active borrowers who are on the stop list or have a valid deportation document."""
    persons, loans, participants = read_tables(
        spark, data_dir, "persons", "loans", "participants"
    )
    return clients.get_flagged_active_borrowers(
        persons, loans, participants, report_date
    )


def folder_officer_coverage(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """List officer assignments for folders with active loans, including unassigned folders."""
    loans, assignments, persons = read_tables(
        spark, data_dir, "loans", "assignments", "persons"
    )
    return officers.compute_folder_coverage(loans, assignments, persons, report_date)


def loan_officer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each loan's officer assignment history while active, including unassigned periods."""
    return build_officer_history(
        *read_tables(spark, data_dir, "loans", "assignments", "persons")
    )


def officer_collection_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    report_date: date = REPORT_DATE,
    today: date = LAST_DAY,
) -> DataFrame:
    """Sum the recommended payments that each officer has to collect on active loans."""
    loans, debt_lines, operations, assignments = read_tables(
        spark, data_dir, "loans", "debt_lines", "operations", "assignments"
    )
    active_loans = loans.where(in_state(ACTIVE, report_date))
    payments = recommendation.compute_recommended_payments(
        active_loans, debt_lines, operations, report_date, today
    )
    return officers.compute_collection_totals(payments, assignments, report_date)


def loan_repayment_history(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Summarise each loan's repayments, worst delinquency, last closed period and debt-sale flag."""
    inputs = read_tables(spark, data_dir, "loans", "operations", "participants")
    return history.build_repayment_history(*inputs, report_date)


def loan_states_by_month(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Summarise the portfolio by country and loan state as of each month end."""
    return history.summarise_states_by_month(
        *read_tables(spark, data_dir, "loans"), first_day, last_day
    )


def state_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlaps, gaps and invalid intervals in loan state histories."""
    return history.audit_state_history(*read_tables(spark, data_dir, "loans"))


def late_repayment_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    test_from: date = MID_YEAR,
    max_distance: float = MAX_DISTANCE,
) -> DataFrame:
    """Score each loan's late-repayment risk using a scorecard trained on older loans."""
    inputs = read_tables(spark, data_dir, "loans", "persons", "operations")
    labelled = label_loans(*inputs, test_from, max_distance)
    scored = train_late_repayment(labelled, output or create_scratch_folder(spark))
    return scored.select("loan_id", "fold", "is_late", "risk")
