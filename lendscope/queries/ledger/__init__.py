"""Entry points for postings, accounts and tax treatment."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendscope.jobs.ledger_packets import LedgerPackets
from lendscope.jobs.tax_flags import update_tax_flags
from lendscope.operators.ledger import export_rules, packets, principal, tax, turnover
from lendscope.operators.ledger.accounts import audit_account_links, reconcile_charts
from lendscope.operators.lookups import DIGITAL_BALANCE_CODE
from lendscope.queries.inputs import read_lookups
from lendscope.queries.period import FIRST_DAY, LAST_DAY, REPORT_DATE
from lendscope.sources.scratch import create_scratch_folder
from lendscope.sources.tables import TableFolder, read_tables
from lendscope.streaming.ledger import LedgerSummaryStream

# Default user recorded in packet headers when a job does not specify one.
BATCH_USER = 7


def ledger_packet_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    user_no: int = BATCH_USER,
    full: bool = True,
) -> DataFrame:
    """Recreate the daily packets for the accounting system and return the stored lines."""
    store = LedgerPackets(spark, output or create_scratch_folder(spark))
    postings, accounts = read_tables(spark, data_dir, "postings", "accounts")
    lookups = read_lookups(spark, data_dir)
    store.refresh(postings, accounts, lookups, first_day, last_day, user_no, full=full)
    return store.lines.read()


def ledger_packet_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    user_no: int = BATCH_USER,
) -> DataFrame:
    """Create missing packets and rebuild invalid ones; report each day's outcome and totals."""
    store = LedgerPackets(spark, output or create_scratch_folder(spark))
    postings, accounts = read_tables(spark, data_dir, "postings", "accounts")
    lookups = read_lookups(spark, data_dir)
    outcomes = store.refresh(postings, accounts, lookups, first_day, last_day, user_no)
    return outcomes.join(store.overview(), "packet_date")


def ledger_packet_invalidation(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Invalidate packets that no longer match the postings, so the next refresh rebuilds them."""
    store = LedgerPackets(spark, output or create_scratch_folder(spark))
    postings, accounts = read_tables(spark, data_dir, "postings", "accounts")
    lookups = read_lookups(spark, data_dir)
    return store.invalidate_changed(postings, accounts, lookups, first_day, last_day)


def ledger_packet_stream(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Add the available postings, including late-arriving ones, to the daily summary lines."""
    tables = TableFolder(spark, data_dir)
    return LedgerSummaryStream(
        tables, output or create_scratch_folder(spark)
    ).catch_up()


def export_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily postings by export status or exclusion reason."""
    postings, accounts = read_tables(spark, data_dir, "postings", "accounts")
    return export_rules.summarise_export_coverage(
        postings, accounts, read_lookups(spark, data_dir)
    )


def stale_packet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find packets still marked valid despite late-arriving postings for their date."""
    (postings,) = read_tables(spark, data_dir, "postings")
    return packets.find_stale_packets(read_lookups(spark, data_dir).packets, postings)


def digital_account_turnover(
    spark: SparkSession,
    data_dir: str,
    *,
    prefix: str = DIGITAL_BALANCE_CODE,
    day: date | None = None,
) -> DataFrame:
    """Compute daily digital-currency turnover by account pair, optionally for a single day."""
    postings, accounts = read_tables(spark, data_dir, "postings", "accounts")
    if day is not None:
        postings = postings.where(col("posting_date") == day)
    return turnover.compute_turnover_for_prefix(postings, accounts, prefix)


def account_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's daily debit and credit turnover and running balance."""
    return turnover.compute_daily_balances(*read_tables(spark, data_dir, "postings"))


def two_chart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operations booked differently in the legacy and unified charts of accounts."""
    return reconcile_charts(*read_tables(spark, data_dir, "operations", "postings"))


def loan_principal_reconciliation(
    spark: SparkSession, data_dir: str, *, report_date: date = REPORT_DATE
) -> DataFrame:
    """Reconcile each loan's outstanding principal across the ledger, journal and debt lines."""
    table_names = ("loans", "loan_accounts", "postings", "operations", "debt_lines")
    return principal.reconcile_principal(
        *read_tables(spark, data_dir, *table_names), report_date
    )


def account_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each legacy account is linked to an account in the unified chart."""
    (accounts,) = read_tables(spark, data_dir, "accounts")
    return audit_account_links(read_lookups(spark, data_dir), accounts)


def tax_kind_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    codes: Sequence[str] = tax.MONEY_GROUPS + tax.MONEY_BALANCE_CODES,
) -> DataFrame:
    """List the tax treatment of the cash, bank and digital-currency balance accounts."""
    return tax.get_balance_tax_kinds(read_lookups(spark, data_dir), codes)


def tax_override_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    codes: Sequence[str] = tax.MONEY_BALANCE_CODES,
) -> DataFrame:
    """List the system accounts and tax flags for the cash, bank and digital-currency accounts."""
    (accounts,) = read_tables(spark, data_dir, "accounts")
    return tax.get_system_tax_kinds(accounts, read_lookups(spark, data_dir), codes)


def effective_tax_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's effective tax treatment and whether it is a system-flag override."""
    (accounts,) = read_tables(spark, data_dir, "accounts")
    return tax.with_tax_kind(accounts, read_lookups(spark, data_dir)).select(
        "account_id", "system_kind", "balance_kind", "tax_kind", "is_overridden"
    )


def tax_kind_correction(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    system_codes: Sequence[str] = tax.MONEY_SYSTEM_CODES,
    tax_kind: int = tax.TAX_IS_ZERO,
) -> DataFrame:
    """Correct the tax flag of stored system accounts and count the affected accounts."""
    lookups = read_lookups(spark, data_dir)
    system_accounts = update_tax_flags(
        lookups, output or create_scratch_folder(spark), system_codes, tax_kind
    )
    (accounts,) = read_tables(spark, data_dir, "accounts")
    return tax.with_accounts_affected(system_accounts.drop("is_exported"), accounts)


def posting_tax_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings whose tax amount conflicts with their account's effective tax treatment."""
    postings, accounts = read_tables(spark, data_dir, "postings", "accounts")
    return tax.audit_posting_tax(postings, accounts, read_lookups(spark, data_dir))
