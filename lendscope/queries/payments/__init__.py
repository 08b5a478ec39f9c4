"""Entry points for gateway payments. Where supported, ``transaction`` filters to one transaction."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendscope.jobs.booking import publish_booking
from lendscope.operators.payments import (
    booking,
    reconciliation,
    routing,
    statistics,
    tracing,
)
from lendscope.operators.payments.messages import (
    find_duplicate_transactions,
    is_accepted,
    extract_message_fields,
    filter_processed_payments,
)
from lendscope.operators.payments.unlinked import match_unlinked_payments
from lendscope.queries.inputs import read_lookups
from lendscope.sinks.runs import publish
from lendscope.sources.scratch import create_scratch_folder
from lendscope.sources.tables import TableFolder, read_tables
from lendscope.streaming.payments import (
    GatewayHourlyStream,
    PaymentBookingStream,
    PaymentRoutingStream,
)


def _read_messages(
    spark: SparkSession, data_dir: str, transaction: str | None = None
) -> DataFrame:
    messages = TableFolder(spark, data_dir).read("gateway_messages")
    if transaction is None:
        return messages
    return messages.where(col("transaction_id") == transaction)


def _routed(spark: SparkSession, data_dir: str, waiver_ends: date | None) -> DataFrame:
    messages, loans = read_tables(spark, data_dir, "gateway_messages", "loans")
    rules = routing.RoutingRules(waiver_ends=waiver_ends)
    return routing.route_payments(messages, read_lookups(spark, data_dir), loans, rules)


def payment_message_fields(
    spark: SparkSession, data_dir: str, *, transaction: str | None = None
) -> DataFrame:
    """Extract the payment method and fee from raw gateway messages in either payload format."""
    return extract_message_fields(_read_messages(spark, data_dir, transaction))


def payment_routing(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    waiver_ends: date | None = None,
) -> DataFrame:
    """Determine and publish each payment's debit account, fee and account kind."""
    routed_df = _routed(spark, data_dir, waiver_ends).select(
        "message_id",
        "gateway",
        "is_digital",
        "debit_key",
        "fee",
        "fee_due",
        "account_kind",
    )
    return publish(routed_df, output or create_scratch_folder(spark), "routed")


def payment_booking(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    since: date | None = None,
    waiting: bool = False,
    waiver_ends: date | None = None,
) -> DataFrame:
    """Book processed payments (pending ones if ``waiting``) as operations, postings and receipts."""
    messages, loans, *ledger_tables = read_tables(
        spark,
        data_dir,
        "gateway_messages",
        "loans",
        "opening_debts",
        "loan_accounts",
        "accounts",
    )
    lookups = read_lookups(spark, data_dir)
    rules = routing.RoutingRules(waiver_ends=waiver_ends)
    payments_df = (
        messages.where(is_accepted())
        if waiting
        else filter_processed_payments(messages)
    )
    routed_df = routing.route_payments(payments_df, lookups, loans, rules)
    booked_df = booking.book_payments(routed_df, loans, *ledger_tables, lookups)
    if since is not None:
        booked_df = booked_df.where(col("received_at").cast("date") >= since)
    if waiting:
        booked_df = booked_df.where(~col("is_processed"))
    return publish_booking(booked_df, output or create_scratch_folder(spark)).listing()


def payment_operations(
    spark: SparkSession, data_dir: str, *, transaction: str | None = None
) -> DataFrame:
    """Return the operations booked from each gateway message."""
    (operations,) = read_tables(spark, data_dir, "operations")
    return tracing.trace_operations(
        _read_messages(spark, data_dir, transaction), operations
    )


def payment_receipt_accounts(
    spark: SparkSession, data_dir: str, *, transaction: str | None = None
) -> DataFrame:
    """Return how each payment was received and its receiving account in each chart of accounts."""
    operations, accounts = read_tables(spark, data_dir, "operations", "accounts")
    return tracing.trace_receipt_accounts(
        _read_messages(spark, data_dir, transaction),
        operations,
        accounts,
        read_lookups(spark, data_dir),
    )


def payment_legacy_postings(
    spark: SparkSession, data_dir: str, *, transaction: str | None = None
) -> DataFrame:
    """Return each message's postings in the legacy chart of accounts."""
    (operations,) = read_tables(spark, data_dir, "operations")
    return tracing.trace_legacy_postings(
        _read_messages(spark, data_dir, transaction),
        operations,
        read_lookups(spark, data_dir),
    )


def payment_postings(
    spark: SparkSession, data_dir: str, *, transaction: str | None = None
) -> DataFrame:
    """Return each message's postings in the unified chart, with system accounts and tax amounts."""
    ledger_tables = read_tables(spark, data_dir, "operations", "postings", "accounts")
    return tracing.trace_postings(
        _read_messages(spark, data_dir, transaction),
        *ledger_tables,
        read_lookups(spark, data_dir),
    )


def payment_fiscal_receipts(
    spark: SparkSession, data_dir: str, *, transaction: str | None = None
) -> DataFrame:
    """Return each message's cash-register receipts and their entries."""
    (operations,) = read_tables(spark, data_dir, "operations")
    return tracing.trace_fiscal_receipts(
        _read_messages(spark, data_dir, transaction), operations
    )


def recent_gateway_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    gateways: Sequence[str] = ("gate_a", "gate_b"),
    count: int = 5,
    leave_out: str | None = None,
) -> DataFrame:
    """Return the latest legacy-chart payment postings for comparison with an excluded payment.

    ``leave_out`` identifies the payment to exclude and defaults to the latest digital payment.
    """
    messages, operations = read_tables(
        spark, data_dir, "gateway_messages", "operations"
    )
    lookups = read_lookups(spark, data_dir)
    return tracing.latest_comparison_postings(
        messages, operations, lookups, gateways, count, leave_out
    )


def operation_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each operation's root operation and message through any chain of corrections."""
    return tracing.resolve_root_operations(*read_tables(spark, data_dir, "operations"))


def digital_payment_reconciliation(
    spark: SparkSession, data_dir: str, *, transaction: str | None = None
) -> DataFrame:
    """Run end-to-end reconciliation checks on each digital-currency payment."""
    ledger_tables = read_tables(spark, data_dir, "operations", "postings", "accounts")
    return reconciliation.reconcile_digital_payments(
        _read_messages(spark, data_dir, transaction),
        *ledger_tables,
        read_lookups(spark, data_dir),
    )


def payment_routing_audit(
    spark: SparkSession, data_dir: str, *, waiver_ends: date | None = None
) -> DataFrame:
    """Find processed payments that were not booked, booked twice or booked to the wrong account."""
    (operations,) = read_tables(spark, data_dir, "operations")
    return reconciliation.audit_routing(
        _routed(spark, data_dir, waiver_ends), operations
    )


def gateway_fee_reconciliation(
    spark: SparkSession, data_dir: str, *, waiver_ends: date | None = None
) -> DataFrame:
    """Reconcile the fees due according to messages with posted fees, per gateway and day."""
    ledger_tables = read_tables(spark, data_dir, "operations", "postings")
    return reconciliation.reconcile_fees(
        _routed(spark, data_dir, waiver_ends), *ledger_tables
    )


def unlinked_payment_matching(
    spark: SparkSession, data_dir: str, *, max_days: int = 3
) -> DataFrame:
    """Match payments that have no linked operation one-to-one to repayments with no message."""
    tables = read_tables(spark, data_dir, "gateway_messages", "operations", "loans")
    return match_unlinked_payments(*tables, max_days)


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gateway transactions that were processed more than once under different messages."""
    return find_duplicate_transactions(_read_messages(spark, data_dir))


def waived_digital_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the fees waived on digital payments by gateway and month."""
    return statistics.summarize_waived_fees(_read_messages(spark, data_dir))


def payment_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment amount quantiles per gateway and method."""
    return statistics.compute_amount_quantiles(_read_messages(spark, data_dir))


def payment_method_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct client counts for each payment method."""
    return statistics.estimate_method_adoption(
        *read_tables(spark, data_dir, "gateway_messages", "loans")
    )


def payment_routing_stream(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Route each available payment exactly once, quarantining those that cannot be routed."""
    tables = TableFolder(spark, data_dir)
    return PaymentRoutingStream(
        tables, output or create_scratch_folder(spark)
    ).catch_up()


def payment_booking_stream(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Match the payment and posting streams to detect late bookings and unbooked payments."""
    tables = TableFolder(spark, data_dir)
    return PaymentBookingStream(
        tables, output or create_scratch_folder(spark)
    ).catch_up()


def gateway_hourly_stream(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Update payment volume and unprocessed payments per hour, gateway and method."""
    tables = TableFolder(spark, data_dir)
    return GatewayHourlyStream(
        tables, output or create_scratch_folder(spark)
    ).catch_up()
