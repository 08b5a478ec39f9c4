"""Reconcile each payment's ledger records against their expected values."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_min,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
)

from lendscope.functions.lists import any_element, element_count, select_struct_fields
from lendscope.functions.nulls import MONEY_TOTAL, holds, or_zero, sum_or_zero
from lendscope.operators.ledger.tax import tax_amount
from lendscope.operators.lookups import (
    DIGITAL_BALANCE_CODE,
    DIGITAL_LEGACY_NUMBER,
    Lookups,
)
from lendscope.operators.payments.journal import GATEWAY_FEE, ONLINE_REGISTER, REPAYMENT
from lendscope.operators.payments.messages import (
    PROCESSED,
    is_digital,
    deduplicate_messages,
    filter_payments,
)
from lendscope.operators.payments.routing import DIRECT_TO_BANK
from lendscope.operators.payments.tracing import join_operations_to_messages
from lendscope.plans.sizing import collect_reference_rows, prefilter
from lendscope.plans.skew import salted_join


def audit_routing(routed: DataFrame, operations: DataFrame) -> DataFrame:
    """Find processed payments that are unbooked, double-booked or inconsistent with their route."""
    has_single_intake = count("*") == 1
    intake_summary = (
        operations.where((col("is_deleted") == 0) & col("account_kind").isNotNull())
        .groupBy("message_id")
        .agg(
            count("*").alias("intake_count"),
            when(has_single_intake, F.max("legacy_id")).alias("booked_key"),
            when(has_single_intake, F.max("account_kind")).alias("booked_kind"),
        )
    )
    problem = (
        when(col("intake_count").isNull(), "not_booked")
        .when(col("intake_count") > 1, "booked_twice")
        .when(~col("debit_key").eqNullSafe(col("booked_key")), "wrong_account")
        .when(col("account_kind") != col("booked_kind"), "wrong_kind")
    )
    return (
        routed.where(col("status") == PROCESSED)
        .join(intake_summary, "message_id", "left")
        .select(
            "message_id",
            problem.alias("problem"),
            or_zero("intake_count").alias("intake_count"),
            col("debit_key").alias("expected_key"),
            "booked_key",
            col("account_kind").alias("expected_kind"),
            "booked_kind",
        )
        .where(col("problem").isNotNull())
    )


def reconcile_fees(
    routed: DataFrame, operations: DataFrame, postings: DataFrame
) -> DataFrame:
    """Compare expected and posted fees for processed payments, per gateway and day."""
    fee_operations = operations.where(
        (col("subtype") == GATEWAY_FEE) & (col("is_deleted") == 0)
    )
    message_fees = join_operations_to_messages(fee_operations, operations)
    active_postings = postings.where(col("is_active") == 1)
    booked_fees = (
        salted_join(
            active_postings, message_fees, ["operation_id"], spread_by="posting_id"
        )
        .groupBy("message_id")
        .agg(F.sum("amount").alias("booked"))
    )
    return (
        routed.where(col("status") == PROCESSED)
        .join(booked_fees, "message_id", "left")
        .groupBy("gateway", col("received_at").cast("date").alias("received_on"))
        .agg(
            count("*").alias("payments"),
            sum_or_zero("fee").alias("expected_fee"),
            sum_or_zero("booked").alias("booked_fee"),
            count_if(col("fee").isNull()).alias("unreadable"),
            count_if(col("fee") != or_zero("booked")).alias("mismatched"),
        )
    )


def reconcile_digital_payments(
    messages: DataFrame,
    operations: DataFrame,
    postings: DataFrame,
    accounts: DataFrame,
    lookups: Lookups,
) -> DataFrame:
    """Reconcile each digital-currency payment, returning one non-null column per check.

    Ledger records are aggregated per operation and then per payment to avoid join fan-out between
    postings, receipts and splits.
    """
    digital_payments = deduplicate_messages(
        filter_payments(messages).where(is_digital()), "status", "gateway", "amount"
    )
    digital_payments = digital_payments.join(lookups.gateways, "gateway", "left")
    operation_summary = join_operations_to_messages(
        _summarise_operations(operations, lookups),
        operations,
        digital_payments.select("message_id", "fee_key"),
    ).join(
        _summarise_digital_debits(postings, accounts, lookups), "operation_id", "left"
    )
    is_fee = (col("subtype") == GATEWAY_FEE) | array_contains("debited", col("fee_key"))
    receipt_count = F.sum("receipt_count")
    has_single_sale = (receipt_count == 1) & bool_or("has_plain_receipt")
    has_receipt_error = when(receipt_count == 0, bool_or("pays_interest")).otherwise(
        ~has_single_sale
    )
    payment_summary = operation_summary.groupBy("message_id").agg(
        bool_or(col("op_type") == REPAYMENT).alias("is_repaid"),
        bool_or(is_fee).alias("has_fee"),
        bool_and(col("account_kind") == DIRECT_TO_BANK).alias("is_direct"),
        F.sum("legacy_amount").alias("legacy_amount"),
        F.sum("unified_amount").alias("unified_amount"),
        bool_and("has_right_tax").alias("has_right_tax"),
        has_receipt_error.alias("bad_receipt"),
    )
    checks = {
        "processed": holds(col("status") == PROCESSED),
        "repaid": holds(col("is_repaid")),
        "no_fee": ~holds(col("has_fee")),
        "kind_ok": holds(col("is_direct")),
        "legacy_ok": holds(col("legacy_amount") == col("amount")),
        "unified_ok": holds(col("unified_amount") == col("amount")),
        "tax_ok": holds(col("has_right_tax")),
        "receipt_ok": ~holds(col("bad_receipt")),
    }
    return digital_payments.join(payment_summary, "message_id", "left").select(
        "message_id",
        *(check.alias(name) for name, check in checks.items()),
        reduce(operator.and_, checks.values()).alias("passed"),
    )


def _summarise_operations(operations: DataFrame, lookups: Lookups) -> DataFrame:
    """Summarise the array columns of each non-deleted operation for the reconciliation checks."""
    digital_accounts = lookups.legacy_accounts.where(
        col("legacy_number") == DIGITAL_LEGACY_NUMBER
    )
    digital_keys = [
        row.legacy_key
        for row in collect_reference_rows(digital_accounts, "digital accounts")
    ]

    def add_digital_debit(total: Column, entry: Column) -> Column:
        amount = when(entry["debit_key"].isin(digital_keys), entry["amount"])
        return coalesce(total + amount, total, amount).cast(MONEY_TOTAL)

    def is_online_sale(receipt: Column) -> Column:
        is_sale = (receipt["is_return"] == 0) & (receipt["is_correction"] == 0)
        return is_sale & (receipt["register_kind"] == ONLINE_REGISTER)

    active_entries = F.filter(
        select_struct_fields("legacy_postings", "debit_key", "amount", "is_active"),
        lambda entry: entry["is_active"] == 1,
    )
    receipts = F.filter(
        select_struct_fields(
            "receipts", "register_kind", "is_return", "is_correction", "is_deleted"
        ),
        lambda receipt: receipt["is_deleted"] == 0,
    )
    null_amount = lit(None).cast(MONEY_TOTAL)
    return operations.where(col("is_deleted") == 0).select(
        "operation_id",
        "parent_id",
        "message_id",
        "op_type",
        "subtype",
        "account_kind",
        active_entries["debit_key"].alias("debited"),
        aggregate(active_entries, null_amount, add_digital_debit).alias(
            "legacy_amount"
        ),
        element_count(receipts).alias("receipt_count"),
        any_element(receipts, is_online_sale).alias("has_plain_receipt"),
        holds(array_min("splits.interest") < 0).alias("pays_interest"),
    )


def _summarise_digital_debits(
    postings: DataFrame, accounts: DataFrame, lookups: Lookups
) -> DataFrame:
    """Sum debits to digital-currency accounts per operation and validate their tax amounts."""
    is_digital_account = col("code").startswith(DIGITAL_BALANCE_CODE)
    digital_accounts = accounts.where(is_digital_account).select(
        col("account_id").alias("debit_id"), "system_key"
    )
    active_postings = prefilter(
        postings.where(col("is_active") == 1),
        ["debit_id"],
        digital_accounts.select("debit_id"),
    )
    account_tax_kinds = digital_accounts.join(
        lookups.system_accounts, "system_key", "left"
    )
    is_tax_correct = col("tax_debit") == tax_amount(col("amount"), col("system_kind"))
    return (
        salted_join(
            active_postings, account_tax_kinds, ["debit_id"], spread_by="posting_id"
        )
        .groupBy("operation_id")
        .agg(
            F.sum("amount").alias("unified_amount"),
            bool_and(holds(is_tax_correct)).alias("has_right_tax"),
        )
    )
