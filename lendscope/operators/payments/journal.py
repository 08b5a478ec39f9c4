"""Journal codes and table schema mappings for gateway payments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from lendscope.functions.nulls import MONEY, or_zero

# Values of op_type.
REPAYMENT = 2
CHARGE = 3

# Values of subtype.
CASHLESS = 2
GATEWAY_FEE = 36

# Split type for a regular repayment.
REPAYMENT_SPLIT = 2

# Cash register used for cashless payments, and its entry type for interest.
ONLINE_REGISTER = 1
INTEREST_ENTRY = 1


def to_postings(entries: DataFrame) -> DataFrame:
    """Convert booking entries to the ``postings`` schema."""
    return entries.select(
        "posting_id",
        "operation_id",
        col("received_at").cast("date").alias("posting_date"),
        col("received_at").alias("entered_at"),
        lit(1).alias("is_active"),
        "debit_id",
        "credit_id",
        lit(None).cast("bigint").alias("detail_id"),
        "amount",
        lit(None).cast(MONEY).alias("amount_currency"),
        "tax_debit",
        "tax_credit",
    )


def to_operations(entries: DataFrame) -> DataFrame:
    """Aggregate booking entries into the ``operations`` schema, including splits and receipts."""

    def build_struct(**fields: Column | str | int) -> Column:
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    def sum_amount_if(condition: Column) -> Column:
        return or_zero(F.sum(when(condition, col("amount")))).cast(MONEY)

    def array_if(condition: Column, element: Column) -> Column:
        return when(condition, array(element)).otherwise(array())

    principal, interest = (
        sum_amount_if(col("purpose") == name) for name in ("principal", "interest")
    )
    split = build_struct(
        split_type=REPAYMENT_SPLIT,
        due=lit(None).cast("date"),
        principal=-principal,
        interest=-interest,
        member_no=0,
        is_active=1,
    )
    legacy_posting = struct(
        "debit_key",
        "credit_key",
        "amount",
        "currency",
        col("purpose").alias("detail"),
        lit(1).alias("is_active"),
    )
    receipt_amount = sum_amount_if(col("on_receipt"))
    receipt = build_struct(
        receipt_no=1,
        register_kind=ONLINE_REGISTER,
        is_return=0,
        is_correction=0,
        status=0,
        is_deleted=0,
        entries=array(build_struct(entry_type=INTEREST_ENTRY, amount=receipt_amount)),
    )
    is_root = col("parent_id").isNull()
    operation_cols = [
        "operation_id",
        "parent_id",
        "message_id",
        "loan_id",
        "received_at",
    ]
    return (
        entries.groupBy(*operation_cols, "op_type", "subtype", "account_kind")
        .agg(
            F.max(when(is_root, col("debit_key"))).alias("legacy_id"),
            F.max(when(is_root, col("debit_id"))).alias("account_id"),
            array_if(principal + interest > 0, split).alias("splits"),
            sort_array(collect_list(legacy_posting)).alias("legacy_postings"),
            array_if(receipt_amount > 0, receipt).alias("receipts"),
        )
        .select(
            "operation_id",
            "parent_id",
            when(is_root, col("message_id")).alias("message_id"),
            "loan_id",
            col("received_at").cast("date").alias("op_date"),
            "op_type",
            "subtype",
            lit(0).alias("is_deleted"),
            when(is_root, "Repayment").otherwise("Gateway fee").alias("memo"),
            "account_kind",
            "legacy_id",
            "account_id",
            "splits",
            "legacy_postings",
            "receipts",
        )
    )
