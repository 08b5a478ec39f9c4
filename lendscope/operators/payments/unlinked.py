"""Match payments to repayments that were booked without a link between them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, coalesce, col, lit, unix_date, when

from lendscope.functions.lists import select_struct_fields
from lendscope.functions.nulls import MONEY, MONEY_TOTAL, holds, or_zero
from lendscope.operators.payments.journal import REPAYMENT
from lendscope.operators.payments.messages import (
    deduplicate_messages,
    filter_processed_payments,
)
from lendscope.plans.lineage import materialize
from lendscope.plans.matching import match_greedily
from lendscope.plans.skew import find_hot_keys, salted_join


def match_unlinked_payments(
    messages: DataFrame, operations: DataFrame, loans: DataFrame, max_days: int = 3
) -> DataFrame:
    """Match each processed payment that no operation references to its likely repayment.

    A repayment without a message is a candidate if it has the same amount and loan and is dated up
    to ``max_days`` after the payment arrived. Payments are matched greedily in arrival order, each
    to the earliest available candidate. Payments for unknown loans are matched last, by amount
    only. No repayment is matched twice, and no unmatched payment has an available candidate left.
    ``candidates`` counts all candidates, available or not, and so indicates match confidence.
    """
    if max_days < 0:
        raise ValueError("max_days must not be negative")
    payments = materialize(_find_unlinked_payments(messages, operations, loans))
    repayments = materialize(_find_unlinked_repayments(operations))

    def match_payments(
        condition: Column, candidates: DataFrame, *join_keys: str
    ) -> DataFrame:
        return match_greedily(
            payments.where(condition), candidates, join_keys, ["received_at"], max_days
        )

    has_loan = col("has_loan")
    initial_candidates = repayments.withColumn("is_free", lit(True))
    loan_matches = materialize(
        match_payments(has_loan, initial_candidates, "amount", "loan_id")
    )
    fallback_candidates = repayments.join(
        loan_matches.select("offer_id", "request_id"), "offer_id", "left"
    )
    fallback_candidates = fallback_candidates.withColumn(
        "is_free", col("request_id").isNull()
    ).drop("request_id")
    amount_matches = match_payments(
        ~has_loan, materialize(fallback_candidates), "amount"
    )
    return payments.join(
        loan_matches.union(amount_matches), "request_id", "left"
    ).select(
        col("request_id").alias("message_id"),
        "loan_id",
        col("amount").cast(MONEY),
        or_zero("candidates").alias("candidates"),
        col("offer_id").alias("operation_id"),
        "days_later",
    )


def _find_unlinked_payments(
    messages: DataFrame, operations: DataFrame, loans: DataFrame
) -> DataFrame:
    linked_message_ids = operations.select("message_id").distinct()
    payments = deduplicate_messages(
        filter_processed_payments(messages), "loan_id", "amount"
    )
    return salted_join(
        payments.join(linked_message_ids, "message_id", "left_anti"),
        loans.select("loan_id", lit(True).alias("has_loan")),
        ["loan_id"],
        "left",
        spread_by="message_id",
        hot=find_hot_keys(messages, ["loan_id"]),
    ).select(
        col("message_id").alias("request_id"),
        "received_at",
        unix_date(col("received_at").cast("date")).alias("day"),
        "loan_id",
        col("amount").cast(MONEY_TOTAL),
        holds(col("has_loan")).alias("has_loan"),
    )


def _find_unlinked_repayments(operations: DataFrame) -> DataFrame:
    """Return non-deleted repayments that have no message id.

    The amount is the sum of the active legacy postings that debit the receiving account.
    """

    def add_receipt_amount(total: Column, posting: Column) -> Column:
        is_receipt = (posting["is_active"] == 1) & (
            posting["debit_key"] == col("legacy_id")
        )
        new_total = when(is_receipt, or_zero(total) + posting["amount"])
        return coalesce(new_total.cast(MONEY_TOTAL), total)

    postings = select_struct_fields(
        "legacy_postings", "is_active", "debit_key", "amount"
    )
    is_active_repayment = (col("op_type") == REPAYMENT) & (col("is_deleted") == 0)
    return operations.where(is_active_repayment & col("message_id").isNull()).select(
        col("operation_id").alias("offer_id"),
        unix_date("op_date").alias("day"),
        "loan_id",
        aggregate(postings, lit(None).cast(MONEY_TOTAL), add_receipt_amount).alias(
            "amount"
        ),
    )
