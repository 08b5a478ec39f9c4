"""Gateway message codes, filters, deduplication and duplicate transaction detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, min_by, sort_array, struct

from lendscope.functions.nulls import holds, money_or_zero, or_zero
from lendscope.functions.payloads import (
    FEE_FIELD,
    METHOD_FIELD,
    payload_field,
    payment_method,
)
from lendscope.plans.skew import find_hot_keys, salted_join

# Message status codes.
WAITING = 0
PROCESSED = 1

# Digital currency is only available as a payment method in the home country.
HOME_COUNTRY = "RU"
DIGITAL_METHOD = "cr"


def filter_payments(messages: DataFrame) -> DataFrame:
    """Return payment requests, excluding check requests."""
    return messages.where(col("request") == "pay")


def filter_processed_payments(messages: DataFrame) -> DataFrame:
    return filter_payments(messages).where(col("status") == PROCESSED)


def is_accepted() -> Column:
    """Return whether a message is processed or awaiting processing."""
    return holds(col("status").isin(WAITING, PROCESSED))


def is_digital() -> Column:
    is_home_country = col("country") == HOME_COUNTRY
    return holds(is_home_country & (payment_method(col("payload")) == DIGITAL_METHOD))


def deduplicate_messages(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per message with ``message_id``, ``received_at`` and the given columns.

    Duplicates are identical, so a distinct over the projection removes them. This keeps payloads
    out of the shuffle and lets map-side aggregation reduce heavily duplicated messages.
    """
    return messages.select("message_id", "received_at", *columns).distinct()


def extract_message_fields(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and extract the raw payment method and fee from each payload."""
    return deduplicate_messages(
        messages,
        "transaction_id",
        "request",
        "status",
        "gateway",
        "loan_id",
        "amount",
        payload_field(col("payload"), METHOD_FIELD).alias("method"),
        payload_field(col("payload"), FEE_FIELD).alias("fee_text"),
    ).drop("received_at")


def find_duplicate_transactions(messages: DataFrame) -> DataFrame:
    """Find gateway transactions processed under multiple message IDs, and the amount overpaid."""
    transaction_key = ["gateway", "transaction_id"]
    arrival_order = struct("received_at", "message_id")
    first_amount = min_by("amount", arrival_order)
    payments = filter_processed_payments(messages).dropna(subset=transaction_key)
    duplicate_keys = (
        payments.groupBy(*transaction_key)
        .agg((F.min("message_id") < F.max("message_id")).alias("is_repeated"))
        .where("is_repeated")
    )
    duplicate_payments = salted_join(
        deduplicate_messages(payments, *transaction_key, "amount"),
        duplicate_keys,
        transaction_key,
        "left_semi",
        spread_by="message_id",
        hot=find_hot_keys(payments, transaction_key),
    )
    return duplicate_payments.groupBy(*transaction_key).agg(
        sort_array(collect_list(arrival_order))["message_id"].alias("message_ids"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        money_or_zero(F.sum("amount") - or_zero(first_amount)).alias("excess_amount"),
    )
