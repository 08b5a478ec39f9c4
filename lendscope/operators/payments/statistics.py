"""Payment statistics: amount percentiles, method adoption, hourly totals and waived fees."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    make_dt_interval,
    struct,
    trunc,
    when,
)

from lendscope.functions.nulls import holds, sum_or_zero
from lendscope.functions.payloads import payment_method
from lendscope.functions.sketches import distinct_sketch
from lendscope.operators.payments.messages import (
    PROCESSED,
    is_digital,
    deduplicate_messages,
    filter_processed_payments,
)
from lendscope.operators.payments.routing import STANDARD_ROUTING, RoutingRules
from lendscope.plans.lineage import materialize
from lendscope.plans.ordering import running_total_by_ranges
from lendscope.plans.skew import find_hot_keys, salted_join

PERCENTILES = (50, 90, 99)


def method_column() -> Column:
    return payment_method(col("payload")).alias("method")


def _month_start() -> Column:
    return trunc(col("received_at").cast("date"), "month").alias("month_start")


def compute_amount_quantiles(messages: DataFrame) -> DataFrame:
    """Compute exact percentiles of processed payment amounts per gateway and method.

    Payments are first counted per distinct amount. Cumulative counts are then computed over range
    partitions, so even a heavily skewed gateway is distributed across many tasks.
    """
    payments = filter_processed_payments(messages).where(col("amount").isNotNull())
    amount_counts = materialize(
        deduplicate_messages(
            payments, struct("gateway", method_column()).alias("channel"), "amount"
        )
        .groupBy("channel", "amount")
        .count()
    )
    channel_counts = amount_counts.groupBy("channel").agg(
        F.sum("count").alias("payments")
    )
    cumulative_counts = running_total_by_ranges(
        amount_counts, ["channel"], ["amount"], col("count"), "up_to"
    )

    def percentile(percent: int) -> Column:
        meets_threshold = 100 * col("up_to") >= percent * col("payments")
        return F.min(when(meets_threshold, col("amount"))).alias(f"p{percent}")

    return (
        salted_join(cumulative_counts, channel_counts, ["channel"], spread_by="amount")
        .groupBy("channel.gateway", "channel.method", "payments")
        .agg(*map(percentile, PERCENTILES))
    )


def estimate_method_adoption(messages: DataFrame, loans: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct paying clients per payment method.

    The cumulative estimate merges the monthly HyperLogLog sketches, so payments are read only once.
    """
    cumulative_window = Window.partitionBy("method").orderBy("month_start")
    payments = deduplicate_messages(
        filter_processed_payments(messages), "loan_id", method_column()
    )
    loans_with_client = loans.where(col("client_id").isNotNull())
    hot_keys = find_hot_keys(messages, ["loan_id"])
    return (
        salted_join(
            payments,
            loans_with_client,
            ["loan_id"],
            spread_by="message_id",
            hot=hot_keys,
        )
        .groupBy("method", _month_start())
        .agg(
            count("*").alias("payments"), distinct_sketch("client_id").alias("clients")
        )
        .select(
            "method",
            "month_start",
            "payments",
            hll_sketch_estimate("clients").alias("clients_month"),
            hll_sketch_estimate(hll_union_agg("clients").over(cumulative_window)).alias(
                "clients_to_date"
            ),
        )
    )


def compute_hourly_totals(payments: DataFrame) -> DataFrame:
    """Count and sum payments by hour, gateway and method.

    The input must be deduplicated and include a ``method`` column.
    """
    midnight = col("received_at").cast("date").cast("timestamp_ntz")
    # Avoid date_trunc: it converts via the session time zone and shifts an hour at DST transitions.
    hour_start = midnight + make_dt_interval(hours=hour("received_at"))
    return payments.groupBy(hour_start.alias("hour_start"), "gateway", "method").agg(
        count("*").alias("payments"),
        count_if(~holds(col("status") == PROCESSED)).alias("unprocessed"),
        sum_or_zero("amount").alias("amount"),
    )


def summarize_waived_fees(
    messages: DataFrame, rules: RoutingRules = STANDARD_ROUTING
) -> DataFrame:
    """Summarise waived fees (those reported on digital payments) per gateway and month."""
    digital_payments = filter_processed_payments(messages).where(is_digital())
    return (
        deduplicate_messages(
            digital_payments, "gateway", "amount", rules.reported_fee().alias("fee")
        )
        .groupBy("gateway", _month_start())
        .agg(
            count("*").alias("payments"),
            sum_or_zero("amount").alias("amount"),
            count_if(col("fee") != 0).alias("with_fee"),
            count_if(col("fee").isNull()).alias("unreadable"),
            sum_or_zero("fee").alias("waived_fee"),
        )
    )
