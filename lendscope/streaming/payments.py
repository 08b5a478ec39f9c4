"""Streaming jobs over the payment gateway feed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from lendscope.operators.lookups import Lookups
from lendscope.operators.payments.messages import (
    is_accepted,
    deduplicate_messages,
    filter_payments,
)
from lendscope.operators.payments.routing import (
    STANDARD_ROUTING,
    RoutingRules,
    decide_routes,
)
from lendscope.operators.payments.statistics import compute_hourly_totals, method_column
from lendscope.plans.lineage import cached
from lendscope.plans.sizing import broadcast_if_small
from lendscope.sinks.stored import (
    NULL_PARTITION,
    StoredTable,
    partition_by_id_range,
    partition_by_month,
)
from lendscope.sources.tables import TableFolder
from lendscope.streaming.base import StreamingJob

MESSAGE_SCHEMA = "message_id bigint, received_at timestamp_ntz"
ROUTE_SCHEMA = f"""
    {MESSAGE_SCHEMA}, transaction_id string, status int, gateway string, loan_id bigint,
    amount decimal(18,2), outcome string, is_digital boolean, debit_key string,
    fee decimal(18,2), account_kind int
"""
HOURLY_SCHEMA = """
    hour_start timestamp_ntz, gateway string, method string, payments bigint, unprocessed bigint,
    amount decimal(28,2)
"""
PROGRESS_SCHEMA = f"""
    {MESSAGE_SCHEMA}, posting_count bigint, booked_at timestamp_ntz, operation_id bigint
"""


class PaymentRoutingStream(StreamingJob):
    """Routes each payment once and quarantines unroutable payments with their payloads."""

    def __init__(
        self, tables: TableFolder, output: str, rules: RoutingRules = STANDARD_ROUTING
    ):
        super().__init__(tables, output)
        self.rules = rules
        month = partition_by_month("received_at")
        self.routed = StoredTable(self.spark, f"{output}/routed", ROUTE_SCHEMA, month)
        self.set_aside = StoredTable(
            self.spark, f"{output}/set_aside", f"{ROUTE_SCHEMA}, payload string", month
        )

    def feed(self) -> DataFrame:
        return filter_payments(self.tables.stream("gateway_messages"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lookups = Lookups(self.tables.read("lookups"))
        loans = self.tables.read("loans")
        is_routed = col("outcome") == "routed"
        # Updated lookups may route a duplicate differently, so deduplicate against both tables.
        new_df = decide_routes(batch_df, lookups, loans, self.rules)
        for table in (self.routed, self.set_aside):
            new_df = table.without_stored(new_df, ["message_id"], within=batch_df)
        with cached(new_df) as decisions_df:
            self.routed.append(decisions_df.where(is_routed))
            payloads_df = batch_df.select("message_id", "payload").dropDuplicates(
                ["message_id"]
            )
            self.set_aside.append(
                decisions_df.where(~is_routed).join(payloads_df, "message_id")
            )

    def result(self) -> DataFrame:
        combined_df = self.routed.read().unionByName(
            self.set_aside.read().drop("payload")
        )
        return combined_df.select(
            "message_id", "outcome", "debit_key", "fee", "account_kind"
        )


class GatewayHourlyStream(StreamingJob):
    """Maintains deduplicated payment counts and amounts per hour, gateway and method."""

    def __init__(self, tables: TableFolder, output: str):
        super().__init__(tables, output)
        self.totals = StoredTable(
            self.spark,
            f"{output}/totals",
            HOURLY_SCHEMA,
            partition_by_month("hour_start"),
            combine=_aggregate_hourly_totals,
        )
        self.seen = StoredTable(
            self.spark,
            f"{output}/seen",
            MESSAGE_SCHEMA,
            partition_by_month("received_at"),
        )

    def feed(self) -> DataFrame:
        return filter_payments(self.tables.stream("gateway_messages")).select(
            "message_id", "received_at", "gateway", method_column(), "status", "amount"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        unique_df = deduplicate_messages(
            batch_df, "gateway", "method", "status", "amount"
        )
        with cached(
            self.seen.without_stored(unique_df, ["message_id"], within=batch_df)
        ) as new_df:
            # Write totals first: if the job stops between writes, replay skips them by batch ID.
            self.totals.append(compute_hourly_totals(new_df), batch_id)
            self.seen.append(new_df)

    def result(self) -> DataFrame:
        return self.totals.read()


class PaymentBookingStream(StreamingJob):
    """Matches payments to their postings, regardless of arrival order or delay.

    Both feeds are merged into one row per message, which buffers early postings until their
    payment arrives. Postings whose operation is not yet in the journal are buffered by operation
    ID. The result includes them as soon as that operation arrives, and the next micro-batch merges
    them into the message's row.
    """

    def __init__(
        self,
        tables: TableFolder,
        output: str,
        max_delay: timedelta = timedelta(hours=1),
    ):
        super().__init__(tables, output)
        self.allowed = max_delay
        self.progress = StoredTable(
            self.spark,
            f"{output}/progress",
            PROGRESS_SCHEMA,
            partition_by_id_range("message_id"),
            combine=_combine_progress,
        )

    def feed(self) -> DataFrame:
        payments = filter_payments(self.tables.stream("gateway_messages")).where(
            is_accepted()
        )
        postings = self.tables.stream("postings").where(col("is_active") == 1)
        return payments.select("message_id", "received_at").unionByName(
            postings.select("operation_id", "entered_at"), allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        received_df = batch_df.where(col("message_id").isNotNull()).select(
            "message_id", "received_at", lit(0).alias("posting_count")
        )
        min_id, max_id = batch_df.agg(
            F.min("operation_id"), F.max("operation_id")
        ).first()
        in_id_range = col("operation_id").between(min_id, max_id)
        counts_df = batch_df.groupBy("operation_id").agg(
            count("*").alias("posting_count"), F.min("entered_at").alias("booked_at")
        )
        booked_df = _attribute_counts_to_messages(
            counts_df, self.tables.read("operations").where(in_id_range)
        )
        updates_df = received_df.unionByName(
            booked_df.union(self._waiting()), allowMissingColumns=True
        )
        self.progress.append(updates_df, batch_id, emptying=[NULL_PARTITION])

    def result(self) -> DataFrame:
        booked_at = col("booked_at")
        timeliness = (
            when(booked_at.isNull(), "unbooked")
            .when(booked_at <= col("received_at") + lit(self.allowed), "on_time")
            .otherwise("late")
        )
        is_received = col("received_at").isNotNull()
        stored_df = self.progress.read().where(is_received)
        combined_df = stored_df.unionByName(self._waiting(), allowMissingColumns=True)
        received_df = (
            _combine_progress(combined_df).where(is_received).drop("operation_id")
        )
        return received_df.withColumn("timeliness", timeliness)

    def _waiting(self) -> DataFrame:
        """Return buffered posting counts, resolving any message IDs now in the journal."""
        counts_df = self.progress.read([NULL_PARTITION])
        pending_ids = broadcast_if_small(counts_df.select("operation_id"))
        journal_df = self.tables.read("operations").join(
            pending_ids, "operation_id", "left_semi"
        )
        return _attribute_counts_to_messages(counts_df, journal_df)


def _aggregate_hourly_totals(totals: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("payments", "unprocessed", "amount"))
    return totals.groupBy("hour_start", "gateway", "method").agg(*sums)


def _attribute_counts_to_messages(
    counts_df: DataFrame, operations: DataFrame
) -> DataFrame:
    """Key posting counts by ``message_id``, or by ``operation_id`` if not yet in the journal."""
    journal_df = operations.select(
        "operation_id", "message_id", lit(True).alias("is_known")
    )
    pending_id = when(col("is_known").isNull(), col("operation_id")).alias(
        "operation_id"
    )
    return (
        counts_df.where(col("operation_id").isNotNull())
        .select("operation_id", "posting_count", "booked_at")
        .join(journal_df, "operation_id", "left")
        .select("message_id", pending_id, "posting_count", "booked_at")
        .dropna(how="all", subset=["message_id", "operation_id"])
    )


def _combine_progress(rows: DataFrame) -> DataFrame:
    return rows.groupBy("message_id", "operation_id").agg(
        F.max("received_at").alias("received_at"),
        F.sum("posting_count").alias("posting_count"),
        F.min("booked_at").alias("booked_at"),
    )
