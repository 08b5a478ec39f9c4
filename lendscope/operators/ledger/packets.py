"""Daily posting summary packets: line aggregation, rebuild planning and staleness checks."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_add, lit, struct, when

from lendscope.functions.nulls import sum_or_zero

# The packet_kind value for posting summaries.
SUMMARY_PACKET = 1

LINE_KEY = ("packet_date", "debit_common_id", "credit_common_id", "detail_id")
LINE_AMOUNTS = ("amount", "amount_currency", "tax_debit", "tax_credit")


def line_totals() -> list[Column]:
    """Return a sum expression for each line amount. A sum is null if all its inputs are null."""
    return [F.sum(name).alias(name) for name in LINE_AMOUNTS]


def summarise_postings(exported_postings: DataFrame) -> DataFrame:
    """Aggregate the output of ``get_exported_postings`` by day, summary account pair and detail."""
    return (
        exported_postings.withColumnRenamed("posting_date", "packet_date")
        .groupBy(*LINE_KEY)
        .agg(
            count("*").alias("posting_count"),
            *line_totals(),
            F.max("entered_at").alias("last_entered_at"),
        )
    )


def plan_packet_days(
    headers: DataFrame, first_day: date, last_day: date, *, full: bool = False
) -> DataFrame:
    """Return each day in the range with its ``outcome``: create, keep or rebuild.

    Only packets explicitly marked valid are kept. If ``full`` is set, all existing ones are rebuilt.
    """
    day_count = max((last_day - first_day).days + 1, 0)
    calendar = headers.sparkSession.range(0, day_count, numPartitions=1).select(
        date_add(lit(first_day), col("id").cast("int")).alias("packet_date")
    )
    is_reusable = lit(not full) & (col("invalid") == 0)
    existing_packets = headers.where(col("packet_kind") == SUMMARY_PACKET).select(
        "packet_date", when(is_reusable, "keep").otherwise("rebuild").alias("outcome")
    )
    return calendar.join(existing_packets, "packet_date", "left").fillna(
        "create", "outcome"
    )


def find_stale_packets(headers: DataFrame, postings: DataFrame) -> DataFrame:
    """Find packets marked valid for days that have late-arriving active postings.

    A posting is late if it was entered after its posting date.
    """
    is_late = col("entered_at").cast("date") > col("posting_date")
    late_totals = (
        postings.where((col("is_active") == 1) & is_late)
        .groupBy(col("posting_date").alias("packet_date"))
        .agg(
            count("*").alias("late_count"),
            sum_or_zero("amount").alias("late_amount"),
            F.max("entered_at").alias("last_entered_at"),
        )
    )
    valid_packets = headers.where(
        (col("packet_kind") == SUMMARY_PACKET) & (col("invalid") == 0)
    )
    return valid_packets.join(late_totals, "packet_date").select(
        "packet_key",
        "packet_date",
        "excel_done",
        "late_count",
        "late_amount",
        "last_entered_at",
    )


def compare_lines(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Count added, removed or changed lines per day, and sum the stored and current amounts."""
    stored, current = (
        lines.select(*LINE_KEY, struct(*LINE_AMOUNTS).alias(side))
        for side, lines in (("stored", stored), ("current", current))
    )
    return (
        stored.unionByName(current, allowMissingColumns=True)
        .groupBy(*LINE_KEY)
        .agg(F.max("stored").alias("stored"), F.max("current").alias("current"))
        .groupBy("packet_date")
        .agg(
            count_if(~col("stored").eqNullSafe(col("current"))).alias("changed_lines"),
            sum_or_zero("stored.amount").alias("stored_amount"),
            sum_or_zero("current.amount").alias("current_amount"),
        )
    )
