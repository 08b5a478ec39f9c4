"""Maintain the daily ledger packets consumed by the accounting system."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from lendscope.functions.nulls import holds, money_or_zero, or_zero
from lendscope.operators.ledger.export_rules import get_exported_postings
from lendscope.operators.ledger.packets import (
    SUMMARY_PACKET,
    compare_lines,
    plan_packet_days,
    summarise_postings,
)
from lendscope.operators.lookups import Lookups
from lendscope.plans.lineage import materialize_counting
from lendscope.sinks.stored import StoredTable
from lendscope.sources.literals import create_literal_df

HEADER_SCHEMA = (
    "packet_date date, packet_kind int, invalid int, excel_done int, user_no int"
)
LINE_SCHEMA = """
    packet_date date, debit_common_id bigint, credit_common_id bigint, detail_id bigint,
    amount decimal(28,2), amount_currency decimal(28,2), tax_debit decimal(28,2),
    tax_credit decimal(28,2)
"""


class LedgerPackets:
    """Storage for packet headers of all kinds and for summary packet lines, partitioned by date."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.headers = StoredTable(
            spark, f"{output}/headers", HEADER_SCHEMA, col("packet_kind")
        )
        self.lines = StoredTable(
            spark, f"{output}/lines", LINE_SCHEMA, col("packet_date")
        )

    def refresh(
        self,
        postings: DataFrame,
        accounts: DataFrame,
        lookups: Lookups,
        start_date: date,
        end_date: date,
        user_no: int,
        *,
        full: bool = False,
    ) -> DataFrame:
        """Build missing and invalid packets, or all if ``full``, and return each day's ``outcome``.

        Only postings for the affected days are read. Lines are committed atomically before their
        headers, so a valid header never has partial lines and a rerun completes an interrupted run.
        """
        headers = self.headers.read([SUMMARY_PACKET])
        # Safe to collect: the plan has one row per day in the range.
        plan = plan_packet_days(headers, start_date, end_date, full=full).collect()
        if refresh_days := sorted({day for day, outcome in plan if outcome != "keep"}):
            selected_postings = postings.where(col("posting_date").isin(refresh_days))
            exported_postings = get_exported_postings(
                selected_postings, accounts, lookups
            )
            self.lines.replace(summarise_postings(exported_postings), refresh_days)
            new_headers = [(day, SUMMARY_PACKET, 0, 0, user_no) for day in refresh_days]
            unchanged_headers = headers.where(
                ~holds(col("packet_date").isin(refresh_days))
            )
            self.headers.replace(
                unchanged_headers.unionByName(
                    create_literal_df(self.spark, new_headers, HEADER_SCHEMA)
                ),
                [SUMMARY_PACKET],
            )
        return create_literal_df(self.spark, plan, "packet_date date, outcome string")

    def invalidate(self, days: DataFrame) -> None:
        """Invalidate the summary packet for each ``packet_date`` so the next refresh rebuilds it."""
        invalid_flags = days.select("packet_date", lit(1).alias("mark")).distinct()
        headers_with_flags = self.headers.read([SUMMARY_PACKET]).join(
            invalid_flags, "packet_date", "left"
        )
        self.headers.replace(
            headers_with_flags.withColumn("invalid", coalesce("mark", "invalid")),
            [SUMMARY_PACKET],
        )

    def invalidate_changed(
        self,
        postings: DataFrame,
        accounts: DataFrame,
        lookups: Lookups,
        start_date: date,
        end_date: date,
    ) -> DataFrame:
        """Invalidate valid packets in the date range whose lines no longer match the postings.

        Returns the updated state of each summary header in the range, with its ``old_invalid`` and
        ``marked`` flags and its line differences. Nothing is written if no packet is invalidated.
        """
        in_range = col("packet_date").between(start_date, end_date)
        original_headers = self.headers.read([SUMMARY_PACKET]).where(in_range)
        # Safe to collect: there is at most one header per day in the range.
        days = [day for (day,) in original_headers.select("packet_date").collect()]
        selected_postings = postings.where(col("posting_date").isin(days))
        current_lines = summarise_postings(
            get_exported_postings(selected_postings, accounts, lookups)
        )
        changes = compare_lines(self.lines.read(days), current_lines)
        check_results, (stale_count,) = materialize_counting(
            original_headers.join(changes, "packet_date", "left").select(
                "packet_date",
                col("invalid").alias("old_invalid"),
                holds((col("invalid") == 0) & (col("changed_lines") > 0)).alias(
                    "marked"
                ),
                or_zero("changed_lines").alias("changed_lines"),
                *(
                    money_or_zero(name).alias(name)
                    for name in ("stored_amount", "current_amount")
                ),
            ),
            col("marked"),
        )
        if stale_count:
            self.invalidate(check_results.where("marked"))
        return check_results.join(
            self.headers.read([SUMMARY_PACKET]), "packet_date"
        ).select(
            "packet_date",
            "old_invalid",
            "invalid",
            "marked",
            "excel_done",
            *changes.columns[1:],
        )

    def overview(self) -> DataFrame:
        """Return each stored summary packet header with its line count and total amount."""
        lines_by_date = self.lines.read().groupBy("packet_date")
        return (
            self.headers.read([SUMMARY_PACKET])
            .drop("packet_kind")
            .join(
                lines_by_date.agg(
                    count("*").alias("line_count"), F.sum("amount").alias("amount")
                ),
                "packet_date",
                "left",
            )
            .withColumns(
                {"line_count": or_zero("line_count"), "amount": money_or_zero("amount")}
            )
        )
