"""Streaming job that incrementally updates daily ledger summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lendscope.operators.ledger.export_rules import get_exported_postings
from lendscope.operators.ledger.packets import LINE_KEY, line_totals, summarise_postings
from lendscope.operators.lookups import Lookups
from lendscope.sinks.stored import StoredTable
from lendscope.sources.tables import TableFolder
from lendscope.streaming.base import StreamingJob

LINE_SCHEMA = """
    packet_date date, debit_common_id bigint, credit_common_id bigint, detail_id bigint,
    posting_count bigint, amount decimal(28,2), amount_currency decimal(28,2),
    tax_debit decimal(28,2), tax_credit decimal(28,2), last_entered_at timestamp_ntz
"""


class LedgerSummaryStream(StreamingJob):
    """Aggregates exported postings into daily summary lines, however late they are entered."""

    def __init__(self, tables: TableFolder, output: str):
        super().__init__(tables, output)
        self.lines = StoredTable(
            self.spark,
            f"{output}/lines",
            LINE_SCHEMA,
            col("packet_date"),
            combine=_aggregate_lines,
        )

    def feed(self) -> DataFrame:
        postings = self.tables.stream("postings").drop("operation_id")
        return postings.where(col("posting_date").isNotNull())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lookups = Lookups(self.tables.read("lookups"))
        exported_df = get_exported_postings(
            batch_df, self.tables.read("accounts"), lookups
        )
        self.lines.append(summarise_postings(exported_df), batch_id)

    def result(self) -> DataFrame:
        return self.lines.read()


def _aggregate_lines(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*LINE_KEY).agg(
        F.sum("posting_count").alias("posting_count"),
        *line_totals(),
        F.max("last_entered_at").alias("last_entered_at"),
    )
