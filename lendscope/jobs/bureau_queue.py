"""Maintain the persistent queue of credit-bureau events and publish packets built from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lendscope.operators.bureau.contacts import get_mobile_number_changes
from lendscope.operators.bureau.events import (
    EVENT_KEY,
    build_due_events,
    get_queued_events,
)
from lendscope.operators.bureau.packets import build_packet_headers
from lendscope.sinks.runs import new_run, write_parquet
from lendscope.sinks.stored import StoredTable, partition_by_month

QUEUE_SCHEMA = (
    "record_id bigint, event_type int, event_date date, status int, is_new boolean"
)


class BureauQueue:
    """Event queue partitioned by month. ``is_new`` is false for events from the initial load."""

    def __init__(self, spark: SparkSession, output: str):
        self.events = StoredTable(
            spark, f"{output}/queue", QUEUE_SCHEMA, partition_by_month("event_date")
        )

    def add_contact_events(
        self, changes: DataFrame, participants: DataFrame, event_type: int | None
    ) -> None:
        """Enqueue the events triggered by contact changes. Replaying a change is idempotent.

        Whichever job runs first seeds the queue with the records' existing events.
        """
        if not self.events.exists():
            self.events.append(
                get_queued_events(participants).withColumn("is_new", lit(False))
            )
        mobile_changes = get_mobile_number_changes(changes)
        due_events = build_due_events(
            mobile_changes, participants, event_type
        ).withColumn("is_new", lit(True))
        event_dates = mobile_changes.select(col("changed_at").alias("event_date"))
        self.events.append(
            self.events.without_stored(due_events, EVENT_KEY, within=event_dates)
        )


def publish_packets(packet_events: DataFrame, output: str) -> DataFrame:
    """Publish assembled ``events`` and their ``packets`` headers, and return the stored events."""
    with new_run(packet_events.sparkSession, output) as run:
        stored_events = write_parquet(packet_events, f"{run.path}/events")
        write_parquet(build_packet_headers(stored_events), f"{run.path}/packets")
        return stored_events
