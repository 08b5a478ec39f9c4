"""Streaming jobs over the CDC feed of client contacts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lendscope.jobs.bureau_queue import BureauQueue
from lendscope.operators.bureau.contacts import (
    last_changes,
    get_mobile_number_changes,
    get_current_contacts,
)
from lendscope.operators.bureau.events import get_contact_event_type
from lendscope.operators.lookups import Lookups
from lendscope.sinks.stored import StoredTable, partition_by_id_range
from lendscope.sources.schemas import SCHEMAS
from lendscope.sources.tables import TableFolder
from lendscope.streaming.base import StreamingJob


class BureauEventStream(StreamingJob):
    """Queues one bureau event per reported record and day on which a main mobile number changes."""

    def __init__(self, tables: TableFolder, output: str):
        super().__init__(tables, output)
        self.event_type = get_contact_event_type(Lookups(tables.read("lookups")))
        self.queue = BureauQueue(self.spark, output)

    def feed(self) -> DataFrame:
        return get_mobile_number_changes(self.tables.stream("contact_changes"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.queue.add_contact_events(
            batch_df, self.tables.read("participants"), self.event_type
        )

    def result(self) -> DataFrame:
        new_events_df = self.queue.events.read().where(col("is_new"))
        return new_events_df.select("record_id", "event_date", "event_type", "status")


class ContactStateStream(StreamingJob):
    """Maintains the latest change for each contact, including deletes."""

    def __init__(self, tables: TableFolder, output: str):
        super().__init__(tables, output)
        # Changes are spread across the whole table, so compact partitions only periodically.
        self.contacts = StoredTable(
            self.spark,
            f"{output}/contacts",
            SCHEMAS["contact_changes"],
            partition_by_id_range("contact_id"),
            combine=last_changes,
            max_runs=16,
        )

    def feed(self) -> DataFrame:
        return self.tables.stream("contact_changes")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.contacts.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return get_current_contacts(self.contacts.read())
