"""Entry points for contact changes and credit-bureau events."""

from pyspark.sql import DataFrame, SparkSession

from lendscope.jobs.bureau_queue import BureauQueue, publish_packets
from lendscope.operators.bureau import contacts, events
from lendscope.operators.bureau.packets import assemble_packets
from lendscope.queries.inputs import read_lookups
from lendscope.sources.scratch import create_scratch_folder
from lendscope.sources.tables import TableFolder, read_tables
from lendscope.streaming.bureau import BureauEventStream, ContactStateStream


def bureau_event_queue(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Queue an event for every reported loan of a client whose main mobile number changed."""
    changes, participants = read_tables(
        spark, data_dir, "contact_changes", "participants"
    )
    event_type = events.get_contact_event_type(read_lookups(spark, data_dir))
    queue = BureauQueue(spark, output or create_scratch_folder(spark))
    queue.add_contact_events(changes, participants, event_type)
    return queue.events.read()


def bureau_events_active_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events due for changes to any mobile number, for active loans only."""
    changes, participants, loans = read_tables(
        spark, data_dir, "contact_changes", "participants", "loans"
    )
    return events.build_due_events(
        contacts.get_mobile_number_changes(changes, main_only=False),
        events.get_active_loan_records(participants, loans),
        events.get_contact_event_type(read_lookups(spark, data_dir)),
    ).drop("status")


def bureau_packet_assembly(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    packet_size: int = 500
) -> DataFrame:
    """Publish the queued and newly due events in packets, with current contact details."""
    changes, participants, loans, persons, phones = read_tables(
        spark, data_dir, "contact_changes", "participants", "loans", "persons", "phones"
    )
    lookups = read_lookups(spark, data_dir)
    queued_events = events.get_queued_events(participants)
    due_events = events.build_due_events(
        contacts.get_mobile_number_changes(changes),
        participants,
        events.get_contact_event_type(lookups),
    )
    packets = assemble_packets(
        queued_events.unionByName(due_events.select(*queued_events.columns)),
        participants,
        loans,
        persons,
        contacts.get_current_contacts(contacts.last_changes(changes)),
        phones,
        lookups,
        packet_size,
    )
    packet_cols = ("country", "packet_no", "place", "loan_id", "client_id")
    published = publish_packets(packets, output or create_scratch_folder(spark))
    return published.select(
        *events.EVENT_KEY, *packet_cols, "full_name", "email", "phone_id", "phone_no"
    )


def bureau_event_stream(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Queue events for the available contact changes, at most one per record per day."""
    tables = TableFolder(spark, data_dir)
    return BureauEventStream(tables, output or create_scratch_folder(spark)).catch_up()


def contact_state_stream(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Apply the available contact changes to the current contacts table."""
    tables = TableFolder(spark, data_dir)
    return ContactStateStream(tables, output or create_scratch_folder(spark)).catch_up()
