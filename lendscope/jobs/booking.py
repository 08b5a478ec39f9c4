"""Publish booked gateway payments for loading into the journal."""

from lendscope.operators.payments.booking import Booking
from lendscope.operators.payments.journal import to_operations, to_postings
from lendscope.sinks.runs import new_run, write_all, write_parquet


def publish_booking(booking: Booking, output: str) -> Booking:
    """Publish ``entries``, the derived ``operations`` and ``postings``, and ``held`` payments.

    Returns the stored booking.
    """
    spark = booking.entries.sparkSession
    with new_run(spark, output) as run:
        entries = write_parquet(booking.entries, f"{run.path}/entries")
        journal_tables = {
            "operations": to_operations(entries),
            "postings": to_postings(entries),
        }
        stored_tables = write_all(
            spark, {**journal_tables, "held": booking.held}, run.path
        )
        return Booking(entries, stored_tables["held"])
