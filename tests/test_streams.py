"""Tests that streams match their batch results regardless of arrival order, batching and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lendscope.queries.specs import load_spec_sql
from lendscope.sinks.stored import StoredTable
from lendscope.sources.tables import TableFolder
from lendscope.streaming.bureau import BureauEventStream, ContactStateStream
from lendscope.streaming.ledger import LedgerSummaryStream
from lendscope.streaming.payments import (
    GatewayHourlyStream,
    PaymentBookingStream,
    PaymentRoutingStream,
)
from tests.builders import (
    CHART,
    LOOKUPS,
    make_contact_change,
    make_gateway_lookup,
    message,
    posting,
)
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    day,
    index_by_key,
    make_timestamp,
    get_published_path,
    to_records,
)

STREAMS = {
    "bureau_event_stream": BureauEventStream,
    "contact_state_stream": ContactStateStream,
    "ledger_packet_stream": LedgerSummaryStream,
    "payment_routing_stream": PaymentRoutingStream,
    "gateway_hourly_stream": GatewayHourlyStream,
    "payment_booking_stream": PaymentBookingStream,
}
SOURCE_TABLES = ("contact_changes", "postings", "gateway_messages")


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_spec_after_out_of_order_batches_and_restart(
    spark, tables, output, monkeypatch, name
):
    rows = generate_edge_case_tables(seed=2)
    shuffled_rows = {
        table: random.Random(0).sample(rows[table], len(rows[table]))
        for table in SOURCE_TABLES
    }
    folder = tables(
        **rows | {table: shuffled_rows[table][0::3] for table in SOURCE_TABLES}
    )

    def run_stream():
        return STREAMS[name](
            TableFolder(spark, folder, batch_bytes=1), output
        ).catch_up()

    run_stream()
    for table in SOURCE_TABLES:
        append_parquet_file(folder, table, shuffled_rows[table][1::3])
        append_parquet_file(folder, table, shuffled_rows[table][2::3])

    # Simulate a failure after a batch is written to a table but before the checkpoint is committed.
    original_update = StoredTable._update

    def update_then_fail(*args, **kwargs):
        original_update(*args, **kwargs)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(StoredTable, "_update", update_then_fail)
        run_stream()
    assert assert_matches_sql(run_stream(), folder, load_spec_sql(name)).num_rows > 0


def test_late_change_does_not_restore_deleted_contact(spark, tables, output):
    folder = tables(
        contact_changes=[
            make_contact_change(5, op="D"),
            make_contact_change(6, 2, new=20),
        ]
    )
    job = ContactStateStream(TableFolder(spark, folder), output)
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        late_fields = {"changed_at": make_timestamp(-40), "new": 99}
        append_parquet_file(
            folder,
            "contact_changes",
            [
                make_contact_change(7, **late_fields),
                make_contact_change(8, 2, **late_fields),
            ],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert index_by_key(job.result(), "contact_id", "phone_id") == {2: 20}


def test_late_posting_rewrites_only_its_date_partition(spark, tables, output):
    folder = tables(postings=[posting(1, -30), posting(2, 0)], **CHART)
    job = LedgerSummaryStream(TableFolder(spark, folder), output)
    job.catch_up()
    append_parquet_file(
        folder, "postings", [posting(3, -30) | {"entered_at": make_timestamp(5)}]
    )
    assert index_by_key(
        job.catch_up(), "packet_date", "posting_count", "amount", "last_entered_at"
    ) == {
        day(-30): (2, 20, make_timestamp(5)),
        day(0): (1, 10, make_timestamp(0)),
    }
    rewritten_rows = to_records(
        pq.read_table(get_published_path(spark, job.lines.path, "rows"))
    )
    assert [row["packet_date"] for row in rewritten_rows] == [day(-30)]


def test_skipped_payment_keeps_payload_and_is_not_routed_on_redelivery(
    spark, tables, output
):
    unroutable_message = message(1, "made-up payload", gateway="new")
    folder = tables(
        gateway_messages=[unroutable_message, unroutable_message], lookups=LOOKUPS
    )
    job = PaymentRoutingStream(TableFolder(spark, folder), output)
    job.catch_up()
    append_parquet_file(folder, "lookups", [make_gateway_lookup("new")])
    append_parquet_file(
        folder, "gateway_messages", [unroutable_message, message(2, gateway="new")]
    )
    assert index_by_key(job.catch_up(), "message_id", "outcome") == {
        1: "skipped",
        2: "routed",
    }
    assert index_by_key(job.set_aside.read(), "message_id", "payload") == {
        1: "made-up payload"
    }


def test_early_postings_are_counted_after_their_operation_arrives(
    spark, tables, output
):
    def make_posting(posting_id, operation_id, day_offset):
        return posting(posting_id, 0) | {
            "operation_id": operation_id,
            "entered_at": make_timestamp(day_offset),
        }

    folder = tables(
        gateway_messages=[message(1) | {"received_at": make_timestamp(0)}],
        postings=[
            make_posting(1, 7, 0),
            make_posting(2, 7, 1),
            make_posting(3, 8, 0),
            make_posting(4, None, 0),
        ],
    )
    job = PaymentBookingStream(TableFolder(spark, folder), output)

    def run_and_collect_bookings():
        return index_by_key(
            job.catch_up(), "message_id", "posting_count", "booked_at", "timeliness"
        )

    assert run_and_collect_bookings() == {1: (0, None, "unbooked")}
    append_parquet_file(
        folder,
        "operations",
        [{"operation_id": 7, "message_id": 1}, {"operation_id": 8}],
    )
    assert run_and_collect_bookings() == {1: (2, make_timestamp(0), "on_time")}
    append_parquet_file(
        folder, "postings", [make_posting(5, 7, 2), make_posting(6, 8, 2)]
    )
    assert run_and_collect_bookings() == {1: (3, make_timestamp(0), "on_time")}
    assert index_by_key(job.progress.read(), "message_id", "posting_count") == {1: 3}
