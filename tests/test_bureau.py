from collections import Counter

import pyarrow.parquet as pq
import pytest

from lendscope.queries import bureau
from lendscope.queries.specs import load_spec_sql
from tests.builders import make_contact_change
from tests.support import (
    to_multiset,
    day,
    index_by_key,
    make_timestamp,
    get_published_path,
    to_records,
    run_sql,
    read_table_rows,
)

CONTACT_EVENT = dict(
    kind="enum", ref_key="E", title="bureau_event", code="1.9", event_type=4
)


def record(record_id, client_id=1, **columns):
    return {"record_id": record_id, "client_id": client_id, "is_reported": 1, **columns}


def test_only_reportable_contact_changes_trigger_events(spark, tables):
    reportable_changes = [{}, {"new": None}, {"old": None}, {"op": "I"}]
    ignored_changes = [
        {"new": 1},
        {"old": None, "new": None},
        {"op": "I", "new": None},
        {"op": "D"},
        {"is_main": 0},
        {"contact_kind": 1},
        {"is_deleted": None},
    ]
    cases = list(enumerate(reportable_changes + ignored_changes))
    folder = tables(
        contact_changes=[make_contact_change(n, n, **columns) for n, columns in cases],
        participants=[record(n, n) for n, _ in cases],
        lookups=[CONTACT_EVENT],
    )
    queue = index_by_key(
        bureau.bureau_event_queue(spark, folder), "record_id", "event_type", "status"
    )
    assert queue == {n: (4, 0) for n in range(len(reportable_changes))}


def test_deduplicates_events_per_record_and_day_across_reruns(spark, tables, output):
    sent = {"event_type": 4, "event_date": day(0), "status": 1}
    folder = tables(
        contact_changes=[
            make_contact_change(1),
            make_contact_change(1),
            make_contact_change(2),
            make_contact_change(3, changed_at=make_timestamp(1)),
        ],
        participants=[
            record(1, queued=[sent, sent]),
            record(2),
            record(3, is_reported=0),
        ],
        lookups=[CONTACT_EVENT],
    )
    expected = Counter(
        [(1, day(0), False)] * 2
        + [(1, day(1), True), (2, day(0), True), (2, day(1), True)]
    )
    for _ in range(2):
        queue_df = bureau.bureau_event_queue(spark, folder, output=output)
        assert to_multiset(queue_df, "record_id", "event_date", "is_new") == expected


@pytest.mark.parametrize("lookups", [[], [CONTACT_EVENT | {"event_type": None}]])
def test_missing_event_type_produces_no_events(spark, tables, lookups):
    folder = tables(
        contact_changes=[make_contact_change(1)],
        participants=[record(1)],
        lookups=lookups,
    )
    assert to_records(bureau.bureau_event_queue(spark, folder)) == []


@pytest.mark.parametrize(
    "job",
    [
        bureau.bureau_event_queue,
        bureau.bureau_event_stream,
        bureau.bureau_events_active_loans,
    ],
)
def test_raises_on_multiple_matching_event_codes(spark, tables, job):
    folder = tables(
        lookups=[CONTACT_EVENT, CONTACT_EVENT | {"ref_key": "F", "code": "1.90"}]
    )
    with pytest.raises(ValueError, match="several"):
        job(spark, folder)


def test_packets_include_current_main_phone_number(spark, tables):
    changes = [
        make_contact_change(1, new=10, changed_at=make_timestamp(-5)),
        make_contact_change(2, new=11, changed_at=make_timestamp(-4)),
        make_contact_change(3, new=12, contact_id=7, is_main=0),
        make_contact_change(4, 2, new=20, changed_at=make_timestamp(-3)),
        make_contact_change(5, 2, op="D"),
    ]
    folder = tables(
        contact_changes=changes,
        participants=[record(1), record(2, 2)],
        phones=[
            {"phone_id": n, "phone_no": f"made-up number {n}"} for n in (10, 11, 20)
        ],
        lookups=[CONTACT_EVENT],
    )
    packets_df = bureau.bureau_packet_assembly(spark, folder, packet_size=2)
    assert to_multiset(packets_df, "phone_no") == {
        ("made-up number 11",): 2,
        (None,): 1,
    }
    assert index_by_key(
        packets_df, "event_date", "packet_no", "place", "client_id", "phone_id"
    ) == {
        day(-5): (1, 1, 1, 11),
        day(-4): (1, 2, 1, 11),
        day(-3): (2, 1, 2, None),
    }


def test_batches_each_pending_event_exactly_once_in_order(
    spark, odd_dir, output, as_if_large
):
    def nulls_first(event):
        return [(value is not None, value) for value in event]

    country_by_loan = {
        loan["loan_id"]: loan["country"] for loan in read_table_rows(odd_dir, "loans")
    }
    participants = read_table_rows(odd_dir, "participants")
    loan_by_record = {row["record_id"]: row["loan_id"] for row in participants}
    pending_by_country = {}
    for event in to_records(run_sql(odd_dir, load_spec_sql("bureau_event_queue"))):
        if event["status"] == 0:
            country = country_by_loan.get(loan_by_record[event["record_id"]])
            key = (event["event_date"], event["record_id"], event["event_type"])
            pending_by_country.setdefault(country, set()).add(key)
    expected = Counter(
        (country, index // 7 + 1, index % 7 + 1, *event)
        for country, events in pending_by_country.items()
        for index, event in enumerate(sorted(events, key=nulls_first))
    )

    packets_df = bureau.bureau_packet_assembly(
        spark, odd_dir, output=output, packet_size=7
    )
    position_columns = ("country", "packet_no", "place")
    assert (
        to_multiset(
            packets_df, *position_columns, "event_date", "record_id", "event_type"
        )
        == expected
    )
    headers = to_records(pq.read_table(get_published_path(spark, output, "packets")))
    packet_sizes = {
        (row["country"], row["packet_no"]): row["event_count"] for row in headers
    }
    assert packet_sizes == Counter(row[:2] for row in expected)


@pytest.mark.parametrize("stream_first", [True, False])
def test_streaming_and_batch_jobs_share_queue(spark, odd_dir, output, stream_first):
    jobs = [bureau.bureau_event_queue, bureau.bureau_event_stream]
    for job in reversed(jobs) if stream_first else jobs:
        expected = run_sql(odd_dir, load_spec_sql(job.__name__))
        assert to_multiset(job(spark, odd_dir, output=output)) == to_multiset(expected)
