"""Batch pending events into packets, ready for bureau-specific formatting and delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor

from lendscope.operators.bureau.contacts import get_main_mobile_numbers
from lendscope.operators.bureau.events import EVENT_KEY, WAITING, get_event_types
from lendscope.operators.lookups import Lookups
from lendscope.plans.ordering import number_rows_in_large_groups
from lendscope.plans.sizing import broadcast_if_small
from lendscope.plans.skew import find_hot_keys, salted_join

CLIENT_DETAILS = ("full_name", "birth_date", "phone_id", "phone_no", "email")


def assemble_packets(
    events: DataFrame,
    participants: DataFrame,
    loans: DataFrame,
    persons: DataFrame,
    contacts: DataFrame,
    phones: DataFrame,
    lookups: Lookups,
    packet_size: int,
) -> DataFrame:
    """Assign each distinct pending event to a packet for its loan's country.

    Each country's packets are filled sequentially, oldest events first. Events are enriched with
    current client details, not those as of the event date. An event with an unknown loan, client
    or code is kept with nulls, so that it is noticed rather than silently dropped.
    """
    if packet_size < 1:
        raise ValueError("a packet must hold at least one event")
    pending_events = (
        events.where(col("status") == WAITING).select(*EVENT_KEY).distinct()
    )
    records = participants.select("record_id", "loan_id", "client_id")
    event_codes = (
        get_event_types(lookups)
        .groupBy("event_type")
        .agg(F.min("event_code").alias("event_code"))
    )
    mobiles = salted_join(
        get_main_mobile_numbers(contacts),
        phones,
        ["phone_id"],
        "left",
        spread_by="client_id",
    )
    clients = persons.join(mobiles, "client_id", "full")

    enriched = pending_events.join(records, "record_id")
    for join_key, details in (
        (["loan_id"], loans.select("loan_id", "contract_no", "country")),
        (["client_id"], clients.select("client_id", *CLIENT_DETAILS)),
    ):
        hot_keys = find_hot_keys(records, join_key)
        enriched = salted_join(
            enriched, details, join_key, "left", spread_by="record_id", hot=hot_keys
        )

    sort_columns = ["event_date", "record_id", "event_type"]
    numbered = number_rows_in_large_groups(
        enriched, ["country"], sort_columns, "number"
    )
    row_index = col("number") - 1
    return numbered.join(broadcast_if_small(event_codes), "event_type", "left").select(
        "country",
        (floor(row_index / packet_size) + 1).alias("packet_no"),
        (row_index % packet_size + 1).cast("int").alias("place"),
        *EVENT_KEY,
        "event_code",
        "loan_id",
        "contract_no",
        "client_id",
        *CLIENT_DETAILS,
    )


def build_packet_headers(packet_events: DataFrame) -> DataFrame:
    """Return one row per packet from ``assemble_packets``, with its event counts and date range."""
    return packet_events.groupBy("country", "packet_no").agg(
        count("*").alias("event_count"),
        F.min("event_date").alias("first_event_date"),
        F.max("event_date").alias("last_event_date"),
        count_if(col("phone_id").isNull()).alias("without_mobile"),
    )
