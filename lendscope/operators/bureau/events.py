"""Build the credit bureau events triggered by mobile number changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    count_distinct,
    inline,
    lit,
)

from lendscope.functions.lists import any_element
from lendscope.functions.nulls import holds
from lendscope.functions.validity import ACTIVE
from lendscope.operators.lookups import Lookups
from lendscope.plans.skew import salted_join

# The enum that lists bureau events, and the code prefix of the "contact details changed" event.
EVENT_LIST = "bureau_event"
CONTACT_EVENT_PREFIX = "1.9"

WAITING = 0
EVENT_KEY = ("record_id", "event_type", "event_date")


def get_event_types(lookups: Lookups) -> DataFrame:
    enum_entries = lookups.of_kind(
        "enum", "title", "event_type", col("code").alias("event_code")
    )
    return enum_entries.where(col("title") == EVENT_LIST).drop("title")


def get_contact_event_type(lookups: Lookups) -> int | None:
    """Return the contact event type, or ``None`` if absent. Raise if several codes match."""
    matches = (
        get_event_types(lookups)
        .where(col("event_code").startswith(CONTACT_EVENT_PREFIX))
        .take(2)
    )
    if len(matches) > 1:
        raise ValueError(
            f"several {EVENT_LIST} codes start with {CONTACT_EVENT_PREFIX!r}"
        )
    return matches[0].event_type if matches else None


def get_queued_events(participants: DataFrame) -> DataFrame:
    """Return the events already queued on each record, including duplicates."""
    return participants.select("record_id", inline("queued"))


def get_active_loan_records(participants: DataFrame, loans: DataFrame) -> DataFrame:
    """Return the records whose loan has a non-deleted active state, ignoring validity dates."""
    is_active = any_element(
        "states", lambda row: (row["state"] == ACTIVE) & (row["is_deleted"] == 0)
    )
    return salted_join(
        participants,
        loans.where(is_active),
        ["loan_id"],
        "left_semi",
        spread_by="record_id",
    )


def build_due_events(
    changes: DataFrame, participants: DataFrame, event_type: int | None
) -> DataFrame:
    """Build one pending event per reported record and day on which its client has a change.

    Events already queued on the record are excluded. Changes are aggregated to one row per client
    and day before the join, so the join output is barely larger than the result.
    """
    event_type_col = lit(event_type).cast("int")
    daily_changes = changes.groupBy(
        "client_id", col("changed_at").cast("date").alias("event_date")
    ).agg(
        count_distinct("change_id").alias("change_count"),
        bool_or(holds(col("is_main") == 1)).alias("has_main"),
    )
    matching_events = F.filter(
        "queued", lambda event: event["event_type"] == event_type_col
    )
    records = participants.where(
        (col("is_reported") == 1) & event_type_col.isNotNull()
    ).select(
        "record_id", "client_id", matching_events["event_date"].alias("queued_days")
    )
    return (
        salted_join(records, daily_changes, ["client_id"], spread_by="record_id")
        .where(~holds(array_contains("queued_days", col("event_date"))))
        .select(
            "record_id",
            "event_date",
            event_type_col.alias("event_type"),
            lit(WAITING).alias("status"),
            "change_count",
            "has_main",
        )
    )
