"""Process the client contact change feed and derive the current state of each contact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from lendscope.plans.ordering import first_per_group

MOBILE = 0


def _is_undeleted_mobile() -> Column:
    return (col("contact_kind") == MOBILE) & (col("is_deleted") == 0)


def _newest_first() -> list[Column]:
    return [desc("changed_at"), desc("change_id")]


def get_mobile_number_changes(
    changes: DataFrame, *, main_only: bool = True
) -> DataFrame:
    """Return the changes that set, replace or clear a client's mobile number."""
    new_phone_id = col("new_phone_id")
    op = col("op")
    is_inserted = (op == "I") & new_phone_id.isNotNull()
    is_updated = (op == "U") & ~new_phone_id.eqNullSafe(col("old_phone_id"))
    mobile_changes = changes.where(_is_undeleted_mobile() & (is_inserted | is_updated))
    return mobile_changes.where(col("is_main") == 1) if main_only else mobile_changes


def last_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each contact.

    Deletes are kept as tombstones, so that a late-arriving older change cannot undo them.
    """
    return first_per_group(changes, ["contact_id"], _newest_first())


def get_current_contacts(latest_changes: DataFrame) -> DataFrame:
    """Return the current contacts from the output of ``last_changes``, dropping tombstones."""
    return latest_changes.where(col("op") != "D").select(
        "contact_id",
        "client_id",
        col("new_phone_id").alias("phone_id"),
        "contact_kind",
        "is_main",
        "is_deleted",
        "change_id",
        "changed_at",
    )


def get_main_mobile_numbers(contacts: DataFrame) -> DataFrame:
    """Return each client's last-changed main mobile contact, even if its number was cleared."""
    main_mobiles = contacts.where(
        _is_undeleted_mobile() & (col("is_main") == 1)
    ).dropna(subset="client_id")
    return first_per_group(main_mobiles, ["client_id"], _newest_first())
