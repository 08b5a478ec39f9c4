"""As-of predicates for history records with validity intervals."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from lendscope.functions.lists import any_element

ACTIVE = 1
CLOSED = 2


def valid_on(
    interval: Column | DataFrame, as_of: date | Column, *, at_midnight: bool = False
) -> Column:
    """Check whether ``as_of`` is between a struct's or DataFrame's ``valid_from`` and ``valid_to``.

    An interval that starts during that day is included unless ``at_midnight`` is set.
    """
    start = interval["valid_from"]
    as_of = lit(as_of)
    started = (
        start <= as_of.cast("timestamp_ntz")
        if at_midnight
        else start.cast("date") <= as_of
    )
    return started & (interval["valid_to"] >= as_of)


def is_effective_on(
    row: Column | DataFrame, as_of: date | Column, *, at_midnight: bool = False
) -> Column:
    """Check whether a history row is valid on ``as_of`` and not soft-deleted."""
    return (row["is_deleted"] == 0) & valid_on(row, as_of, at_midnight=at_midnight)


def in_state(state: int, as_of: date, *, at_midnight: bool = False) -> Column:
    """Check whether a loan's ``states`` has ``state`` in effect on ``as_of``. Never null."""
    return any_element(
        "states",
        lambda row: (row["state"] == state)
        & is_effective_on(row, as_of, at_midnight=at_midnight),
    )
