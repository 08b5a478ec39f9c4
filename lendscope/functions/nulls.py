"""Null-safe predicates and aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"


def holds(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def or_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TOTAL``, replacing null with 0."""
    return or_zero(amount).cast(MONEY_TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return money_or_zero(F.sum(amount))
