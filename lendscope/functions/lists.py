"""Helpers for arrays of nested records. A null array is treated as empty."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    exists,
    sort_array,
    transform,
)

from lendscope.functions.nulls import holds, or_zero


def select_struct_fields(array_col: str, *fields: str) -> Column:
    """Select fields from an array of structs so the scan can prune the other nested columns."""
    return arrays_zip(*(col(array_col)[name].alias(name) for name in fields))


def any_element(
    array_col: Column | str, predicate: Callable[[Column], Column]
) -> Column:
    """Check whether any element satisfies the predicate. Never returns null."""
    return holds(exists(array_col, predicate))


def element_count(array_col: Column | str) -> Column:
    return or_zero(array_size(array_col))


def or_empty(array_col: Column | str) -> Column:
    return coalesce(array_col, array())


def sorted_set(value: Column | str) -> Column:
    """Aggregate the distinct non-null values into an array in ascending order."""
    return sort_array(collect_set(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating it only once even if a nested lambda reuses it."""
    return transform(array(value), lambda bound: body(bound))[0]
