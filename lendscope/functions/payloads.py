"""Extract fields from raw gateway payloads in XML or ``KEY=value&...`` format."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    trim,
    when,
)

from lendscope.functions.nulls import MONEY

# Field names in the gateway protocol.
METHOD_FIELD = "MNT_PAYMENT_METHOD"
FEE_FIELD = "MNT_FEE"

_AMOUNT_PATTERN = r"\A-?[0-9]{1,16}([.][0-9]{1,2})?\z"


def payload_field(payload: Column, name: str) -> Column:
    """Return the raw value of a field's first occurrence, or '' if it is missing or truncated.

    Uses regexes instead of an XML parser so a field can still be read when the rest of the
    document is malformed.
    """
    key = re.escape(name)
    xml_value = regexp_extract(payload, rf"(?s)<{key}>(?:(.*?)</{key}>)?", 1)
    form_value = regexp_extract(concat(lit("&"), payload), rf"&{key}=([^&]*)", 1)
    return coalesce(
        when(payload.startswith("<"), xml_value).otherwise(form_value), lit("")
    )


def payment_method(payload: Column) -> Column:
    """Return the payment method, trimmed and lowercased."""
    return lower(trim(payload_field(payload, METHOD_FIELD)))


def parse_amount(text: Column) -> Column:
    """Parse a plain amount with an optional decimal point. Return null for any other format."""
    return regexp_extract(text, _AMOUNT_PATTERN, 0).try_cast(MONEY)
