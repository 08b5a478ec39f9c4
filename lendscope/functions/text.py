"""Keyword matching, tokenization and call extraction for stored-procedure source text."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    trim,
    upper,
    when,
)

from lendscope.functions.lists import let

_WORD_CHAR = r"[\p{L}\p{Nd}_$]"

# Capture the callee in a lookahead so it can also start the next match.
_PROCEDURE_CALL_PATTERN = rf"""(?x)
    (?<!{_WORD_CHAR})
    (?: EXECUTE \s+ PROCEDURE \s+ | FROM \s+ (?={_WORD_CHAR}++ \s* \() )
    (?=({_WORD_CHAR}+))
"""


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any keyword, ignoring case. Return false for null text."""
    lowercase = lower(text)
    matches = (lowercase.contains(keyword.lower()) for keyword in keywords)
    return text.isNotNull() & reduce(operator.or_, matches, lit(False))


def first_matching_substring(text: Column, substrings: Iterable[str]) -> Column:
    """Return the first of ``substrings`` that the text contains, ignoring case, or null."""
    lowercase = lower(text)
    return coalesce(
        *(when(lowercase.contains(s.lower()), s) for s in substrings), lit(None)
    )


def first_matching_prefix(text: Column, prefixes: Iterable[str]) -> Column:
    """Return the first of ``prefixes`` that the text starts with, ignoring case, or null."""
    uppercase = upper(text)
    return coalesce(
        *(when(uppercase.startswith(p.upper()), p) for p in prefixes), lit(None)
    )


def words(text: Column | str) -> Column:
    """Tokenize text into uppercase words. A word is a maximal run of letters, digits, _ and $."""
    return regexp_extract_all(upper(text), lit(f"{_WORD_CHAR}+"), 0)


def distinct_words(text: Column | str) -> Column:
    return array_distinct(words(text))


def word_ngrams(text: Column | str, n: int) -> Column:
    """Return the distinct lowercase word n-grams. Text with fewer than ``n`` words has none."""

    def build_ngrams(tokens: Column) -> Column:
        end_tokens = F.slice(tokens, n, size(tokens))
        return transform(
            end_tokens, lambda _, i: array_join(F.slice(tokens, i + 1, n), " ")
        )

    raw_tokens = regexp_extract_all(text, lit(f"{_WORD_CHAR}+"), 0)
    return array_distinct(
        let(transform(raw_tokens, lambda word: lower(word)), build_ngrams)
    )


def called_names(source: Column | str) -> Column:
    """Extract uppercased X from each ``EXECUTE PROCEDURE X`` or ``FROM X(``, keeping duplicates."""
    return regexp_extract_all(upper(source), lit(_PROCEDURE_CALL_PATTERN), 1)


def collapse_white_space(text: Column) -> Column:
    """Collapse each run of spaces, tabs and line breaks to one space, then trim."""
    return trim(regexp_replace(text, r"[ \t\r\n]+", " "))
