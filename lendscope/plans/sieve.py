"""Prefilter a large table by key with a Bloom filter to avoid shuffling non-matching rows."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# Cap the filter size because it is broadcast. A fuller filter has a higher false positive rate.
MAX_WORDS = 2**20

_KEYS_PER_WORD = 5
_BITS_PER_KEY = 4
_WORD, _BITS = "_sieve_word", "_sieve_bits"


def sieved(
    rows: DataFrame, wanted: DataFrame, key: str, wanted_count: int
) -> DataFrame:
    """Filter out most rows whose ``key`` is not in ``wanted`` before a join.

    Uses a blocked Bloom filter that stores each key's bits in one 64-bit word (Putze et al., 2007).
    There are no false negatives. About 1% of non-matching rows pass, and the join drops those.
    """
    if rows.schema[key].dataType != wanted.schema[key].dataType:
        # Equal values of different types produce different hashes.
        return rows
    key_hash = xxhash64(key)
    num_words = min(wanted_count // _KEYS_PER_WORD + 1, MAX_WORDS)
    word_index = shiftrightunsigned(key_hash, 32) % num_words
    one = lit(1).cast("bigint")
    positions = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = [call_function("shiftleft", one, position) for position in positions]
    key_mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = wanted.groupBy(word_index.alias(_WORD)).agg(
        bit_or(key_mask).alias(_BITS)
    )
    all_bits_set = reduce(
        operator.and_, (col(_BITS).bitwiseAND(bit) != 0 for bit in bits)
    )
    return rows.join(
        broadcast(bloom_filter), (word_index == col(_WORD)) & all_bits_set, "left_semi"
    )
