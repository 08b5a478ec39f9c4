"""Column expressions for masking ids and text with keyed, format-preserving permutations.

Both use Feistel networks (Bellare et al., "Format-Preserving Encryption", 2009). A value is split
in half, and each round shifts one half by a keyed SHA-256 digest of the other. Every round is
invertible, so masked values never collide and no lookup table is needed. Pass ``undo=True`` to
recover the original value.

The rounds are vectorized over Arrow batches because Spark would interpret them one value and one
character at a time. Duplicate values within a batch are masked only once.
"""

import string
import sys
from collections.abc import Iterable
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    concat_ws,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    split,
    when,
    zip_with,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Even, so the halves end up in their original positions.
FEISTEL_ROUNDS = 10

# Each character is replaced by one from the same character class.
_RUSSIAN_LOWERCASE = "абвгдеёжзийклмнопрстуфхцчшщъыьэюя"
_CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    _RUSSIAN_LOWERCASE,
    _RUSSIAN_LOWERCASE.upper(),
)
_ALPHABET = "".join(_CHAR_CLASSES)
_CODE_POINTS = np.array([ord(char) for char in _ALPHABET], "<u4")

# Size and start offset of each character's class, indexed by alphabet position.
_CLASS_SIZES = np.array([len(chars) for chars in _CHAR_CLASSES for _ in chars])
_CLASS_STARTS = np.array(
    [_ALPHABET.index(chars[0]) for chars in _CHAR_CLASSES for _ in chars]
)

_BIGINT_LIMIT = 2**63

# Each task caches shifts for ids whose halves are below this limit, at 4 bytes per half per round.
_MAX_CACHED_HALVES = 10**6

# Bytes of text masked per chunk, which bounds the size of the per-character arrays.
_CHUNK_BYTES = 2**20

_XXH64_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


def permuted_id(value: Column, secret: str, *, undo: bool = False) -> Column:
    """Mask a bigint, preserving sign and digit count. Zero and the minimum bigint are unchanged."""
    key, shift_cache = _derive_key(secret, "id"), {}

    @arrow_udf("bigint")
    def mask_ids(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        masked = _permute_ids(encoded.dictionary.to_numpy(), key, undo, shift_cache)
        return pa.array(masked).take(encoded.indices)

    return mask_ids(value.cast("bigint"))


def permuted_text(text: Column, secret: str, *, undo: bool = False) -> Column:
    """Mask digits and Latin and Russian letters, preserving each character's class and case.

    Other characters are unchanged. With the class pattern they form each round's tweak, so distinct
    inputs get unrelated outputs. Spark rejects this UDF inside a lambda; see ``permuted_texts``.
    """
    key = _derive_key(secret, "text")

    @arrow_udf("string")
    def mask_texts(texts: pa.Array) -> pa.Array:
        return _permute_text_array(texts, key, undo)

    return mask_texts(make_valid_utf8(text))


def permuted_texts(texts: Column, secret: str, indices: Column | None = None) -> Column:
    """Mask an array of valid UTF-8 strings like ``permuted_text``, only at ``indices`` if given."""
    key = _derive_key(secret, "text")

    def get_lengths(lists: pa.Array) -> np.ndarray:
        return lists.value_lengths().fill_null(0).to_numpy()

    @arrow_udf("array<string>")
    def mask_lists(lists: pa.Array, *selections: pa.Array) -> pa.Array:
        offsets = np.append(0, get_lengths(lists).cumsum())
        to_mask = elements = lists.flatten()
        for selection in selections:
            is_selected = np.zeros(len(elements), bool)
            is_selected[
                np.repeat(offsets[:-1], get_lengths(selection))
                + selection.flatten().to_numpy()
            ] = True
            to_mask = pc.if_else(is_selected, elements, None)
        masked = pc.coalesce(_permute_text_array(to_mask, key, undo=False), elements)
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), masked, mask=lists.is_null()
        )

    return mask_lists(texts) if indices is None else mask_lists(texts, indices)


def permute_matches(text: Column, pattern: str, secret: str) -> Column:
    """Mask each regex match in the text exactly as it would be masked as a standalone value."""
    masked = permuted_texts(regexp_extract_all(text, lit(pattern), 0), secret)
    parts = zip_with(
        split(text, pattern), masked, lambda gap, repl: concat_ws("", gap, repl)
    )
    return when(F.size(masked) > 0, array_join(parts, "")).otherwise(text)


def _feistel_domain(num_digits: int) -> tuple[int, int, int]:
    """Return the smallest ``num_digits``-digit bigint and the domain sizes of the two halves."""
    min_value = 10 ** (num_digits - 1)
    count = min(10 * min_value, _BIGINT_LIMIT) - min_value
    right_size = {1: 3, 19: 2**18}.get(num_digits, 10 ** (num_digits // 2))
    return min_value, count // right_size, right_size


def _permute_ids(
    ids: np.ndarray, key: bytes, undo: bool, shift_cache: dict
) -> np.ndarray:
    magnitudes, masked = np.abs(ids), ids.copy()
    # abs() overflows on the minimum bigint and stays negative, so like zero it has no digits.
    signed_lengths = np.sign(ids) * np.searchsorted(
        10 ** np.arange(19), magnitudes, "right"
    )
    for signed_length in np.unique(signed_lengths[signed_lengths != 0]).tolist():
        min_value, *sizes = _feistel_domain(abs(signed_length))
        if max(sizes) <= _MAX_CACHED_HALVES and signed_length not in shift_cache:
            shift_cache[signed_length] = np.zeros(
                (FEISTEL_ROUNDS, max(sizes)), np.int32
            )
        in_domain = signed_lengths == signed_length
        halves = list(np.divmod(magnitudes[in_domain] - min_value, sizes[1]))
        for round_num, side, direction in _round_schedule(undo):
            get_shifts = partial(
                _id_shifts,
                b"%b:%d:%d:%%d" % (key, signed_length, round_num),
                sizes[side],
            )
            other_half = halves[1 - side]
            if signed_length in shift_cache:
                round_cache = shift_cache[signed_length][round_num]
                cache_misses = np.unique(other_half[round_cache[other_half] == 0])
                if len(cache_misses):
                    round_cache[cache_misses] = get_shifts(cache_misses) + 1
                shifts = round_cache[other_half] - 1
            else:
                shifts = get_shifts(other_half)
            halves[side] = (halves[side] + direction * shifts) % sizes[side]
        masked[in_domain] = np.sign(signed_length) * (
            min_value + halves[0] * sizes[1] + halves[1]
        )
    return masked


def _id_shifts(template: bytes, size: int, others: np.ndarray) -> np.ndarray:
    return (
        _xxhash64_digests(template % other for other in others.tolist()).view(np.int64)
        % size
    )


def _permute_text_array(texts: pa.Array, key: bytes, undo: bool) -> pa.Array:
    encoded = texts.dictionary_encode()
    chunk_ids = pc.binary_length(encoded.dictionary).to_numpy().cumsum() // _CHUNK_BYTES
    distinct_texts = encoded.dictionary.to_numpy(zero_copy_only=False)
    chunks = np.split(distinct_texts, np.flatnonzero(np.diff(chunk_ids)) + 1)
    masked = [
        text
        for chunk in chunks
        if len(chunk)
        for text in _permute_strings(chunk.tolist(), key, undo)
    ]
    return pa.array(masked, texts.type).take(encoded.indices)


def _permute_strings(texts: list[str], key: bytes, undo: bool) -> list[str]:
    """Rotate each character within its class, using a separate shift per position and round."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").copy()
    text_bounds = np.cumsum([0, *map(len, texts)]).tolist()
    alphabet_lookup = np.full(_CODE_POINTS.max() + 2, -1)
    alphabet_lookup[_CODE_POINTS] = np.arange(len(_CODE_POINTS))
    codes = alphabet_lookup.take(code_points, mode="clip")
    maskable_positions = np.flatnonzero(codes >= 0)
    codes, code_bounds = codes[maskable_positions], np.searchsorted(
        maskable_positions, text_bounds
    )

    def decode_texts(char_codes: np.ndarray) -> list[str]:
        code_points[maskable_positions] = _CODE_POINTS[char_codes]
        joined = code_points.tobytes().decode("utf-32-le")
        return [joined[start:end] for start, end in zip(text_bounds, text_bounds[1:])]

    def index_half(starts: np.ndarray, ends: np.ndarray) -> tuple:
        text_ids = np.repeat(np.arange(len(texts)), ends - starts)
        offsets = np.append(0, np.cumsum(ends - starts))
        index = np.arange(len(text_ids)) - offsets[text_ids]
        return (
            starts[text_ids] + index,
            pa.array(offsets, pa.int32()),
            text_ids,
            index.astype(np.uint64),
        )

    patterns = (
        b"%b:%b" % (key, text.encode()) for text in decode_texts(_CLASS_STARTS[codes])
    )
    tweaks = pa.array([sha256(pattern).hexdigest() for pattern in patterns])
    code_strings = pa.array([str(code) for code in range(len(_ALPHABET))])
    midpoints = (code_bounds[:-1] + code_bounds[1:]) // 2
    halves = index_half(code_bounds[:-1], midpoints), index_half(
        midpoints, code_bounds[1:]
    )
    for round_num, side, direction in _round_schedule(undo):
        (positions, _, text_ids, index), (other_positions, offsets, _, _) = (
            halves[side],
            halves[1 - side],
        )
        other_codes = pa.ListArray.from_arrays(
            offsets, code_strings.take(codes[other_positions])
        )
        parts = tweaks, f":{round_num}:[", pc.binary_join(other_codes, ", "), "]"
        messages = pc.binary_join_element_wise(*parts, "").cast(pa.binary())
        seeds = _xxhash64_digests(messages.to_numpy(zero_copy_only=False))
        half_codes = codes[positions]
        class_start = _CLASS_STARTS[half_codes]
        size = _CLASS_SIZES[half_codes]
        shifts = _xxhash64_ints(index, seeds[text_ids]).view(np.int64) % size
        codes[positions] = (
            class_start + (half_codes - class_start + direction * shifts) % size
        )
    return decode_texts(codes)


def _round_schedule(undo: bool) -> list[tuple[int, int, int]]:
    """Return (round number, half to shift, direction) for each round, reversed if ``undo``."""
    direction = -1 if undo else 1
    return [(i, i % 2, direction) for i in range(FEISTEL_ROUNDS)[::direction]]


def _xxhash64_digests(messages: Iterable[bytes]) -> np.ndarray:
    """Reproduce Spark SQL's ``xxhash64(sha2(message, 256))``: XXH64 of 64 hex digits, seed 42."""
    hex_digests = (
        b"".join([sha256(message).digest() for message in messages]).hex().encode()
    )
    p1, p2, _, p4, _ = _XXH64_PRIMES[:, None]
    lanes = np.array([p1 + p2, p2, 0 * p1, -p1]) + np.uint64(42)
    for stripe in (
        np.frombuffer(hex_digests, "<u8").reshape(-1, 2, 4).transpose(1, 2, 0).copy()
    ):
        lanes = _rotate_left(lanes + stripe * p2, 31) * p1
    hashes = sum(map(_rotate_left, lanes, (1, 7, 12, 18)))
    for lane in lanes:
        hashes = (hashes ^ _rotate_left(lane * p2, 31) * p1) * p1 + p4
    return _avalanche(hashes + np.uint64(64))


def _xxhash64_ints(values: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Compute XXH64 of 32-bit values, using a separate seed for each."""
    p1, p2, p3, _, p5 = _XXH64_PRIMES
    return _avalanche(
        _rotate_left((seeds + p5 + np.uint64(4)) ^ values * p1, 23) * p2 + p3
    )


def _avalanche(hashes: np.ndarray) -> np.ndarray:
    for shift, prime in zip((33, 29), _XXH64_PRIMES[1:]):
        hashes = (hashes ^ hashes >> np.uint64(shift)) * prime
    return hashes ^ hashes >> np.uint64(32)


def _rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
    return words << np.uint64(bits) | words >> np.uint64(64 - bits)


def _derive_key(secret: str, purpose: str) -> bytes:
    return sha256(f"{purpose}:{secret}".encode()).hexdigest()[:32].encode()
