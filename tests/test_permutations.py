"""Test keyed masking against a reference Feistel network and check that it is reversible.

All values and keys are synthetic.
"""

import hashlib
import random
import string

import xxhash
from pyspark.sql.functions import col

from lendscope.functions.permutations import FEISTEL_ROUNDS, permuted_id, permuted_text
from lendscope.operators.profiling.joinable_masks import JoinableMasks
from lendscope.sources.literals import create_literal_df
from tests.support import assert_rows, to_multiset, settings


def digest(*parts):
    return hashlib.sha256(":".join(map(str, parts)).encode()).hexdigest()


def reference_mask(value, secret):
    sign = 1 if value > 0 else -1
    num_digits = len(str(abs(value)))
    lower_bound = 10 ** (num_digits - 1)
    modulus = 10 ** (num_digits // 2)
    left, right = divmod(abs(value) - lower_bound, modulus)
    for round_index in range(FEISTEL_ROUNDS):
        round_digest = digest(
            digest("id", secret)[:32], sign * num_digits, round_index, right
        )
        shift = int.from_bytes(
            xxhash.xxh64_digest(round_digest.encode(), seed=42), signed=True
        )
        left, right = right, (left + shift) % (
            modulus if round_index % 2 else 9 * lower_bound // modulus
        )
    return sign * (lower_bound + left * modulus + right)


def test_id_masking_matches_reference_feistel_network(spark):
    rng = random.Random(0)
    magnitudes = [rng.randrange(10**power, 10 ** (power + 1)) for power in range(1, 18)]
    values = magnitudes + [-magnitude for magnitude in magnitudes]
    df = create_literal_df(spark, zip(values), "value bigint")
    masked_df = df.withColumn("mask", permuted_id(col("value"), "key"))
    assert_rows(masked_df, *((value, reference_mask(value, "key")) for value in values))


def test_restoring_masked_data_requires_correct_key(spark):
    rng = random.Random(1)
    ids = [None, 2**63 - 1, -(2**63), 10**18, *range(-120, 120)]
    texts = [
        None,
        *("".join(rng.choices("09azAZёЯ -/ә📎", k=n % 30)) for n in range(243)),
    ]
    rows = list(zip(ids, texts, strict=True))
    df = create_literal_df(spark, rows, "client_id bigint, full_name string")
    masked_df = spark.createDataFrame(JoinableMasks("key").copy(df).toArrow())
    assert_rows(JoinableMasks("key").restore(masked_df), *rows)
    assert (
        len(to_multiset(JoinableMasks("other").restore(masked_df)).keys() & set(rows))
        < 5
    )


def reference_text_mask(text, secret):
    russian = "абвгдеёжзийклмнопрстуфхцчшщъыьэюя"
    latin = string.ascii_lowercase
    charsets = (string.digits, latin, latin.upper(), russian, russian.upper())
    alphabet = "".join(charsets)
    charset_by_char = {char: charset for charset in charsets for char in charset}
    pattern = "".join(charset_by_char.get(char, char)[0] for char in text)
    tweak = digest(digest("text", secret)[:32], pattern)

    def shift_char(char, index, seed):
        charset = charset_by_char[char]
        shift_bytes = xxhash.xxh64_digest(index.to_bytes(4, "little"), seed=seed)
        return charset[
            (charset.index(char) + int.from_bytes(shift_bytes, signed=True))
            % len(charset)
        ]

    chars = [char for char in text if char in charset_by_char]
    left, right = chars[: len(chars) // 2], chars[len(chars) // 2 :]
    for round_index in range(FEISTEL_ROUNDS):
        round_digest = digest(
            tweak, round_index, [alphabet.index(char) for char in right]
        )
        seed = xxhash.xxh64_intdigest(round_digest.encode(), seed=42)
        left, right = right, [
            shift_char(char, index, seed) for index, char in enumerate(left)
        ]
    masked_chars = iter(left + right)
    return "".join(
        next(masked_chars) if char in charset_by_char else char for char in text
    )


def test_masking_is_vectorized_and_matches_reference_feistel_network(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("09azAZёЯ -/ә📎\0", k=n % 25)) for n in range(200)]
    rows = [(rng.randrange(10, 400), text) for text in texts]
    df = create_literal_df(
        spark, rows + [(None, None)] * 40, "id bigint, text string"
    ).repartition(1)
    masked_df = df.select(
        "*", permuted_id(col("id"), "key"), permuted_text(col("text"), "key")
    )
    expected = [
        (n, text, reference_mask(n, "key"), reference_text_mask(text, "key"))
        for n, text in rows
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        assert_rows(masked_df, *expected, *[(None,) * 4] * 40)
    assert (
        "lambdafunction"
        not in masked_df._jdf.queryExecution().executedPlan().toString()
    )
