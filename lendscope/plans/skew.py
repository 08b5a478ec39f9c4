"""Skew-aware joins for tables in which a few keys account for many of the rows.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle and the partition is large in bytes. Joins on a potentially skewed foreign key therefore use
``salted_join`` or ``split_join``. Both fall back to a plain join when there are no hot keys.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    log2,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lendscope.plans.lineage import materialize
from lendscope.plans.sizing import (
    MAX_BROADCAST_ROWS,
    get_input_sizes,
    is_small,
    get_shuffle_partitions,
    shuffle_unless_tiny,
)

# Session config keys: the maximum rows of a single key per task, and the input size at or below
# which skew handling is skipped.
ROWS_PER_SLICE = "spark.lendscope.skew.rowsPerSlice"
MIN_INPUT_BYTES = "spark.lendscope.skew.minInputBytes"
_DEFAULT_SETTINGS = {ROWS_PER_SLICE: 100_000, MIN_INPUT_BYTES: 4 * 1024**2}

# Maximum number of hot keys inlined in the query plan. Longer lists are materialized and joined.
MAX_HOT_KEYS = 1000

# Any key ranked below the top N has fewer rows than the average partition of an N-way shuffle.
_MAX_HOT_KEY_TABLE_ROWS = MAX_BROADCAST_ROWS

MAX_SLICES = 4096
_SAMPLES_PER_SLICE = 100
_MIN_HEAVY_KEY_ROWS = 256
_HASH = "_key_hash"
_SLICE = "_slice"
_SLICES = "_slices"


@dataclass(frozen=True)
class HotKeys:
    """Hashes of keys too frequent for one task, and the number of salt buckets (slices) for each.

    Above ``MAX_HOT_KEYS`` keys, only the hottest are inlined in ``hashes``; ``table`` has them all.
    """

    hashes: tuple[int, ...] = ()
    slices: tuple[int, ...] = ()
    table: DataFrame | None = None

    def __bool__(self) -> bool:
        return bool(self.hashes) or self.table is not None

    def holds(self, key: Sequence[Column | str]) -> Column:
        """Return a predicate that matches rows whose key is an inlined hot key."""
        return xxhash64(*key).isin(*self.hashes)

    def for_the_rest(self) -> "HotKeys":
        """Return the hot keys to use once rows with an inlined hot key have been filtered out."""
        return HotKeys(table=self.table)

    def divide(
        self, rows: DataFrame, key: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split the input into rows with a hot key and rows without one."""
        if self.table is None:
            return rows.where(self.holds(key)), rows.where(~self.holds(key))
        return self._looked_up(rows, key, "left_semi"), self._looked_up(
            rows, key, "left_anti"
        )

    def without_unmatched(
        self, facts: DataFrame, lookup: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Before an inner join, drop fact rows whose inlined hot key is missing from the lookup."""
        if not self.hashes:
            return facts
        matched = (
            lookup.where(self.holds(key)).select(xxhash64(*key)).distinct().collect()
        )
        unmatched = set(self.hashes) - {key_hash for (key_hash,) in matched}
        return facts.where(~xxhash64(*key).isin(sorted(unmatched)))

    def with_slices(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add the salt bucket count for each row's key, which is 1 for non-hot keys."""
        if self.table is not None:
            return self._looked_up(rows, key, "left").fillna({_SLICES: 1})
        buckets_expr = lit(1)
        for num_buckets in sorted(set(self.slices)):
            hashes = [
                key_hash
                for key_hash, n in zip(self.hashes, self.slices)
                if n == num_buckets
            ]
            buckets_expr = when(xxhash64(*key).isin(hashes), num_buckets).otherwise(
                buckets_expr
            )
        return rows.withColumn(_SLICES, buckets_expr)

    def _looked_up(self, rows: DataFrame, key: Sequence[str], how: str) -> DataFrame:
        hashed = rows.withColumn(_HASH, xxhash64(*key))
        return hashed.join(broadcast(self.table), _HASH, how).drop(_HASH)


def can_be_skewed(rows: DataFrame) -> bool:
    """Return whether any source table is large enough for skew to cause straggler tasks."""
    return max(get_input_sizes(rows)) > _get_int_setting(rows, MIN_INPUT_BYTES)


def find_hot_keys(rows: DataFrame, key: Sequence[str]) -> HotKeys:
    """Estimate which key values, including null, are hot in one pass over the key columns.

    The estimate only affects the query plan, never the results.
    """
    if not can_be_skewed(rows):
        return HotKeys()
    return _find_keys_above_threshold(rows, key, _get_int_setting(rows, ROWS_PER_SLICE))


def find_hot_keys_after_split(
    rows: DataFrame, split_fn: Callable[[DataFrame], DataFrame], key: Sequence[str]
) -> HotKeys:
    """Estimate the hot keys in the output of ``split_fn`` by applying it to a sample of rows."""
    if not can_be_skewed(rows):
        return HotKeys()
    rows_per_slice = _get_int_setting(rows, ROWS_PER_SLICE)
    # Rows split from one input row are sampled together, so equal accuracy needs a larger sample.
    threshold = min(rows_per_slice, 10 * _SAMPLES_PER_SLICE)
    return _find_keys_above_threshold(
        split_fn(rows.sample(threshold / rows_per_slice, seed=1)), key, threshold
    )


def find_heavy_keys(rows: DataFrame, key: Sequence[str], row_count: int) -> HotKeys:
    """Estimate which keys would fill an entire shuffle partition, given a known row count."""
    if row_count <= _MIN_HEAVY_KEY_ROWS:
        return HotKeys()
    rows_per_partition = row_count // get_shuffle_partitions(rows)
    return _find_keys_above_threshold(
        rows, key, max(_MIN_HEAVY_KEY_ROWS, rows_per_partition)
    )


def _find_keys_above_threshold(
    rows: DataFrame, key: Sequence[str], rows_per_slice: int
) -> HotKeys:
    fraction = min(1.0, _SAMPLES_PER_SLICE / rows_per_slice)
    # Round bucket counts to powers of two to keep the CASE WHEN in with_slices short.
    num_buckets = least(4 * F.pow(2, ceil(log2("load"))), lit(MAX_SLICES)).cast("int")
    ranked = (
        rows.select(xxhash64(*key).alias(_HASH))
        .sample(fraction, seed=0)
        .groupBy(_HASH)
        .agg((count("*") / (fraction * rows_per_slice)).alias("load"))
        .where(col("load") > 1)
        .orderBy(desc("load"), _HASH)
        .select(_HASH, num_buckets.alias(_SLICES))
    )
    top_keys = ranked.take(MAX_HOT_KEYS + 1)
    table = (
        materialize(ranked.limit(_MAX_HOT_KEY_TABLE_ROWS))
        if len(top_keys) > MAX_HOT_KEYS
        else None
    )
    return HotKeys(*zip(*top_keys[:MAX_HOT_KEYS]), table=table)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join facts to a lookup with few rows per key, salting hot keys to spread them across tasks.

    Only lookup rows with hot keys are replicated. The salt is a hash of ``spread_by``, a column
    that distinguishes fact rows within a key, so it is deterministic across task retries. Pass
    ``hot``, computed from a base table, when ``facts`` is too expensive to evaluate twice.
    """
    hot = _validate_and_get_hot_keys(facts, lookup, key, how, hot)
    if not hot:
        return facts.join(lookup, list(key), how)
    salt = pmod(F.hash(spread_by), _SLICES)
    all_salts = explode(sequence(lit(0), col(_SLICES) - 1))
    salted_facts = hot.with_slices(facts, key).withColumn(_SLICE, salt).drop(_SLICES)
    replicated_lookup = (
        hot.with_slices(lookup, key).withColumn(_SLICE, all_salts).drop(_SLICES)
    )
    return salted_facts.join(replicated_lookup, [*key, _SLICE], how).drop(_SLICE)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Join facts to a stored lookup, using a broadcast join if it is small, else ``salted_join``."""
    if is_small(lookup):
        return facts.join(broadcast(lookup), list(key), how)
    return salted_join(facts, lookup, key, how, spread_by=spread_by)


def shuffled_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run a ``salted_join`` for iterative jobs, avoiding a broadcast unless the lookup is tiny."""
    return salted_join(
        facts, shuffle_unless_tiny(lookup), key, how, spread_by=spread_by, hot=hot
    )


def split_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join facts to a lookup with unique keys, using a broadcast join for the hot keys.

    Both inputs are read twice, so prefer this to salting when most fact rows have a hot key.
    """
    hot = _validate_and_get_hot_keys(facts, lookup, key, how, hot)
    if not hot:
        return facts.join(lookup, list(key), how)
    (hot_facts, non_hot_facts), (hot_lookup, _) = hot.divide(facts, key), hot.divide(
        lookup, key
    )
    # The lookup key is unique, so at most _MAX_HOT_KEY_TABLE_ROWS rows are broadcast.
    hot_joined = hot_facts.join(broadcast(hot_lookup), list(key), how)
    return non_hot_facts.join(lookup, list(key), how).unionByName(hot_joined)


def _validate_and_get_hot_keys(
    facts: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str,
    hot: HotKeys | None,
) -> HotKeys:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the lookup's unmatched rows")
    if hot is None:
        hot = find_hot_keys(facts, key)
    if hot and facts.select(*key).dtypes != lookup.select(*key).dtypes:
        raise TypeError(
            f"{list(key)} must have the same types on both sides to hash alike"
        )
    return hot


def _get_int_setting(rows: DataFrame, name: str) -> int:
    return int(rows.sparkSession.conf.get(name, str(_DEFAULT_SETTINGS[name])))
