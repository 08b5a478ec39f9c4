"""Discover keys (minimal unique column combinations) from a table's data.

Every key must include at least one of the columns in which any two rows differ, known as their
difference set. The search tracks the minimal candidates that intersect all known difference sets
and validates them by grouping all rows in Spark. Non-unique candidates yield new row pairs, each of
which prunes a whole region of the column set lattice (Birnick et al., "Hitting Set Enumeration with
Partial Information", 2020). Only sets of column positions are collected to the driver.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    substring,
    when,
)

from lendscope.plans.concurrency import map_concurrently
from lendscope.plans.lineage import materialize, materialize_counting
from lendscope.sources.literals import create_literal_df

KEYS_SCHEMA = """
    table_name string, key_columns string, width int, has_nulls boolean, is_suggested boolean,
    distinct_rows bigint
"""

# A sample of this size rules out most candidates, which avoids a full scan for them.
SAMPLE_ROWS = 200_000

_SETS_PER_PASS = 32
_PAIRS_PER_SET = 256

ColumnSet = frozenset[int]
_KeyRank = tuple[bool, int, list[int]]


def discover_keys(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and minimal unique column set, validated against all rows.

    Exact duplicate rows count once, and null is treated as a value. One key per table is flagged
    ``is_suggested``, preferring no nulls, then the fewest columns, then the leftmost columns.
    """
    rows_per_table = map_concurrently(
        spark, lambda name: list(_describe(name, tables[name])), tables
    )
    return create_literal_df(spark, sum(rows_per_table, []), KEYS_SCHEMA)


def suggested_key(table: DataFrame) -> list[str]:
    """Return the columns of the key that ``discover_keys`` suggests, validated against all rows.

    Adding columns only worsens a candidate's rank, so the search stops once the best one is unique.
    """
    (_, _, positions), *_ = _find_ranked_keys(table, best_only=True)[0]
    return [table.columns[i] for i in positions]


def _describe(name: str, table: DataFrame) -> Iterator[tuple]:
    ranked_keys, row_count = _find_ranked_keys(table)
    for rank, (has_nulls, width, positions) in enumerate(ranked_keys):
        key_columns = ",".join(table.columns[i] for i in positions)
        yield name, key_columns, width, has_nulls, rank == 0, row_count


def _find_ranked_keys(
    table: DataFrame, *, best_only: bool = False
) -> tuple[list[_KeyRank], int]:
    """Return ``(has_nulls, width, positions)`` per key, best first, and the distinct row count."""
    slots = [f"c{position}" for position in range(len(table.columns))]
    rows, (row_count, *null_counts) = materialize_counting(
        table.toDF(*slots)
        .distinct()
        .withColumn("row_id", monotonically_increasing_id()),
        lit(True),
        *map(isnull, slots),
    )

    def rank(key: ColumnSet) -> _KeyRank:
        return any(null_counts[i] for i in key), len(key), sorted(key)

    search = partial(_search_until_best_key, rank) if best_only else _find_minimal_keys
    candidates = [ColumnSet({position}) for position in range(len(slots))]
    if row_count > 2 * SAMPLE_ROWS:
        candidates = search(
            materialize(rows.sample(SAMPLE_ROWS / row_count, seed=0)), slots, candidates
        )
    ranked_keys = sorted(map(rank, search(rows, slots, candidates)))
    return ranked_keys[:1] if best_only else ranked_keys, row_count


def _find_minimal_keys(
    rows: DataFrame, slots: Sequence[str], candidates: list[ColumnSet]
) -> list[ColumnSet]:
    """Extend the candidates until all are unique. Every key must contain an initial candidate."""
    tested: set[ColumnSet] = set()
    while untested := [key for key in candidates if key not in tested][:_SETS_PER_PASS]:
        for difference in sorted(_differences(rows, slots, untested), key=len):
            candidates = _extend_candidates(difference, candidates)
        tested.update(untested)
    return candidates


def _search_until_best_key(
    rank: Callable[[ColumnSet], _KeyRank],
    rows: DataFrame,
    slots: Sequence[str],
    candidates: list[ColumnSet],
) -> list[ColumnSet]:
    """Like ``_find_minimal_keys``, but extend only the top candidates until the best is unique."""
    tested: set[ColumnSet] = set()
    while (best := min(candidates, key=rank)) not in tested:
        top_ranked = (
            key
            for key in sorted(candidates, key=rank)
            if rank(key)[:2] == rank(best)[:2]
        )
        untested = [key for key in top_ranked if key not in tested][:_SETS_PER_PASS]
        for difference in sorted(_differences(rows, slots, untested), key=len):
            candidates = _extend_candidates(difference, candidates)
        tested.update(untested)
    return candidates


def _extend_candidates(
    difference: ColumnSet, candidates: list[ColumnSet]
) -> list[ColumnSet]:
    hitting_sets = [key for key in candidates if key & difference]
    extended = (
        key | {i} for key in candidates if not key & difference for i in difference
    )
    return hitting_sets + [
        new_key
        for new_key in extended
        if not any(key <= new_key for key in hitting_sets)
    ]


def _differences(
    rows: DataFrame, slots: Sequence[str], sets: Sequence[ColumnSet]
) -> list[ColumnSet]:
    """Return difference sets for at least one colliding row pair per non-unique column set."""
    column_masks = [
        "".join("x" if i in key else "-" for i in range(len(slots))) for key in sets
    ]
    key_values = (
        when(substring("marks", i + 1, 1) == "x", col(name))
        for i, name in enumerate(slots)
    )
    pair = col("pair")
    duplicate_pairs = (
        rows.withColumn("marks", explode(lit(column_masks)))
        .groupBy("marks", *key_values)
        .agg(array(F.min("row_id"), F.max("row_id")).alias("pair"))
        .where(pair[0] < pair[1])
        .groupBy("marks", pmod(F.hash(pair), lit(_PAIRS_PER_SET)))
        .agg(F.min(pair).alias("pair"))
        .select("marks", pair, explode(pair).alias("row_id"))
    )
    first, second = col("both")[0], col("both")[1]
    equality_flags = (
        rows.join(broadcast(duplicate_pairs), "row_id")
        .groupBy("marks", pair)
        .agg(collect_list(struct(*slots)).alias("both"))
        .select(*(first[name].eqNullSafe(second[name]) for name in slots))
        .distinct()
    )
    return [
        ColumnSet(i for i, is_equal in enumerate(row) if not is_equal)
        for row in equality_flags.collect()
    ]
