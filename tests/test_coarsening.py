"""Tests for k-anonymization by generalizing column values. All personal data is synthetic."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest

from lendscope.operators.profiling.coarsening import k_anonymize
from lendscope.queries import snapshot
from lendscope.sources.literals import create_literal_df
from tests.support import assert_rows, to_multiset, index_by_key, read_table_rows


def forms(value):
    if isinstance(value, date):
        return [str(value), f"{value:%Y-%m}", str(value.year)] + [
            f"{value.year // 10}0s"
        ] * 7
    if isinstance(value, int):
        lower_bounds = {
            10**digits: value - value % 10**digits for digits in range(1, 10)
        }
        return [
            str(value),
            *(f"[{low}, {low + width})" for width, low in lower_bounds.items()),
        ]
    return [value] * 10


def reference_coarsening(rows, min_rows):
    hierarchies = []
    for column in zip(*rows.values()):
        levels = [dict(zip(rows, labels)) for labels in zip(*map(forms, column))]
        by_cardinality = {len(set(level.values())): level for level in reversed(levels)}
        hierarchies.append({0: dict.fromkeys(rows, "*"), **by_cardinality})
    result, pending = {}, set(rows)
    while True:
        result |= {
            n: tuple(hierarchy[max(hierarchy)][n] for hierarchy in hierarchies)
            for n in pending
        }
        group_sizes = Counter(result[n] for n in pending)
        pending = {n for n in pending if group_sizes[result[n]] < min_rows}
        finest_hierarchy = max(hierarchies, key=max)
        if not max(finest_hierarchy):
            return result
        del finest_hierarchy[max(finest_hierarchy)]


def test_dates_are_generalized_to_finest_shared_granularity(spark):
    cases = [
        (date(1980, 5, 1), "1980-05-01"),
        (date(1980, 5, 1), "1980-05-01"),
        (date(1980, 5, 2), "1980-05"),
        (date(1980, 5, 3), "1980-05"),
        (date(1980, 6, 1), "1980"),
        (date(1980, 7, 1), "1980"),
        (date(1981, 1, 1), "1980s"),
        (date(1989, 1, 1), "1980s"),
        (date(1999, 1, 1), "*"),
        (None, "*"),
    ]
    df = create_literal_df(spark, cases, "`born.on` date, shown string")
    assert_rows(
        k_anonymize(df, ["born.on"], 2),
        *((expected, expected) for _, expected in cases),
    )


@pytest.mark.usefixtures("as_if_large")
def test_skewed_random_rows_match_reference_implementation(spark):
    rng = random.Random(0)

    def make_person():
        birth_date = date(1960, 1, 1) + timedelta(rng.randrange(15_000))
        values = birth_date, rng.choice(["RU", "KG", ""]), rng.randrange(-50, 300)
        return tuple(None if rng.random() < 0.1 else value for value in values)

    rows = dict(
        enumerate([make_person() for _ in range(400)] + [(None, "RU", 7)] * 200)
    )
    indexed_rows = [(n, *row) for n, row in rows.items()]
    df = create_literal_df(
        spark, indexed_rows, "n int, born date, row string, count bigint"
    )
    result = k_anonymize(df, df.columns[1:], 4)
    assert index_by_key(result, *df.columns) == reference_coarsening(rows, 4)


def test_fewer_than_k_rows_are_masked_but_not_dropped(spark):
    df = create_literal_df(spark, [(1, "RU"), (2, "RU")], "n int, land string")
    assert_rows(k_anonymize(df, ["land"], 3), (1, "*"), (2, "*"))
    assert_rows(k_anonymize(df.limit(0), ["land"], 3))


def test_coarsened_person_copy_is_k_anonymous(spark, sample_dir):
    quasi_identifiers = snapshot.QUASI_IDENTIFIERS
    persons = read_table_rows(sample_dir, "persons")
    rows = {
        row["client_id"]: tuple(row[name] for name in quasi_identifiers)
        for row in persons
    }
    anonymized = snapshot.coarsened_person_copy(spark, sample_dir).toArrow()
    assert index_by_key(
        anonymized, "client_id", *quasi_identifiers
    ) == reference_coarsening(rows, 5)
    assert all(
        size >= 5 or set(values) == {"*"}
        for values, size in to_multiset(anonymized, *quasi_identifiers).items()
    )
    assert set(
        "".join(name or "" for (name,) in to_multiset(anonymized, "full_name"))
    ) == {"*"}
