"""Tests that key suggestion skips validation of lower-ranked candidate keys."""

import pytest

from lendscope.operators.profiling import keys


@pytest.mark.parametrize("sample_rows", [keys.SAMPLE_ROWS, 5])
def test_validates_only_eligible_candidate_keys(spark, monkeypatch, sample_rows):
    tested_sets = set()
    original_differences = keys._differences

    def differences_spy(df, slots, column_sets):
        tested_sets.update(column_sets)
        return original_differences(df, slots, column_sets)

    monkeypatch.setattr(keys, "_differences", differences_spy)
    monkeypatch.setattr(keys, "SAMPLE_ROWS", sample_rows)
    df = spark.range(60).selectExpr(
        "nullif(id, 7) AS gappy",
        "id % 3 AS a",
        "id % 4 AS b",
        "id % 5 AS c",
        "id div 5 AS page",
    )
    assert keys.suggested_key(df.union(df)) == ["c", "page"]
    assert not any(0 in column_set for column_set in tested_sets)
