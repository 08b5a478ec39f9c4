"""Tests that every entry point with a SQL spec returns the same rows as that spec."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lendscope.cli import discover_entry_points
from lendscope.queries.specs import list_spec_names, load_spec_sql
from tests.support import assert_matches_sql, large_data_paths

ENTRY_POINTS = discover_entry_points()
ENTRY_POINTS_WITH_SPECS = [name for name in list_spec_names() if name in ENTRY_POINTS]

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def run_selected(request, spark, folder):
    """Run the entry points for a class's selected tests concurrently and return futures by name.

    Exceptions are deferred until a test retrieves its future's result.
    """

    def run_entry_point(name):
        result_df = ENTRY_POINTS[name](spark, folder)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_entry_point, name) for name in names}


@pytest.mark.parametrize("name", ENTRY_POINTS_WITH_SPECS)
class TestOnSampleData:
    @pytest.fixture(scope="class")
    @classmethod
    def runs(cls, request, spark, sample_dir):
        return run_selected(request, spark, sample_dir)

    def test_rows_and_plan(self, runs, sample_dir, name):
        rows, plan = runs[name].result()
        assert assert_matches_sql(rows, sample_dir, load_spec_sql(name)).num_rows > 0
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", ENTRY_POINTS_WITH_SPECS)
class TestOnOddDataWithSplitHotKeys:
    @pytest.fixture(scope="class")
    @classmethod
    def runs(cls, request, spark, odd_dir):
        with large_data_paths(spark):
            return run_selected(request, spark, odd_dir)

    def test_rows_and_plan(self, runs, odd_dir, name):
        rows, plan = runs[name].result()
        assert assert_matches_sql(rows, odd_dir, load_spec_sql(name)).num_rows > 0
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
