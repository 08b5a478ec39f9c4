"""Officer assignment history over each loan's active periods, including coverage gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    inline,
    lit,
    struct,
    transform,
    unix_date,
)

from lendscope.functions.validity import ACTIVE
from lendscope.operators.lending.officers import EMPLOYED
from lendscope.plans.intervals import (
    PERIOD_COLUMNS,
    merge_periods,
    overlap_join,
    period,
    build_priority_timeline,
)
from lendscope.plans.lineage import materialize
from lendscope.plans.skew import find_hot_keys

_FOLDER_KEY = ["folder_id"]
_OFFICER_REGION_KEY = ["officer_id", "region_code"]


def build_officer_history(
    loans: DataFrame, assignments: DataFrame, persons: DataFrame
) -> DataFrame:
    """Return one row per loan and maximal active period with the same coverage, region and officer.

    For each folder and day, assignments whose officer works in the assigned region that day take
    priority, with ties broken by the highest assignment id. ``coverage`` is 'covered' for such an
    assignment, 'officer_absent' for any other, and 'unassigned' if there is none. A loan's rows
    cover each of its active days exactly once.
    """
    active_states = F.filter(
        "states", lambda state: (state["state"] == ACTIVE) & (state["is_deleted"] == 0)
    )
    active_periods = loans.select(
        "loan_id", "folder_id", inline(_covered_days(active_states))
    )
    timelines = build_priority_timeline(
        materialize(_build_prioritised_periods(assignments, persons)), _FOLDER_KEY
    )
    hot_keys = find_hot_keys(loans, _FOLDER_KEY)
    return overlap_join(
        active_periods,
        timelines,
        _FOLDER_KEY,
        "left",
        spread_by="loan_id",
        hot=hot_keys,
    ).select(
        "loan_id",
        *(date_from_unix_date(bound).alias(bound) for bound in PERIOD_COLUMNS),
        coalesce("value.coverage", lit("unassigned")).alias("coverage"),
        "value.region_code",
        "value.officer_id",
    )


def _build_prioritised_periods(assignments: DataFrame, persons: DataFrame) -> DataFrame:
    """Return each assignment's full period, plus its staffed sub-periods at a higher priority."""
    assigned = (
        assignments.where((col("is_deleted") == 0) & col("folder_id").isNotNull())
        .select(
            "assignment_id",
            "folder_id",
            *_OFFICER_REGION_KEY,
            _to_day_period(assignments).alias("days"),
        )
        .select("*", "days.*")
        .where(col("first_day") <= col("last_day"))
    )
    staffed = overlap_join(
        assigned,
        _build_employment_timelines(persons),
        _OFFICER_REGION_KEY,
        spread_by="assignment_id",
    )

    def with_priority(periods: DataFrame, coverage: str, is_staffed: bool) -> DataFrame:
        return periods.select(
            "folder_id",
            *PERIOD_COLUMNS,
            struct(lit(is_staffed).alias("is_staffed"), "assignment_id").alias(
                "priority"
            ),
            struct(lit(coverage).alias("coverage"), *_OFFICER_REGION_KEY).alias(
                "value"
            ),
        )

    return with_priority(assigned, "officer_absent", False).union(
        with_priority(staffed, "covered", True)
    )


def _build_employment_timelines(persons: DataFrame) -> DataFrame:
    """Build an employment timeline for each officer and region."""
    active_posts = F.filter(
        "staff", lambda post: (post["status"] == EMPLOYED) & (post["is_working"] == 1)
    )
    region_posts = F.filter(
        "posts", lambda post: post["region_code"] == col("region_code")
    )
    periods = transform(
        _covered_days(region_posts), lambda p: p.withField("value", lit(True))
    )
    return (
        persons.select(
            col("client_id").alias("officer_id"), active_posts.alias("posts")
        )
        .withColumn("region_code", explode(array_distinct("posts.region_code")))
        .select(*_OFFICER_REGION_KEY, periods.alias("periods"))
    )


def _covered_days(intervals: Column) -> Column:
    periods = transform(intervals, _to_day_period)
    return merge_periods(F.filter(periods, lambda p: p.first_day <= p.last_day))


def _to_day_period(interval: Column | DataFrame) -> Column:
    return period(
        *(
            unix_date(interval[bound].cast("date"))
            for bound in ("valid_from", "valid_to")
        )
    )
