"""Officer assignments for credit folders and collection totals per officer."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_size,
    col,
    count,
    count_if,
    desc,
    when,
)

from lendscope.functions.nulls import holds, sum_or_zero
from lendscope.functions.validity import ACTIVE, is_effective_on, in_state, valid_on
from lendscope.plans.ordering import first_per_group
from lendscope.plans.skew import salted_join

EMPLOYED = 1


def get_current_assignments(
    assignments: DataFrame, persons: DataFrame, day: date
) -> DataFrame:
    """Return the assignments effective on ``day``.

    ``is_staffed`` is true if the officer works in the assignment's region.
    """

    def is_active_post(post: Column) -> Column:
        return (
            (post["status"] == EMPLOYED)
            & (post["is_working"] == 1)
            & valid_on(post, day)
        )

    regions = array_distinct(F.filter("staff", is_active_post)["region_code"])
    officers = persons.where(array_size("staff") > 0).select(
        col("client_id").alias("officer_id"),
        col("full_name").alias("officer_name"),
        regions.alias("regions"),
    )
    current_assignments = assignments.where(is_effective_on(assignments, day))
    return (
        salted_join(
            current_assignments,
            officers,
            ["officer_id"],
            "left",
            spread_by="assignment_id",
        )
        .withColumn("is_staffed", holds(array_contains("regions", col("region_code"))))
        .drop("regions")
    )


def compute_folder_coverage(
    loans: DataFrame, assignments: DataFrame, persons: DataFrame, report_date: date
) -> DataFrame:
    """Return the coverage status and assigned officer, if any, for each folder with active loans."""
    active_folders = (
        loans.where(col("folder_id").isNotNull() & in_state(ACTIVE, report_date))
        .groupBy("folder_id")
        .agg(count("*").alias("active_loans"))
    )
    primary_assignments = first_per_group(
        get_current_assignments(assignments, persons, report_date),
        ["folder_id"],
        [desc("is_staffed"), desc("assignment_id")],
    )
    is_staffed = col("is_staffed")
    coverage = when(is_staffed, "covered").when(~is_staffed, "officer_absent")
    return active_folders.join(primary_assignments, "folder_id", "left").select(
        "folder_id",
        "active_loans",
        coverage.otherwise("unassigned").alias("coverage"),
        "assignment_id",
        "region_code",
        "officer_id",
    )


def compute_collection_totals(
    recommended_payments: DataFrame, assignments: DataFrame, day: date
) -> DataFrame:
    """Aggregate the output of ``compute_recommended_payments`` by region and officer.

    Each folder uses its latest assignment effective on ``day``. Loans in unassigned folders are
    grouped under a null region and officer.
    """
    count_exprs = {
        "loan_count": count("*"),
        "overdue_count": count_if(col("branch") == "overdue"),
        "terminated_count": count_if(col("branch") == "terminated"),
    }
    folder_totals = recommended_payments.groupBy("folder_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.sum("recommended").alias("amount"),
    )
    latest_assignments = first_per_group(
        assignments.where(is_effective_on(assignments, day)),
        ["folder_id"],
        [desc("assignment_id")],
    )
    return (
        folder_totals.join(latest_assignments, "folder_id", "left")
        .groupBy("region_code", "officer_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            sum_or_zero("amount").alias("amount"),
        )
    )
