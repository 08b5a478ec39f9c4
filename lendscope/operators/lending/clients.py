"""Reports on clients whose loans are all closed and on flagged active borrowers."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    nullif,
    transform,
    when,
)

from lendscope.functions.lists import any_element
from lendscope.functions.nulls import or_zero
from lendscope.functions.validity import (
    ACTIVE,
    CLOSED,
    is_effective_on,
    in_state,
    valid_on,
)
from lendscope.operators.lending.history import (
    is_sold_by,
    last_close_before,
    get_loans_with_participants,
    summarise_repayments,
)
from lendscope.operators.lending.officers import get_current_assignments
from lendscope.plans.ordering import first_per_group, number_rows_in_large_groups
from lendscope.plans.skew import find_hot_keys, salted_join

STOP_LIST = 2
DEPORTATION_DOCUMENT = "deport_document"

CLOSED_CLIENT_COLUMNS = """
    region_code client_id counter loan_id full_name birth_date citizenship points is_cession
    is_stoplist folder_name officer_name doc_from doc_to stay_status last_close days_late
""".split()


def with_client_flags(persons: DataFrame, day: date) -> DataFrame:
    """Add the stop-list flag, the dates of the latest deportation document, and the stay status."""

    def is_stop_list_entry(entry: Column) -> Column:
        return (
            (entry["is_active"] == 1)
            & (entry["black_kind"] == STOP_LIST)
            & valid_on(entry, day)
        )

    def get_deportation_dates(document: Column) -> Column:
        is_applicable = (
            document["doc_type"] == DEPORTATION_DOCUMENT
        ) & is_effective_on(document, day)
        return when(is_applicable, document.dropFields("doc_type", "is_deleted"))

    latest_document = array_max(transform("docs", get_deportation_dates))
    return persons.withColumns(
        {
            "is_stoplist": any_element("moratoria", is_stop_list_entry),
            "doc_from": latest_document["valid_from"],
            "doc_to": latest_document["valid_to"],
            "stay_status": coalesce(nullif("stay_status", lit("")), lit("No")),
        }
    )


def get_active_folders(loans: DataFrame, day: date) -> DataFrame:
    """Return the folders that had an active loan at the start of ``day``."""
    active_loans = loans.where(in_state(ACTIVE, day, at_midnight=True))
    return active_loans.groupBy("folder_id").agg(count("*").alias("folder_loans"))


def get_active_borrowers(
    loans: DataFrame, participants: DataFrame, day: date
) -> DataFrame:
    """Count active loans per borrower, excluding loans where the client is only a guarantor."""
    borrowers = participants.where(col("amount_approved") > 0)
    active_loans = loans.where(in_state(ACTIVE, day))
    return (
        salted_join(
            borrowers, active_loans, ["loan_id"], "left_semi", spread_by="record_id"
        )
        .groupBy("client_id")
        .agg(count_distinct("loan_id").alias("active_loans"))
    )


def get_flagged_active_borrowers(
    persons: DataFrame, loans: DataFrame, participants: DataFrame, report_date: date
) -> DataFrame:
    """Return active borrowers who are on the stop list or have a valid deportation document."""
    return (
        with_client_flags(persons, report_date)
        .where(col("is_stoplist") | col("doc_from").isNotNull())
        .join(get_active_borrowers(loans, participants, report_date), "client_id")
        .select(
            "client_id",
            "active_loans",
            "is_stoplist",
            "doc_from",
            "doc_to",
            "stay_status",
        )
    )


def flag_closed_loan_exclusions(
    loans: DataFrame, participants: DataFrame, report_date: date
) -> DataFrame:
    """Flag whether each closed loan's folder or client still has an active loan."""
    closed_loans = loans.where(in_state(CLOSED, report_date)).select(
        "loan_id", "client_id", "folder_id"
    )
    for join_key, active_counts in (
        (["folder_id"], get_active_folders(loans, report_date)),
        (["client_id"], get_active_borrowers(loans, participants, report_date)),
    ):
        hot_keys = find_hot_keys(loans, join_key)
        closed_loans = salted_join(
            closed_loans,
            active_counts,
            join_key,
            "left",
            spread_by="loan_id",
            hot=hot_keys,
        )
    return closed_loans.select(
        "loan_id",
        "client_id",
        "folder_id",
        col("folder_loans").isNotNull().alias("folder_active"),
        col("active_loans").isNotNull().alias("client_active"),
    )


def get_closed_clients(
    loans: DataFrame,
    participants: DataFrame,
    assignments: DataFrame,
    persons: DataFrame,
    operations: DataFrame,
    report_date: date,
) -> DataFrame:
    """Return the latest closed loan per region for each client with no active loans.

    Rows are numbered within each region. Before the join, loans are deduplicated by folder and
    client, and assignments by folder and region. This avoids a Cartesian product of all loans and
    assignments within a large folder.
    """
    loan_order = [desc("last_close"), desc("days_late"), desc("loan_id")]
    assignment_order = [desc("assignment_id")]
    candidates = first_per_group(
        _get_closed_loans(loans, participants, operations, report_date),
        ["folder_id", "client_id"],
        loan_order,
    )
    inactive_folders = first_per_group(
        get_current_assignments(assignments, persons, report_date).where("is_staffed"),
        ["folder_id", "region_code"],
        assignment_order,
    ).join(get_active_folders(loans, report_date), "folder_id", "left_anti")
    hot_keys = find_hot_keys(loans, ["folder_id"])
    latest_loans = first_per_group(
        salted_join(
            candidates,
            inactive_folders,
            ["folder_id"],
            spread_by="loan_id",
            hot=hot_keys,
        ),
        ["region_code", "client_id"],
        loan_order + assignment_order,
    )
    clients = with_client_flags(
        persons.where(col("citizenship").isNotNull()), report_date
    )
    report = (
        latest_loans.join(
            get_active_borrowers(loans, participants, report_date),
            "client_id",
            "left_anti",
        )
        .join(clients, "client_id")
        .select([name for name in CLOSED_CLIENT_COLUMNS if name != "counter"])
    )
    numbered_report = number_rows_in_large_groups(
        report, ["region_code"], ["client_id"], "counter"
    )
    return numbered_report.select(CLOSED_CLIENT_COLUMNS)


def _get_closed_loans(
    loans: DataFrame, participants: DataFrame, operations: DataFrame, day: date
) -> DataFrame:
    return (
        loans.where(in_state(CLOSED, day))
        .select(
            "loan_id",
            "folder_id",
            "client_id",
            last_close_before(day).alias("last_close"),
            is_sold_by(day).alias("is_cession"),
        )
        .dropna(subset=["folder_id", "client_id", "last_close"])
        .join(get_loans_with_participants(participants), "loan_id", "left_semi")
        .join(
            summarise_repayments(operations).select("loan_id", "days_late"),
            "loan_id",
            "left",
        )
        .withColumn("days_late", or_zero("days_late"))
    )
