"""Stored procedure analysis: revisions, categories, call graph and table references."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    regexp_extract,
    size,
    upper,
    when,
)

from lendscope.functions.lists import sorted_set
from lendscope.functions.nulls import holds, or_zero
from lendscope.functions.text import (
    called_names,
    distinct_words,
    first_matching_substring,
    first_matching_prefix,
)
from lendscope.operators.catalog.links import get_most_connected_tables
from lendscope.operators.catalog.model import PROCEDURE_KEY, TABLE, Catalog
from lendscope.plans.graphs import materialize_edges
from lendscope.plans.lineage import materialize
from lendscope.plans.ordering import top_n_per_group
from lendscope.plans.reachability import count_reachable, summarize_reachability
from lendscope.plans.sizing import is_small, shuffle_unless_tiny
from lendscope.plans.skew import find_hot_keys, lookup_join, salted_join

# Source substrings that identify a procedure's revision, newest first.
REVISION_MARKERS = ("rev. 5", "rev. 4", "overdue_body", "task-220", "task-110")

# Procedure name prefixes that identify a known category.
KNOWN_PREFIXES = ("UXP$", "CARD", "CHECK_", "FIND_", "GET_", "HP_", "PRINT_")

_WORD_KEY = ["db_id", "word"]


def detect_installed_versions(
    catalog: Catalog, markers: Sequence[str] = REVISION_MARKERS
) -> DataFrame:
    """Return each procedure's version: the first of ``markers`` that its source contains, or '?'."""
    version = coalesce(first_matching_substring(col("source_text"), markers), lit("?"))
    return catalog.procedures.select(*PROCEDURE_KEY, version.alias("version"))


def categorise_procedures(
    catalog: Catalog, prefixes: Sequence[str] = KNOWN_PREFIXES, min_size: int = 5
) -> DataFrame:
    """Categorise procedures by name prefix.

    Use a known prefix, else a prefix shared by at least ``min_size`` procedures, else 'Other'.
    """
    known_prefix = first_matching_prefix(col("procedure_name"), prefixes)
    inferred_prefix = regexp_extract(upper("procedure_name"), "^[^_]*_", 0)
    procedure_prefixes = catalog.procedures.select(
        *PROCEDURE_KEY, coalesce(known_prefix, inferred_prefix).alias("prefix")
    )
    origin = (
        when(col("prefix").isin(list(prefixes)), "given")
        .when((col("prefix") != "") & (col("count") >= min_size), "found")
        .otherwise("other")
    )
    category = when(origin == "other", "Other").otherwise(col("prefix"))
    prefix_groups = (
        procedure_prefixes.groupBy("db_id", "prefix")
        .count()
        .withColumns({"origin": origin, "category": category})
    )
    category_sizes = prefix_groups.groupBy("db_id", "category").agg(
        F.sum("count").alias("category_size")
    )
    groups_with_size = salted_join(
        prefix_groups, category_sizes, ["db_id", "category"], spread_by="prefix"
    )
    return salted_join(
        procedure_prefixes,
        groups_with_size,
        ["db_id", "prefix"],
        spread_by="procedure_name",
    ).select(*PROCEDURE_KEY, "category", "origin", "category_size")


def resolve_calls(procedures: DataFrame, callee_names: Column) -> DataFrame:
    """Count calls per caller and callee, dropping names that do not resolve to a procedure."""
    callees = procedures.select(
        "db_id",
        upper("procedure_name").alias("word"),
        col("procedure_name").alias("callee"),
    )
    calls = procedures.select(
        "db_id",
        col("procedure_name").alias("caller"),
        explode(callee_names).alias("word"),
    )
    call_counts = calls.groupBy(*_WORD_KEY, "caller").agg(
        count("*").alias("call_count")
    )
    hot_keys = find_hot_keys(calls, _WORD_KEY)
    return salted_join(
        call_counts, callees, _WORD_KEY, spread_by="caller", hot=hot_keys
    ).select("db_id", "caller", "callee", "call_count")


def build_call_graph(catalog: Catalog) -> DataFrame:
    """Return caller-to-callee edges between procedures, with the number of call sites."""
    return resolve_calls(catalog.procedures, called_names("source_text"))


def find_table_mentions(catalog: Catalog, tables: DataFrame) -> DataFrame:
    """Pair each procedure with the ``tables`` whose names appear as whole words in its source."""
    words = catalog.procedures.select(
        *PROCEDURE_KEY, explode(distinct_words("source_text")).alias("word")
    )
    # Materialize the table names so their size is known; if it is small, the words need no shuffle.
    table_names = materialize(tables.select(*TABLE, upper("table_name").alias("word")))
    if not is_small(table_names):
        # Most names repeat across snapshots, so the distinct set may be small enough to broadcast.
        distinct_names = materialize(table_names.select("word").distinct())
        if is_small(distinct_names):
            words = words.join(broadcast(distinct_names), "word", "left_semi")
    mentions = lookup_join(words, table_names, _WORD_KEY, spread_by="procedure_name")
    return mentions.select(*PROCEDURE_KEY, "table_name")


def find_hub_procedures(
    catalog: Catalog, hub_count: int, min_hubs: int, top_n: int
) -> DataFrame:
    """Return each snapshot's ``top_n`` procedures by number of hub tables mentioned.

    Hubs are the snapshot's ``hub_count`` most connected tables.
    """
    hub_mentions = (
        find_table_mentions(catalog, get_most_connected_tables(catalog, hub_count))
        .groupBy(*PROCEDURE_KEY)
        .agg(sorted_set("table_name").alias("hubs"))
        .withColumn("hub_count", size("hubs"))
        .where(col("hub_count") >= min_hubs)
    )
    ranked = top_n_per_group(
        hub_mentions, ["db_id"], [desc("hub_count"), "procedure_name"], top_n
    )
    return ranked.select(*PROCEDURE_KEY, "place", "hub_count", "hubs")


def compute_call_reachability(catalog: Catalog) -> DataFrame:
    """Compute each procedure's transitive dependency count, call depth and recursion flag."""
    calls = materialize_edges(
        build_call_graph(catalog).select("db_id", "caller", "callee")
    )
    reachability = summarize_reachability(calls).toDF(
        *PROCEDURE_KEY, "reach_count", "max_depth", "is_recursive"
    )
    return catalog.procedures.join(
        shuffle_unless_tiny(reachability), PROCEDURE_KEY, "left"
    ).select(
        *PROCEDURE_KEY,
        or_zero("reach_count").alias("reach_count"),
        or_zero("max_depth").alias("max_depth"),
        holds(col("is_recursive")).alias("is_recursive"),
    )


def compute_change_impact(catalog: Catalog) -> DataFrame:
    """Count the procedures that mention each user table, with and without transitive callers."""
    mentions = find_table_mentions(catalog, catalog.user_tables).toDF(
        "graph", "node", "label"
    )
    reversed_calls = materialize_edges(
        build_call_graph(catalog).select("db_id", "callee", "caller")
    )
    count_cols = ["direct_count", "affected_count"]
    impact = count_reachable(mentions, reversed_calls).toDF(*TABLE, *count_cols)
    return catalog.user_tables.join(impact, TABLE, "left").fillna(0, count_cols)
