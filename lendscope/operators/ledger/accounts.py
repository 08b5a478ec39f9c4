"""Enrichment of postings with account details, and reconciliation of the two charts of accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    inline,
    lit,
    stack,
    struct,
    when,
)

from lendscope.functions.lists import select_struct_fields
from lendscope.functions.nulls import holds, or_zero
from lendscope.operators.lookups import Lookups
from lendscope.plans.sizing import broadcast_if_small
from lendscope.plans.skew import HotKeys, find_hot_keys, salted_join

SIDES = ("debit", "credit")


def with_accounts(
    postings: DataFrame,
    accounts: DataFrame,
    how: str = "inner",
    *,
    ledger: DataFrame | None = None,
) -> DataFrame:
    """Join ``accounts`` to both sides of each posting, prefixing columns ``debit_`` and ``credit_``.

    The join keys are skewed: a few of the lender's own accounts are on one side of most postings.
    That side uses a broadcast join and only the other is shuffled, which takes two passes over the
    postings. If they are too expensive to compute twice, pass their source ``ledger`` to use salted
    joins on both sides instead.
    """
    detail_cols = [name for name in accounts.columns if name != "account_id"]
    account_details = accounts.select(
        "account_id", struct(*detail_cols).alias("details")
    )
    account_ids = explode(array("debit_id", "credit_id")).alias("account_id")
    hot_key_source = postings if ledger is None else ledger
    hot = find_hot_keys(hot_key_source.select(account_ids), ["account_id"])
    if hot and ledger is None:
        has_hot_side = hot.holds(["debit_id"]) | hot.holds(["credit_id"])
        joined = _join_skewed_sides(
            postings.where(has_hot_side), account_details, how, hot
        )
        non_skewed = _join_each_side(
            postings.where(~has_hot_side), account_details, how, hot.for_the_rest()
        )
        joined = joined.unionByName(non_skewed)
    else:
        joined = _join_each_side(postings, account_details, how, hot)
    prefixed_cols = (
        col(side)[name].alias(f"{side}_{name}")
        for side in SIDES
        for name in detail_cols
    )
    return joined.select(*postings.columns, *prefixed_cols)


def _join_each_side(
    postings: DataFrame, account_details: DataFrame, how: str, hot: HotKeys
) -> DataFrame:
    for side in SIDES:
        join_key = [f"{side}_id"]
        side_accounts = account_details.toDF(f"{side}_id", side)
        postings = salted_join(
            postings, side_accounts, join_key, how, spread_by="posting_id", hot=hot
        )
    return postings


def _join_skewed_sides(
    postings: DataFrame, account_details: DataFrame, how: str, hot: HotKeys
) -> DataFrame:
    def select_by_hot_side(if_debit: str, if_credit: str) -> Column:
        return when(hot.holds(["debit_id"]), col(if_debit)).otherwise(col(if_credit))

    # Each account has one row, so the broadcast size is bounded by the number of hot keys.
    hot_accounts = broadcast(
        account_details.where(hot.holds(["account_id"])).toDF("hot_id", "hot")
    )
    hot_side_joined = (
        postings.withColumn("hot_id", select_by_hot_side("debit_id", "credit_id"))
        .join(hot_accounts, "hot_id", how)
        .withColumn("other_id", select_by_hot_side("credit_id", "debit_id"))
    )
    other_accounts = account_details.toDF("other_id", "other")
    joined = salted_join(
        hot_side_joined,
        other_accounts,
        ["other_id"],
        how,
        spread_by="posting_id",
        hot=hot,
    )
    return joined.select(
        *postings.columns,
        select_by_hot_side("hot", "other").alias("debit"),
        select_by_hot_side("other", "hot").alias("credit"),
    )


def explode_posting_sides(postings: DataFrame) -> DataFrame:
    """Unpivot active postings to one row per ``side``, with its ``account_id`` and ``tax_amount``."""
    stack_args = [
        value for side in SIDES for value in (lit(side), f"{side}_id", f"tax_{side}")
    ]
    return postings.where(col("is_active") == 1).select(
        "posting_id",
        "posting_date",
        "amount",
        stack(lit(len(SIDES)), *stack_args).alias("side", "account_id", "tax_amount"),
    )


def get_linked_accounts(lookups: Lookups, accounts: DataFrame) -> DataFrame:
    """Return the unified accounts linked to legacy accounts, one row per ``legacy_key``.

    An inner join lets the small lookup be broadcast, so the accounts are scanned but not shuffled.
    """
    links = lookups.legacy_accounts.select("legacy_key", "account_id", "currency")
    return accounts.join(broadcast_if_small(links), "account_id")


def audit_account_links(lookups: Lookups, accounts: DataFrame) -> DataFrame:
    """Return every legacy account with its linked unified account, if one exists."""
    linked_accounts = get_linked_accounts(lookups, accounts).select(
        "legacy_key",
        col("code").alias("account_code"),
        col("title").alias("account_title"),
        lit(True).alias("is_linked"),
    )
    return (
        lookups.legacy_accounts.select("legacy_key", "legacy_number", "account_id")
        .join(linked_accounts, "legacy_key", "left")
        .withColumn("is_linked", holds(col("is_linked")))
    )


def reconcile_charts(operations: DataFrame, postings: DataFrame) -> DataFrame:
    """Return operations whose active entries exist in only one chart or have mismatched totals."""

    def select_active_amounts(df: DataFrame, output_col: str) -> DataFrame:
        active = df.where((col("is_active") == 1) & col("operation_id").isNotNull())
        return active.select("operation_id", or_zero("amount").alias(output_col))

    legacy_entries = inline(
        select_struct_fields("legacy_postings", "amount", "is_active")
    )
    legacy_amount = col("legacy_amount")
    unified_amount = col("unified_amount")
    mismatch_type = (
        when(unified_amount.isNull(), "legacy_only")
        .when(legacy_amount.isNull(), "unified_only")
        .when(legacy_amount != unified_amount, "amount")
    )
    return (
        select_active_amounts(
            operations.select("operation_id", legacy_entries), "legacy_amount"
        )
        .unionByName(
            select_active_amounts(postings, "unified_amount"), allowMissingColumns=True
        )
        .groupBy("operation_id")
        .agg(
            F.sum(legacy_amount).alias("legacy_amount"),
            F.sum(unified_amount).alias("unified_amount"),
        )
        .withColumn("problem", mismatch_type)
        .where(col("problem").isNotNull())
    )
