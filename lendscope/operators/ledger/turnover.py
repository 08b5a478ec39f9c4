"""Daily account turnovers and balances."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from lendscope.functions.nulls import MONEY_TOTAL, sum_or_zero
from lendscope.operators.ledger.accounts import (
    SIDES,
    explode_posting_sides,
    with_accounts,
)
from lendscope.plans.sizing import prefilter


def compute_turnover_for_prefix(
    postings: DataFrame, accounts: DataFrame, prefix: str
) -> DataFrame:
    """Aggregate active postings by day and account code pair, where either code has the prefix."""
    active_postings = postings.where(
        (col("is_active") == 1) & col("posting_date").isNotNull()
    )
    matching_accounts = accounts.where(col("code").startswith(prefix)).select(
        "account_id"
    )
    candidates = prefilter(
        active_postings, ["debit_id", "credit_id"], matching_accounts
    )
    return (
        with_accounts(candidates, accounts.select("account_id", "code"))
        .where(
            col("debit_code").startswith(prefix) | col("credit_code").startswith(prefix)
        )
        .groupBy("posting_date", "debit_code", "credit_code")
        .agg(F.sum("amount").alias("amount"), count("*").alias("posting_count"))
    )


def compute_daily_balances(postings: DataFrame) -> DataFrame:
    """Compute each account's daily debit turnover, credit turnover and closing balance.

    The running sum uses daily totals, so even a hot account's window partition has one row per day.
    """
    complete_postings = postings.dropna(
        subset=["posting_date", "debit_id", "credit_id", "amount"]
    )
    turnovers = (
        sum_or_zero(when(col("side") == side, col("amount"))).alias(f"{side}_turnover")
        for side in SIDES
    )
    running_window = Window.partitionBy("account_id").orderBy("posting_date")
    balance = F.sum(col("debit_turnover") - col("credit_turnover")).over(running_window)
    return (
        explode_posting_sides(complete_postings)
        .groupBy("account_id", "posting_date")
        .agg(*turnovers)
        .withColumn("balance", balance.cast(MONEY_TOTAL))
    )
