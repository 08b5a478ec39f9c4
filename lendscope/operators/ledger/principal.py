"""Reconciliation of outstanding loan principal across the ledger, journal and debt list."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, when

from lendscope.functions.lists import select_struct_fields
from lendscope.functions.nulls import money_or_zero
from lendscope.operators.ledger.accounts import explode_posting_sides
from lendscope.operators.lending.debt import DEBT_LIST, filter_debt_lines
from lendscope.plans.skew import salted_join


def reconcile_principal(
    loans: DataFrame,
    loan_accounts: DataFrame,
    postings: DataFrame,
    operations: DataFrame,
    debt_lines: DataFrame,
    report_date: date,
) -> DataFrame:
    """Return each loan's principal from all three sources and the first matching ``outcome``.

    The ledger and the debt list are both compared with the journal. Each source is aggregated
    before it is joined to the loans.
    """
    signed_amount = when(col("side") == "debit", col("amount")).otherwise(
        -col("amount")
    )
    balances = (
        explode_posting_sides(postings.where(col("posting_date") <= report_date))
        .groupBy("account_id")
        .agg(F.sum(signed_amount).alias("ledger"))
    )
    principal_accounts = loan_accounts.where(col("role") == "principal")
    journal_amounts = (
        operations.where(col("op_date") <= report_date)
        .select(
            "loan_id",
            inline(
                select_struct_fields("splits", "principal", "member_no", "is_active")
            ),
        )
        .where((col("is_active") == 1) & (col("member_no") == 0))
        .select("loan_id", col("principal").alias("journal"))
    )
    listed_amounts = filter_debt_lines(debt_lines, DEBT_LIST).select(
        "loan_id", col("principal").alias("listed")
    )
    totals = (
        journal_amounts.unionByName(listed_amounts, allowMissingColumns=True)
        .groupBy("loan_id")
        .agg(F.sum("journal").alias("journal"), F.sum("listed").alias("listed"))
    )

    ledger_principal = when(col("account_id").isNotNull(), money_or_zero("ledger"))
    journal_principal = money_or_zero("journal")
    listed_principal = money_or_zero("listed")
    outcome = (
        when(ledger_principal.isNull(), "no_account")
        .when(ledger_principal != journal_principal, "ledger_differs")
        .when(listed_principal != journal_principal, "list_differs")
        .otherwise("agrees")
    )
    loan_balances = salted_join(
        principal_accounts, balances, ["account_id"], "left", spread_by="loan_id"
    )
    return (
        loans.join(loan_balances, "loan_id", "left")
        .join(totals, "loan_id", "left")
        .select(
            "loan_id",
            "account_id",
            ledger_principal.alias("ledger_principal"),
            journal_principal.alias("journal_principal"),
            listed_principal.alias("listed_principal"),
            outcome.alias("outcome"),
        )
    )
