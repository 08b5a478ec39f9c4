"""Resolve and correct account tax treatments, and audit postings against them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, substring, when

from lendscope.functions.nulls import MONEY, holds, or_zero
from lendscope.operators.ledger.accounts import explode_posting_sides
from lendscope.operators.lookups import Lookups
from lendscope.plans.skew import split_join

TAX_EQUALS_BOOK = 0
TAX_IS_ZERO = 1
TAX_MAY_DIFFER = 2
TAX_KIND_NAMES = {
    TAX_EQUALS_BOOK: "tax equals book",
    TAX_IS_ZERO: "tax is zero",
    TAX_MAY_DIFFER: "may differ",
}

# Balance groups, balance accounts and system accounts for cash, bank and digital currency.
MONEY_GROUPS = ("202", "205", "207")
MONEY_BALANCE_CODES = ("20202", "20501", "20701")
MONEY_SYSTEM_CODES = ("cash.till", "bank.current", "bank.digital")


def _with_balance_code(accounts: DataFrame) -> DataFrame:
    return accounts.withColumn("balance_code", substring("code", 1, 5))


def get_balance_tax_kinds(lookups: Lookups, balance_codes: Sequence[str]) -> DataFrame:
    """Return the configured tax treatment and its name for the given balance accounts."""
    kind_name = coalesce(
        *(when(col("tax_kind") == kind, name) for kind, name in TAX_KIND_NAMES.items())
    )
    return lookups.of_kind(
        "balance",
        col("ref_key").alias("balance_code"),
        "title",
        "tax_kind",
        kind_name.alias("tax_kind_name"),
    ).where(col("balance_code").isin(list(balance_codes)))


def get_system_tax_kinds(
    accounts: DataFrame, lookups: Lookups, balance_codes: Sequence[str]
) -> DataFrame:
    """Return the distinct system accounts and their tax treatments for the given balance codes."""
    return (
        _with_balance_code(accounts)
        .where(col("balance_code").isin(list(balance_codes)))
        .join(lookups.system_accounts, "system_key")
        .select("balance_code", "system_code", col("system_kind").alias("tax_kind"))
        .distinct()
    )


def with_tax_kind(accounts: DataFrame, lookups: Lookups) -> DataFrame:
    """Add ``tax_kind`` from the system account, falling back to the balance account, then to 0."""
    system_kind = col("system_kind")
    balance_kind = col("balance_kind")
    return (
        _with_balance_code(accounts)
        .join(lookups.system_accounts, "system_key", "left")
        .join(lookups.balance_accounts, "balance_code", "left")
        .withColumn(
            "tax_kind", coalesce(system_kind, balance_kind, lit(TAX_EQUALS_BOOK))
        )
        .withColumn("is_overridden", holds(system_kind != balance_kind))
    )


def tax_amount(amount: Column, tax_kind: Column) -> Column:
    """Return the tax amount for a book amount under the given tax treatment."""
    return when(tax_kind == TAX_IS_ZERO, 0).otherwise(amount).cast(MONEY)


def audit_posting_tax(
    postings: DataFrame, accounts: DataFrame, lookups: Lookups
) -> DataFrame:
    """Return the sides of active postings whose tax amount violates the account's tax treatment."""
    auditable_accounts = (
        with_tax_kind(accounts, lookups)
        .select("account_id", "tax_kind")
        .where(col("tax_kind").isin(TAX_EQUALS_BOOK, TAX_IS_ZERO))
    )
    return (
        split_join(explode_posting_sides(postings), auditable_accounts, ["account_id"])
        .withColumn("expected", tax_amount(col("amount"), col("tax_kind")))
        .where(~col("tax_amount").eqNullSafe(col("expected")))
        .select(
            "posting_id", "side", "account_id", "tax_kind", "tax_amount", "expected"
        )
    )


def correct_tax_kind(
    system_accounts: DataFrame, system_codes: Sequence[str], tax_kind: int
) -> DataFrame:
    """Set ``tax_kind`` on the given system accounts, recording old values and flagging changes."""
    old_kind = col("tax_kind")
    is_changed = holds(
        col("system_code").isin(list(system_codes))
    ) & ~old_kind.eqNullSafe(tax_kind)
    new_kind = when(is_changed, tax_kind).otherwise(old_kind)
    return system_accounts.withColumns(
        {"tax_kind": new_kind, "old_tax_kind": old_kind, "changed": is_changed}
    )


def with_accounts_affected(corrections: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the number of accounts affected by each change to the output of ``correct_tax_kind``."""
    affected_count = or_zero(when(col("changed"), col("count")))
    return corrections.join(
        accounts.groupBy("system_key").count(), "system_key", "left"
    ).select(*corrections.columns, affected_count.alias("accounts_affected"))
