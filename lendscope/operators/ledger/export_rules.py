"""Rules that select postings for export to the accounting system and classify the rest."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_overlap,
    col,
    count,
    lit,
    when,
)

from lendscope.functions.nulls import holds, sum_or_zero
from lendscope.operators.ledger.accounts import with_accounts
from lendscope.operators.lookups import DIGITAL_BALANCE_CODE, HEAD_OFFICE, Lookups
from lendscope.plans.sizing import collect_reference_rows


class CodeRule(NamedTuple):
    """An export rule that matches debit and credit account codes exactly or by prefix.

    A prefix rule applies only when the credit account belongs to a branch, not to head office.
    """

    debit_code: str
    credit_code: str
    is_prefix: bool


@dataclass(frozen=True)
class ExportRules:
    """Inclusion and exclusion rules for the ledger export.

    Postings that debit a ``barred_debits`` system account and credit a ``barred_credits`` one are
    always excluded. Others are exported if either side's system account is flagged for export,
    either side's code starts with ``exported_prefix``, or any of the ``code_rules`` matches.
    """

    code_rules: tuple[CodeRule, ...] = ()
    exported_prefix: str = DIGITAL_BALANCE_CODE
    barred_debits: tuple[str, ...] = ("bank.current", "bank.special")
    barred_credits: tuple[str, ...] = ("gateways.cleared",)

    @classmethod
    def from_lookups(cls, lookups: Lookups) -> "ExportRules":
        rule_rows = (
            lookups.rows.where(col("kind").isin("export_pair", "export_prefix"))
            .select(
                "debit_code",
                "credit_code",
                (col("kind") == "export_prefix").alias("prefix"),
            )
            .dropna()
        )
        return cls(
            tuple(
                CodeRule(*row)
                for row in collect_reference_rows(rule_rows, "export rules")
            )
        )


def classify_postings(
    postings: DataFrame,
    accounts: DataFrame,
    lookups: Lookups,
    rules: ExportRules | None = None,
) -> DataFrame:
    """Add each posting's export status as the ``fate`` column.

    The first matching status applies: inactive, unmatched, excluded, undecided (a null system code
    makes the exclusion check inconclusive), exported or no_rule.
    """
    export_status = (
        when(~holds(col("is_active") == 1), "inactive")
        .when(
            col("debit_exports").isNull() | col("credit_exports").isNull(), "unmatched"
        )
        .when(_is_excluded(), "excluded")
        .when(_is_excluded().isNull(), "undecided")
        .when(_matches_any_rule(), "exported")
        .otherwise("no_rule")
    )
    account_flags = _build_account_rule_flags(accounts, lookups, rules)
    return with_accounts(postings, account_flags, "left").select(
        *postings.columns, export_status.alias("fate")
    )


def get_exported_postings(
    postings: DataFrame,
    accounts: DataFrame,
    lookups: Lookups,
    rules: ExportRules | None = None,
) -> DataFrame:
    """Return one row per posting to export, with its debit and credit summary accounts."""
    return (
        with_accounts(
            postings.where(col("is_active") == 1),
            _build_account_rule_flags(accounts, lookups, rules),
        )
        .where(~_is_excluded() & _matches_any_rule())
        .select(*postings.columns, "debit_common_id", "credit_common_id")
    )


def summarise_export_coverage(
    postings: DataFrame, accounts: DataFrame, lookups: Lookups
) -> DataFrame:
    """Aggregate posting counts and amounts by day and export status."""
    return (
        classify_postings(postings, accounts, lookups)
        .groupBy("posting_date", "fate")
        .agg(count("*").alias("posting_count"), sum_or_zero("amount").alias("amount"))
    )


def _build_account_rule_flags(
    accounts: DataFrame, lookups: Lookups, rules: ExportRules | None
) -> DataFrame:
    """Precompute rule matches per account to keep string columns out of the join with postings."""
    rules = rules or ExportRules.from_lookups(lookups)
    is_exported = (col("is_exported") == 1) | col("code").startswith(
        rules.exported_prefix
    )
    is_branch = col("region_code") != HEAD_OFFICE
    return accounts.join(lookups.system_accounts, "system_key").select(
        "account_id",
        "common_id",
        holds(is_exported).alias("exports"),
        col("system_code").isin(*rules.barred_debits).alias("bars_as_debit"),
        col("system_code").isin(*rules.barred_credits).alias("bars_as_credit"),
        _matching_rule_ids(rules, "debit_code", lit(True)).alias("rules_as_debit"),
        _matching_rule_ids(rules, "credit_code", is_branch).alias("rules_as_credit"),
    )


def _matching_rule_ids(
    rules: ExportRules, code_field: str, prefix_applies: Column
) -> Column:
    """Return the indices of the code rules whose ``code_field`` matches the account's code."""
    code = col("code")
    conditions = (
        (
            prefix_applies & code.startswith(getattr(rule, code_field))
            if rule.is_prefix
            else code == getattr(rule, code_field)
        )
        for rule in rules.code_rules
    )
    rule_ids = array(
        *(when(condition, i).otherwise(-1) for i, condition in enumerate(conditions))
    )
    return array_remove(rule_ids, -1)


def _is_excluded() -> Column:
    return col("debit_bars_as_debit") & col("credit_bars_as_credit")


def _matches_any_rule() -> Column:
    matches_code_rule = arrays_overlap("debit_rules_as_debit", "credit_rules_as_credit")
    return col("debit_exports") | col("credit_exports") | matches_code_rule
