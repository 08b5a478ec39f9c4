"""Book routed payments as operations, legacy and unified postings, and cash-register receipts."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnull,
    lit,
    posexplode,
    shiftleft,
    struct,
    when,
)

from lendscope.functions.nulls import holds
from lendscope.operators.ledger.accounts import get_linked_accounts
from lendscope.operators.ledger.tax import tax_amount, with_tax_kind
from lendscope.operators.lookups import Lookups
from lendscope.operators.payments.allocation import EXCESS, allocate_payments
from lendscope.operators.payments.journal import (
    CASHLESS,
    CHARGE,
    GATEWAY_FEE,
    REPAYMENT,
)
from lendscope.operators.payments.messages import PROCESSED
from lendscope.plans.lineage import materialize
from lendscope.plans.sizing import broadcast_if_small
from lendscope.plans.skew import find_hot_keys, salted_join

# Maps each payment component to the role of the loan account it is credited to.
CREDITED_ROLES = {
    "charges": "interest",
    "interest": "interest",
    "principal": "principal",
    EXCESS: "principal",
}
FEE_PURPOSE = "fee"

# IDs are derived from the message ID, so they are deterministic across reruns. They are unique
# within the booking; the journal's own IDs are assigned at load time.
_ENTRY_BITS = 3

_ROLES = ("interest", "principal")
_TRANSACTION_KEY = ["gateway", "transaction_id"]


class Booking(NamedTuple):
    """The result of booking payments.

    Attributes:
        entries: One row per posting, with both legacy and unified accounts.
        held: Payments held because they failed validation.
    """

    entries: DataFrame
    held: DataFrame

    def where(self, condition: Column) -> "Booking":
        """Filter both DataFrames. Debt settled by excluded payments is not reallocated."""
        return Booking(self.entries.where(condition), self.held.where(condition))

    def listing(self) -> DataFrame:
        """Return one row per payment and ``entry``: a posting, a receipt or a hold reason."""
        account_cols = ("debit_key", "credit_key", "debit_id", "credit_id")
        postings = self.entries.withColumnRenamed("purpose", "entry")
        receipts = postings.where("on_receipt").withColumn("entry", lit("receipt"))
        held = self.held.select("message_id", col("reason").alias("entry"))
        return (
            postings.select("message_id", "entry", "amount", *account_cols)
            .unionByName(
                receipts.select("message_id", "entry", "amount"),
                allowMissingColumns=True,
            )
            .unionByName(held, allowMissingColumns=True)
        )


def book_payments(
    routed: DataFrame,
    loans: DataFrame,
    opening_debts: DataFrame,
    loan_accounts: DataFrame,
    accounts: DataFrame,
    lookups: Lookups,
) -> Booking:
    """Book each payment from ``route_payments`` in full, or hold it with a ``reason``.

    Payments are applied to the loan's opening debt by ``allocate_payments`` and credited to the
    loan's accounts. The gateway fee is booked as a child operation that transfers the fee from the
    receiving account to the gateway's fee account.
    """
    linked_accounts = materialize(
        with_tax_kind(get_linked_accounts(lookups, accounts), lookups).select(
            "legacy_key", "currency", "account_id", "tax_kind"
        )
    )
    routed = materialize(
        routed.withColumn("is_processed", holds(col("status") == PROCESSED))
    )
    accounts_by_loan = _resolve_loan_accounts(loan_accounts, accounts, lookups)
    known_loans = loans.select("loan_id", lit(True).alias("has_loan"))
    validated = materialize(
        _validate_payments(
            routed,
            known_loans.join(accounts_by_loan, "loan_id", "left"),
            linked_accounts,
        )
    )
    is_held = col("reason").isNotNull()
    entries = _build_entries(
        allocate_payments(validated.where(~is_held), opening_debts)
    )
    held_cols = [
        "message_id",
        "received_at",
        "is_processed",
        "gateway",
        "loan_id",
        "amount",
        "reason",
    ]
    return Booking(entries, validated.where(is_held).select(held_cols))


def _resolve_loan_accounts(
    loan_accounts: DataFrame, accounts: DataFrame, lookups: Lookups
) -> DataFrame:
    """Return each loan's account per role, or null if missing from either chart of accounts."""
    legacy_keys = broadcast_if_small(
        lookups.of_kind("legacy", col("ref_key").alias("legacy_key"))
    )
    matched = salted_join(
        loan_accounts.withColumnRenamed("legacy_id", "legacy_key").join(
            legacy_keys, "legacy_key"
        ),
        with_tax_kind(accounts, lookups),
        ["account_id"],
        spread_by="loan_id",
    )
    role_exprs = {
        f"{role}_account": when(col("role") == role, _account_struct())
        for role in _ROLES
    }
    return matched.groupBy("loan_id").agg(
        *(F.max(expr).alias(name) for name, expr in role_exprs.items())
    )


def _account_struct() -> Column:
    return struct("legacy_key", "account_id", "tax_kind")


def _validate_payments(
    routed: DataFrame, known_loans: DataFrame, linked_accounts: DataFrame
) -> DataFrame:
    """Add each payment's accounts and its first failed check as ``reason`` (null if valid)."""

    def build_account_lookup(
        key_col: str, account_col: str, *extra_cols: str
    ) -> DataFrame:
        df = linked_accounts.select("legacy_key", _account_struct(), *extra_cols)
        return broadcast_if_small(df.toDF(key_col, account_col, *extra_cols))

    is_missing_account = col("fee_due") & isnull("fee_account")
    for role in ("receiving", *_ROLES):
        is_missing_account |= isnull(f"{role}_account")
    reason = (
        when(col("message_id") != col("first_id"), "duplicate")
        .when(isnull("fee") | ~holds(col("amount") > 0), "bad_amount")
        .when(isnull("has_loan"), "no_loan")
        .when(is_missing_account, "no_account")
    )
    joined = routed
    for join_keys, lookup in (
        (["loan_id"], known_loans),
        (_TRANSACTION_KEY, _find_retried_transactions(routed)),
    ):
        hot_keys = find_hot_keys(routed, join_keys)
        joined = salted_join(
            joined, lookup, join_keys, "left", spread_by="message_id", hot=hot_keys
        )
    return (
        joined.join(
            build_account_lookup("debit_key", "receiving_account", "currency"),
            "debit_key",
            "left",
        )
        .join(build_account_lookup("fee_key", "fee_account"), "fee_key", "left")
        .withColumn("reason", reason)
    )


def _find_retried_transactions(routed: DataFrame) -> DataFrame:
    """Return gateway transactions received more than once, each with its earliest message's ID."""
    first_message = F.min(struct("received_at", "message_id"))
    return (
        routed.groupBy(*_TRANSACTION_KEY)
        .agg(when(count("*") > 1, first_message["message_id"]).alias("first_id"))
        .dropna()
    )


def _build_entries(allocated: DataFrame) -> DataFrame:
    """Build one posting per payment component and one for the fee, skipping zero amounts."""

    def build_entry(purpose: str, debit_role: str, credit_role: str) -> Column:
        roles = {"debit": debit_role, "credit": credit_role}
        account_cols = (
            col(f"{role}_account").alias(side) for side, role in roles.items()
        )
        return struct(
            lit(purpose).alias("purpose"), col(purpose).alias("amount"), *account_cols
        )

    candidate_entries = array(
        *(
            build_entry(purpose, "receiving", role)
            for purpose, role in CREDITED_ROLES.items()
        ),
        build_entry(FEE_PURPOSE, "fee", "receiving"),
    )
    payment_cols = [
        "message_id",
        "loan_id",
        "received_at",
        "is_processed",
        "account_kind",
        "currency",
    ]
    is_fee = col("purpose") == FEE_PURPOSE
    amount = col("amount")
    root_id = shiftleft("message_id", _ENTRY_BITS)
    return (
        allocated.select(
            *payment_cols, posexplode(candidate_entries).alias("index", "entry")
        )
        .select(*payment_cols, "index", "entry.*")
        .where(amount != 0)
        .select(
            (root_id + col("index")).alias("posting_id"),
            (root_id + is_fee.cast("int")).alias("operation_id"),
            when(is_fee, root_id).alias("parent_id"),
            "message_id",
            "loan_id",
            "received_at",
            "is_processed",
            when(is_fee, CHARGE).otherwise(REPAYMENT).alias("op_type"),
            when(is_fee, GATEWAY_FEE).otherwise(CASHLESS).alias("subtype"),
            when(~is_fee, col("account_kind")).alias("account_kind"),
            "purpose",
            "amount",
            "currency",
            col("debit.legacy_key").alias("debit_key"),
            col("credit.legacy_key").alias("credit_key"),
            col("debit.account_id").alias("debit_id"),
            col("credit.account_id").alias("credit_id"),
            tax_amount(amount, col("debit.tax_kind")).alias("tax_debit"),
            tax_amount(amount, col("credit.tax_kind")).alias("tax_credit"),
            (col("purpose") == "interest").alias("on_receipt"),
        )
    )
