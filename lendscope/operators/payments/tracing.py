"""Trace gateway messages to the journal, both charts of accounts and the cash register."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    lower,
    max_by,
    posexplode,
    posexplode_outer,
    trim,
)

from lendscope.functions.lists import element_count
from lendscope.functions.nulls import or_zero
from lendscope.operators.ledger.accounts import with_accounts
from lendscope.operators.lookups import Lookups
from lendscope.operators.payments.messages import (
    DIGITAL_METHOD,
    extract_message_fields,
    deduplicate_messages,
    filter_processed_payments,
)
from lendscope.plans.forests import find_roots
from lendscope.plans.skew import find_hot_keys, salted_join


def join_operations_to_messages(
    selected_operations: DataFrame,
    journal: DataFrame,
    messages: DataFrame | None = None,
) -> DataFrame:
    """Pair each selected operation with its own ``message_id`` and that of its parent.

    ``selected_operations`` is any subset of ``journal`` that retains its three id columns. If
    deduplicated ``messages`` are given, the result is limited to them and includes their columns.
    ``is_linked`` is true when the operation references the message directly. Direct and inherited
    links are built separately and are disjoint, which avoids both an OR join and a distinct.
    """
    has_message = col("message_id").isNotNull()
    hot_keys = (
        None
        if messages is None
        else find_hot_keys(journal.where(has_message), ["message_id"])
    )

    def join_messages(df: DataFrame) -> DataFrame:
        linked = df.where(has_message)
        if messages is None:
            return linked
        return salted_join(
            linked, messages, ["message_id"], spread_by="operation_id", hot=hot_keys
        )

    parents = join_messages(journal.select("operation_id", "message_id"))
    children = salted_join(
        selected_operations.where(col("parent_id").isNotNull()).withColumnRenamed(
            "message_id", "own_id"
        ),
        parents.withColumnRenamed("operation_id", "parent_id"),
        ["parent_id"],
        spread_by="operation_id",
    ).where(~col("message_id").eqNullSafe(col("own_id")))
    return (
        join_messages(selected_operations)
        .withColumn("is_linked", lit(True))
        .unionByName(children.drop("own_id").withColumn("is_linked", lit(False)))
    )


def trace_operations(messages: DataFrame, operations: DataFrame) -> DataFrame:
    """Return the operations that reference each message, plus their direct children."""
    return _join_to_deduplicated_messages(
        messages, operations, operations, "transaction_id"
    ).select(
        "message_id",
        "operation_id",
        "transaction_id",
        "is_linked",
        "parent_id",
        "op_date",
        "op_type",
        "subtype",
        "is_deleted",
        "memo",
    )


def trace_receipt_accounts(
    messages: DataFrame, operations: DataFrame, accounts: DataFrame, lookups: Lookups
) -> DataFrame:
    """Return each message's receiving account in both charts, along with the account kind."""
    receipt_operations = operations.where(col("account_kind").isNotNull())
    with_account_codes = salted_join(
        _join_to_deduplicated_messages(messages, operations, receipt_operations),
        accounts.select("account_id", col("code").alias("account_code")),
        ["account_id"],
        "left",
        spread_by="operation_id",
        hot=find_hot_keys(receipt_operations, ["account_id"]),
    )
    return lookups.with_legacy_number(
        with_account_codes, "legacy_id", "legacy_number"
    ).select(
        "message_id",
        "operation_id",
        "account_kind",
        "legacy_id",
        "legacy_number",
        "account_code",
    )


def trace_legacy_postings(
    messages: DataFrame, operations: DataFrame, lookups: Lookups
) -> DataFrame:
    """Return each message's legacy-chart postings with their debit and credit account numbers."""
    return _extract_legacy_postings(
        _join_to_deduplicated_messages(messages, operations, operations), lookups
    )


def trace_postings(
    messages: DataFrame,
    operations: DataFrame,
    postings: DataFrame,
    accounts: DataFrame,
    lookups: Lookups,
) -> DataFrame:
    """Return each message's unified-chart postings whose accounts and system accounts exist."""
    traced_operations = _join_to_deduplicated_messages(
        messages, operations, operations
    ).select("message_id", "operation_id")
    account_details = accounts.join(lookups.system_accounts, "system_key").select(
        "account_id", "code", col("system_code").alias("system")
    )
    message_postings = salted_join(
        postings, traced_operations, ["operation_id"], spread_by="posting_id"
    )
    return with_accounts(message_postings, account_details, ledger=postings).select(
        "message_id",
        "posting_id",
        "operation_id",
        "debit_code",
        "debit_system",
        "credit_code",
        "credit_system",
        "amount",
        "tax_debit",
        "tax_credit",
        "is_active",
    )


def trace_fiscal_receipts(messages: DataFrame, operations: DataFrame) -> DataFrame:
    """Return each message's fiscal receipt entries; an empty receipt has ``entry_pos`` 0."""
    return (
        _join_to_deduplicated_messages(
            messages, operations, operations.where(element_count("receipts") > 0)
        )
        .select(
            "message_id",
            "operation_id",
            posexplode("receipts").alias("index", "receipt"),
        )
        .select("*", posexplode_outer("receipt.entries").alias("entry_index", "entry"))
        .select(
            "message_id",
            "operation_id",
            (col("index") + 1).alias("receipt_pos"),
            or_zero(col("entry_index") + 1).alias("entry_pos"),
            "receipt.*",
            "entry.*",
        )
        .drop("entries")
    )


def latest_comparison_postings(
    messages: DataFrame,
    operations: DataFrame,
    lookups: Lookups,
    gateways: Sequence[str],
    limit: int,
    excluded_transaction_id: str | None = None,
) -> DataFrame:
    """Return the latest legacy postings of the gateways' payments, excluding the one under test.

    ``excluded_transaction_id`` defaults to the latest digital transaction.
    """
    payments = extract_message_fields(
        filter_processed_payments(messages).where(
            col("gateway").isin(*gateways) & col("transaction_id").isNotNull()
        )
    )
    if excluded_transaction_id is None:
        latest_digital = payments.where(lower(trim("method")) == DIGITAL_METHOD).agg(
            max_by("transaction_id", "message_id").alias("transaction_id")
        )
        # Safe to broadcast: a global aggregate has exactly one row.
        comparison_payments = payments.join(
            broadcast(latest_digital), "transaction_id", "left_anti"
        )
    else:
        comparison_payments = payments.where(
            col("transaction_id") != excluded_transaction_id
        )
    postings = _extract_legacy_postings(operations, lookups).withColumnRenamed(
        "amount", "posted"
    )
    hot_keys = find_hot_keys(operations.dropna(subset="message_id"), ["message_id"])
    return (
        salted_join(
            postings,
            comparison_payments,
            ["message_id"],
            spread_by="operation_id",
            hot=hot_keys,
        )
        .select(
            "message_id",
            "operation_id",
            "posting_no",
            "transaction_id",
            "amount",
            "method",
            "fee_text",
            "debit_number",
            "posted",
        )
        .orderBy(desc("message_id"), "operation_id", "posting_no")
        .limit(limit)
    )


def resolve_root_operations(operations: DataFrame) -> DataFrame:
    """Return each operation with the root of its correction chain and the root's message id."""
    nodes = operations.select("operation_id", "parent_id", "message_id")
    roots = find_roots(nodes.toDF("node", "parent", "tag"))
    return roots.toDF("operation_id", "root_id", "depth", "root_message_id")


def _join_to_deduplicated_messages(
    messages: DataFrame,
    journal: DataFrame,
    selected_operations: DataFrame,
    *columns: str
) -> DataFrame:
    return join_operations_to_messages(
        selected_operations, journal, deduplicate_messages(messages, *columns)
    )


def _extract_legacy_postings(operations: DataFrame, lookups: Lookups) -> DataFrame:
    postings = operations.select(
        "message_id",
        "operation_id",
        posexplode("legacy_postings").alias("index", "entry"),
    ).select(
        "message_id", "operation_id", (col("index") + 1).alias("posting_no"), "entry.*"
    )
    postings = lookups.with_legacy_number(postings, "debit_key", "debit_number")
    postings = lookups.with_legacy_number(postings, "credit_key", "credit_number")
    return postings.select(
        "message_id",
        "operation_id",
        "posting_no",
        "debit_number",
        "credit_number",
        "amount",
        "currency",
        "detail",
        "is_active",
    )
