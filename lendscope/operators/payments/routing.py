"""Determine each payment's debit account, fee and account kind."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, trim, when

from lendscope.functions.nulls import MONEY, holds
from lendscope.functions.payloads import FEE_FIELD, parse_amount, payload_field
from lendscope.operators.lookups import DIGITAL_LEGACY_NUMBER, HEAD_OFFICE, Lookups
from lendscope.operators.payments.messages import (
    HOME_COUNTRY,
    is_digital,
    deduplicate_messages,
    filter_payments,
)
from lendscope.plans.sizing import broadcast_if_small
from lendscope.plans.skew import find_hot_keys, salted_join

# Values of account_kind: funds are received directly in a bank account or through an agent.
DIRECT_TO_BANK = 2
THROUGH_AGENT = 3

_MESSAGE_COLUMNS = (
    "transaction_id",
    "status",
    "gateway",
    "country",
    "loan_id",
    "amount",
)


@dataclass(frozen=True)
class RoutingRules:
    """Overrides for a gateway's default debit account and reported fee.

    Account numbers refer to head office legacy accounts denominated in ``currency``.

    Attributes:
        digital_account: Account for digital-currency payments, regardless of gateway or product.
        partner_marker: Product code substring that identifies partner loans, whose home-country
            payments are routed separately.
        partner_account: Account for partner payments, unless ``partner_accounts`` overrides it
            for the gateway.
        fee_gateways: Gateways that report a fee in their payloads.
        waiver_ends: First date on which digital payments incur fees; ``None`` means no expiry.
    """

    currency: str = "810"
    digital_account: str = DIGITAL_LEGACY_NUMBER
    partner_marker: str = ".partner_pack."
    partner_account: str = "52-03/8"
    partner_accounts: Mapping[str, str] = field(
        default_factory=lambda: {"gate_b": "52-03/9"}
    )
    fee_gateways: tuple[str, ...] = ("gate_a", "gate_b", "gate_c", "gate_d")
    waiver_ends: date | None = None

    def reported_fee(self) -> Column:
        """Return the payload's fee as a positive cost, or null if it cannot be parsed."""
        fee_text = trim(payload_field(col("payload"), FEE_FIELD))
        has_fee = col("gateway").isin(*self.fee_gateways) & (fee_text != "")
        return when(has_fee, -parse_amount(fee_text)).otherwise(0).cast(MONEY)


STANDARD_ROUTING = RoutingRules()


def decide_routes(
    messages: DataFrame,
    lookups: Lookups,
    loans: DataFrame,
    rules: RoutingRules = STANDARD_ROUTING,
) -> DataFrame:
    """Return deduplicated payments with their route and routing ``outcome``, without payloads.

    The outcome is 'skipped' for an unknown or unnamed gateway, which leaves the route null;
    'no_account' or 'bad_fee' if the debit account or fee is null; otherwise 'routed'.
    """
    payments = deduplicate_messages(
        filter_payments(messages),
        *_MESSAGE_COLUMNS,
        is_digital().alias("is_digital"),
        rules.reported_fee().alias("reported_fee"),
    )
    partner_loans = loans.where(
        lower("product_code").contains(rules.partner_marker)
    ).select("loan_id", lit(True).alias("is_partner"))
    is_known_gateway = holds(col("gateway_title") != "")
    is_fee_waived = col("is_digital")
    if rules.waiver_ends is not None:
        is_fee_waived &= col("received_at").cast("date") < rules.waiver_ends
    uses_default_account = col("legacy_number").isNull()
    route = {
        "debit_key": when(uses_default_account, col("usual_key")).otherwise(
            col("special_key")
        ),
        "fee": when(is_fee_waived, 0).otherwise(col("reported_fee")),
        "account_kind": when(col("fee_key") != "", DIRECT_TO_BANK).otherwise(
            THROUGH_AGENT
        ),
    }
    outcome = (
        when(~is_known_gateway, "skipped")
        .when(route["debit_key"].isNull(), "no_account")
        .when(route["fee"].isNull(), "bad_fee")
        .otherwise("routed")
    )
    hot_keys = find_hot_keys(messages, ["loan_id"])
    return (
        salted_join(
            payments,
            partner_loans,
            ["loan_id"],
            "left",
            spread_by="message_id",
            hot=hot_keys,
        )
        .join(lookups.gateways, "gateway", "left")
        .withColumn("legacy_number", _override_account_number(rules))
        .join(
            _get_head_office_accounts(lookups, rules.currency), "legacy_number", "left"
        )
        .select(
            "message_id",
            "received_at",
            *_MESSAGE_COLUMNS,
            "is_digital",
            *(
                when(is_known_gateway, value).alias(name)
                for name, value in route.items()
            ),
            (is_known_gateway & holds(route["fee"] != 0)).alias("fee_due"),
            "fee_key",
            outcome.alias("outcome"),
        )
    )


def route_payments(
    messages: DataFrame,
    lookups: Lookups,
    loans: DataFrame,
    rules: RoutingRules = STANDARD_ROUTING,
) -> DataFrame:
    """Return the output of ``decide_routes``, filtered to known gateways."""
    return decide_routes(messages, lookups, loans, rules).where(
        col("outcome") != "skipped"
    )


def _override_account_number(rules: RoutingRules) -> Column:
    """Return the account number that overrides the gateway's default, or null if none applies."""
    gateway_overrides = (
        when(col("gateway") == g, n) for g, n in rules.partner_accounts.items()
    )
    return when(col("is_digital"), rules.digital_account).when(
        col("is_partner") & (col("country") == HOME_COUNTRY),
        coalesce(*gateway_overrides, lit(rules.partner_account)),
    )


def _get_head_office_accounts(lookups: Lookups, currency: str) -> DataFrame:
    head_office_accounts = lookups.legacy_accounts.where(
        (col("region_code") == HEAD_OFFICE) & (col("currency") == currency)
    )
    return broadcast_if_small(
        head_office_accounts.groupBy("legacy_number").agg(
            F.min("legacy_key").alias("special_key")
        )
    )
