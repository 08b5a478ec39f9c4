"""Accessors for the reference datasets stored in the ``lookups`` table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from lendscope.plans.sizing import broadcast_if_small

HEAD_OFFICE = "HQ"

# Digital-currency accounts: balance code in the unified chart of accounts, number in the legacy one.
DIGITAL_BALANCE_CODE = "20701"
DIGITAL_LEGACY_NUMBER = "57-03/1"


@dataclass(frozen=True)
class Lookups:
    """Reference datasets with columns renamed for joins and a broadcast hint when small."""

    rows: DataFrame

    def of_kind(self, kind: str, *columns: Column | str) -> DataFrame:
        return self.rows.where(col("kind") == kind).select(*columns)

    @property
    def system_accounts(self) -> DataFrame:
        return self._joinable(
            "system",
            system_key="ref_key",
            system_code="code",
            is_exported="is_exported",
            system_kind="tax_kind",
        )

    @property
    def balance_accounts(self) -> DataFrame:
        return self._joinable(
            "balance", balance_code="ref_key", balance_kind="tax_kind"
        )

    @property
    def gateways(self) -> DataFrame:
        return self._joinable(
            "gateway",
            gateway="ref_key",
            gateway_title="title",
            usual_key="legacy_id",
            fee_key="fee_legacy_id",
        )

    @property
    def legacy_accounts(self) -> DataFrame:
        return self.of_kind(
            "legacy",
            col("ref_key").alias("legacy_key"),
            col("code").alias("legacy_number"),
            "account_id",
            "region_code",
            "currency",
        )

    @property
    def packets(self) -> DataFrame:
        return self.of_kind(
            "packet",
            col("ref_key").alias("packet_key"),
            "packet_date",
            "packet_kind",
            "invalid",
            "excel_done",
            "user_no",
        )

    def with_legacy_number(
        self, df: DataFrame, key_col: str, output_col: str
    ) -> DataFrame:
        """Add the legacy account number for ``key_col`` as ``output_col``, or null if unmatched."""
        return df.join(
            self._joinable("legacy", **{key_col: "ref_key", output_col: "code"}),
            key_col,
            "left",
        )

    def _joinable(self, kind: str, **sources: str) -> DataFrame:
        return broadcast_if_small(self.of_kind(kind, *sources.values()).toDF(*sources))
