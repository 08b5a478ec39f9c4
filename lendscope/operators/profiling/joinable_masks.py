"""Deterministic, format-preserving masking of identifiers that keeps tables joinable."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType, StringType, StructField

from lendscope.functions.identifiers import EMBEDDED_IDENTIFIER_PATTERN
from lendscope.functions.nulls import or_zero
from lendscope.functions.permutations import permuted_id, permuted_text, permute_matches
from lendscope.operators.profiling.columns import column_named, unpivot_tables
from lendscope.operators.profiling.masking import EXPORT_MASK, MaskPolicy, mask_table
from lendscope.operators.profiling.quotes import (
    build_sensitive_terms,
    mask_leaked_terms,
)
from lendscope.plans.lineage import materialize

# The lender's columns that identify a client or an account.
IDENTIFIER_COLUMNS = tuple(
    "client_id officer_id account_id common_id debit_id credit_id"
    " full_name passport_no phone email phone_no contract_no code".split()
)

_PERMUTATIONS = {"bigint": permuted_id, "string": permuted_text}
_COLUMN_KEY = ["table_name", "column_name"]


def is_permutable(column: StructField) -> bool:
    return isinstance(column.dataType, IntegralType | StringType)


@dataclass(frozen=True)
class JoinableMasks:
    """Permutes the integer and string ``columns`` and masks other sensitive ones per ``policy``.

    A masked value depends only on the original and the ``secret``, so it is consistent across
    tables and runs. Anyone with the secret, or the derived key sent to the tasks, can reverse it.

    With ``in_free_text``, addresses and long numbers in unmasked text columns are also permuted,
    except in columns that ``policy`` lists as ``never`` sensitive. Names and other values with no
    fixed pattern are detected in free text only by instances returned from ``knowing``.
    """

    secret: str = field(repr=False)
    columns: Collection[str] = IDENTIFIER_COLUMNS
    policy: MaskPolicy = EXPORT_MASK
    in_free_text: bool = False
    known: DataFrame | None = field(default=None, repr=False, compare=False)

    def permutes(self, name: str) -> bool:
        return name.lower() in map(str.lower, self.columns)

    def hides(self, name: str) -> bool:
        return self.permutes(name) or self.policy.is_sensitive(name)

    def knowing(self, tables: Mapping[str, DataFrame]) -> Self:
        """Return an instance that also masks these tables' sensitive strings in free text."""

        def select_sensitive(table: DataFrame) -> DataFrame:
            names = [
                name
                for name, dtype in table.dtypes
                if dtype == "string" and self.hides(name)
            ]
            return table.select(*map(column_named, names))

        return replace(
            self,
            known=build_sensitive_terms(
                {name: select_sensitive(tables[name]) for name in tables}
            ),
        )

    def readable_texts(
        self, table: DataFrame, text_blobs: Collection[str] = ()
    ) -> list[str]:
        """Return the unmasked string and text blob columns that are not in ``policy.never``."""
        return [
            name
            for name, dtype in table.dtypes
            if dtype == "string" or (dtype == "binary" and name in text_blobs)
            if not self.hides(name) and name.lower() not in self.policy.never
        ]

    def copy(self, table: DataFrame, text_blobs: Collection[str] = ()) -> DataFrame:
        """Return the table's scalar columns, masking all but leaked terms in one projection."""
        mask_types = self._types(table)
        fallback_policy = replace(
            self.policy, never=(*self.policy.never, *map(str.lower, mask_types))
        )
        masks = {
            name: _PERMUTATIONS[dtype](column_named(name), self.secret)
            for name, dtype in mask_types.items()
        }
        text_columns = self.readable_texts(table, text_blobs)
        for name in text_columns if self.in_free_text else ():
            text = column_named(name)
            masks[name] = permute_matches(
                text, EMBEDDED_IDENTIFIER_PATTERN, self.secret
            )
        masked = mask_table(table, fallback_policy, text_blobs).withColumns(masks)
        if self.known is None or not text_columns:
            return masked
        if self.in_free_text:
            # Materialize so that finding and replacing leaked terms don't each rerun the regex.
            masked = materialize(masked)
        return mask_leaked_terms(masked, text_columns, self.known, self.secret)

    def restore(self, masked_df: DataFrame) -> DataFrame:
        """Unmask the permuted columns of a masked table, or of a report derived from one.

        Values redacted by type or masked inside free text stay masked.
        """
        originals = {
            name: _PERMUTATIONS[dtype](column_named(name), self.secret, undo=True)
            for name, dtype in self._types(masked_df).items()
        }
        return masked_df.withColumns(originals)

    def pairs(
        self, tables: Mapping[str, DataFrame], masked_tables: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Map each column's distinct ``original`` values to masked values and their row counts.

        The mapping is for validation only. It reveals the original values, so it must never be
        shared along with the masked tables.
        """

        def unpivot_values(dfs: Mapping[str, DataFrame], dtype: str) -> DataFrame:
            def get_columns(table: DataFrame) -> list[str]:
                return [
                    name
                    for name, mask_type in self._types(table).items()
                    if mask_type == dtype
                ]

            return unpivot_tables(dfs, get_columns, dtype).where(
                col("value").isNotNull()
            )

        def build_mapping(dtype: str) -> DataFrame:
            mask = _PERMUTATIONS[dtype](col("value"), self.secret)
            counts = (
                unpivot_values(masked_tables, dtype)
                .groupBy(*_COLUMN_KEY, col("value").alias("masked"))
                .count()
            )
            originals = (
                unpivot_values(tables, dtype).distinct().withColumn("masked", mask)
            )
            return originals.join(counts, [*_COLUMN_KEY, "masked"], "left").select(
                *_COLUMN_KEY,
                col("value").cast("string").alias("original"),
                col("masked").cast("string"),
                or_zero("count").alias("row_count"),
            )

        return reduce(DataFrame.union, map(build_mapping, _PERMUTATIONS))

    def _types(self, table: DataFrame) -> dict[str, str]:
        """Return the masked data type of each column to permute."""
        types = {}
        for column in (
            schema_field
            for schema_field in table.schema
            if self.permutes(schema_field.name)
        ):
            if not is_permutable(column):
                raise TypeError(f"{column.name} is neither an integer nor a text")
            types[column.name] = (
                "string" if isinstance(column.dataType, StringType) else "bigint"
            )
        return types


TYPE_ONLY_MASKS = JoinableMasks(secret="", columns=())
