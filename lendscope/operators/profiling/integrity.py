"""Referential integrity checks for orphaned foreign keys, whose rows a join would silently drop."""

import re
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, lit, when

from lendscope.functions.nulls import or_zero
from lendscope.plans.sizing import is_small
from lendscope.plans.skew import split_join


class Reference(NamedTuple):
    """A nullable foreign key from ``table.column`` to ``target.key``."""

    table: str
    column: str
    target: str
    key: str

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}"

    def __str__(self) -> str:
        return f"{self.name}={self.target}.{self.key}"

    @classmethod
    def parse(cls, text: str) -> "Reference":
        """Read ``table.column=target.key``."""
        parts = re.fullmatch(r"([^.=]+)\.([^=]+)=([^.=]+)\.([^=]+)", text)
        if not parts:
            raise ValueError(f"{text!r} is not of the form table.column=target.key")
        return cls(*parts.groups())


REFERENCES = (
    Reference("postings", "debit_id", "accounts", "account_id"),
    Reference("postings", "credit_id", "accounts", "account_id"),
    Reference("postings", "operation_id", "operations", "operation_id"),
    Reference("operations", "parent_id", "operations", "operation_id"),
    Reference("loans", "stop_operation_id", "operations", "operation_id"),
    Reference("loans", "client_id", "persons", "client_id"),
    Reference("participants", "client_id", "persons", "client_id"),
    Reference("assignments", "officer_id", "persons", "client_id"),
    Reference("participants", "loan_id", "loans", "loan_id"),
    Reference("debt_lines", "loan_id", "loans", "loan_id"),
    Reference("gateway_messages", "loan_id", "loans", "loan_id"),
)


def count_references(
    read_table: Callable[[str], DataFrame], references: Sequence[Reference]
) -> DataFrame:
    """Count rows per reference and ``orphan`` value, grouping all non-orphan rows under null.

    Values are aggregated before the join, so a frequent value is looked up only once. References
    to the same target key share one join.
    """
    target_counts = []
    for target, key in dict.fromkeys((r.target, r.key) for r in references):
        foreign_key_dfs = (
            read_table(r.table).select(
                lit(r.name).alias("reference"), col(r.column).alias("value")
            )
            for r in references
            if (r.target, r.key) == (target, key)
        )
        target_keys = read_table(target).select(
            col(key).alias("value"), lit(True).alias("exists")
        )
        value_counts = (
            reduce(DataFrame.unionByName, foreign_key_dfs)
            .groupBy("reference", "value")
            .count()
        )
        target_counts.append(value_counts.join(target_keys, "value", "left"))
    return (
        reduce(DataFrame.unionByName, target_counts)
        .groupBy(
            "reference", when(col("exists").isNull(), col("value")).alias("orphan")
        )
        .agg(
            F.sum("count").alias("rows"),
            F.sum(when(col("value").isNull(), col("count"))).alias("nulls"),
        )
    )


def summarize_reference_counts(
    counts: DataFrame, references: Sequence[Reference]
) -> DataFrame:
    """Return row, null and orphan counts for each reference, even if its table is empty."""
    names = explode(lit([reference.name for reference in references])).alias(
        "reference"
    )
    is_orphan = col("orphan").isNotNull()
    return (
        counts.unionByName(
            counts.sparkSession.range(1).select(names), allowMissingColumns=True
        )
        .groupBy("reference")
        .agg(
            or_zero(F.sum("rows")).alias("row_count"),
            or_zero(F.sum("nulls")).alias("null_count"),
            or_zero(F.sum(when(is_orphan, col("rows")))).alias("orphan_count"),
            count("orphan").alias("orphan_keys"),
        )
    )


def find_orphan_rows(
    table: DataFrame, reference: Reference, counts: DataFrame
) -> DataFrame:
    """Return the full rows of ``table`` whose foreign key has no match in the target table."""
    join_key = [reference.column]
    orphan_keys = (
        counts.where(col("reference") == reference.name)
        .select("orphan")
        .toDF(*join_key)
    )
    if is_small(orphan_keys):
        orphan_rows = table.join(broadcast(orphan_keys), join_key, "left_semi")
    else:
        orphan_rows = split_join(table, orphan_keys, join_key, "left_semi")
    return orphan_rows.select(*table.columns)
