"""Accessors for the system tables stored together in ``catalog_rows``."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, trim, when

TABLE = ["db_id", "table_name"]
PROCEDURE_KEY = ["db_id", "procedure_name"]
INDEX_KEY = ["db_id", "index_name"]

PRIMARY_KEY = "PRIMARY KEY"
FOREIGN_KEY = "FOREIGN KEY"
CHECK = "CHECK"

# Name prefix of tables generated by the screen builder.
BUILDER_PREFIX = "UX$"


@dataclass(frozen=True)
class Catalog:
    """Exposes each kind of catalog row as a separate DataFrame, with padded names trimmed.

    Every DataFrame has ``db_id``, the snapshot ID. Name references resolve within one snapshot.
    """

    rows: DataFrame

    @property
    def snapshot_pairs(self) -> DataFrame:
        """Each snapshot paired with the previous snapshot of the same database."""
        return self._of_kind("snapshot", "previous_db_id").dropna().distinct()

    @property
    def relations(self) -> DataFrame:
        kind = (
            when(col("view_blr").isNull(), "TABLE")
            .otherwise("VIEW")
            .alias("relation_kind")
        )
        return self._of_kind(
            "relation", kind, _is_user(), "source_text", table_name="object_name"
        )

    @property
    def user_relations(self) -> DataFrame:
        return self.relations.where("is_user").select(*TABLE, "relation_kind")

    @property
    def user_tables(self) -> DataFrame:
        return self.user_relations.where(col("relation_kind") == "TABLE").select(*TABLE)

    @property
    def columns(self) -> DataFrame:
        return self._of_kind(
            "relation_field",
            "field_position",
            col("null_flag").eqNullSafe(1).alias("not_null"),
            "default_source",
            "description",
            table_name="object_name",
            field_name="field_name",
            field_source="field_source",
        )

    @property
    def types(self) -> DataFrame:
        return self._of_kind(
            "field",
            "field_type",
            "field_sub_type",
            "field_length",
            "field_precision",
            "field_scale",
            "char_len",
            field_source="object_name",
        )

    def constraints(self, constraint_type: str | None = None) -> DataFrame:
        """Return constraints, optionally filtered by type."""
        all_constraints = self._of_kind(
            "constraint",
            constraint_name="object_name",
            constraint_type="constraint_type",
            table_name="relation_name",
            index_name="index_name",
        )
        if constraint_type is None:
            return all_constraints
        return all_constraints.where(col("constraint_type") == constraint_type)

    @property
    def references(self) -> DataFrame:
        """The key constraint referenced by each foreign key."""
        return self._of_kind(
            "ref_constraint", fk_name="object_name", ref_name="const_name_uq"
        )

    @property
    def indexes(self) -> DataFrame:
        return self._of_kind(
            "index",
            "unique_flag",
            col("foreign_key").isNotNull().alias("backs_foreign_key"),
            _is_user(),
            index_name="object_name",
            table_name="relation_name",
        )

    @property
    def segments(self) -> DataFrame:
        """Index segments, one row per column of each index."""
        return self._of_kind(
            "segment",
            "field_position",
            index_name="object_name",
            field_name="field_name",
        )

    @property
    def procedures(self) -> DataFrame:
        return self._of_kind("procedure", "source_text", procedure_name="object_name")

    @property
    def triggers(self) -> DataFrame:
        return self._of_kind(
            "trigger",
            _is_user(),
            "source_text",
            trigger_name="object_name",
            table_name="relation_name",
        )

    @property
    def routines(self) -> DataFrame:
        """Procedures and triggers, distinguished by ``kind``."""
        return self.rows.where(col("kind").isin("procedure", "trigger")).select(
            "db_id", "kind", trim("object_name").alias("object_name"), "source_text"
        )

    @property
    def pages(self) -> DataFrame:
        return self._of_kind(
            "page", col("source_text").alias("html"), page="object_name"
        )

    def _of_kind(
        self, kind: str, *columns: Column | str, **name_columns: str
    ) -> DataFrame:
        trimmed = (trim(source).alias(alias) for alias, source in name_columns.items())
        return self.rows.where(col("kind") == kind).select("db_id", *trimmed, *columns)


def _is_user() -> Column:
    return (coalesce("system_flag", lit(0)) == 0).alias("is_user")
