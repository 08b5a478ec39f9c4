"""Columns, keys, indexes and source text of every database snapshot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    sort_array,
    struct,
    when,
)

from lendscope.functions.field_types import declared_type_name, exported_type_name
from lendscope.functions.lists import or_empty
from lendscope.functions.nulls import holds, or_zero
from lendscope.operators.catalog.model import (
    CHECK,
    FOREIGN_KEY,
    INDEX_KEY,
    PRIMARY_KEY,
    TABLE,
    Catalog,
)
from lendscope.plans.skew import salted_join

# Name prefixes of system-generated types, one for each column declared without a domain.
GENERATED_TYPE_PREFIXES = ("SYS$", "RDB$")

_FOREIGN_KEY = ["db_id", "fk_name"]


def _collect_by_position(*columns: str) -> Column:
    """Collect rows as structs, sorted by ``field_position`` (nulls last), then by ``columns``."""
    is_position_null = col("field_position").isNull().alias("unplaced")
    return sort_array(
        collect_list(struct(is_position_null, "field_position", *columns))
    )


def _collect_ordered_names() -> Column:
    return array_compact(_collect_by_position("field_name")["field_name"])


def get_primary_key_segments(catalog: Catalog) -> DataFrame:
    """Return one row per primary key column of each table."""
    pk_indexes = (
        catalog.constraints(PRIMARY_KEY).select(*TABLE, "index_name").distinct()
    )
    return catalog.segments.join(pk_indexes, INDEX_KEY).select(
        *TABLE, "field_name", "field_position"
    )


def primary_keys(catalog: Catalog) -> DataFrame:
    """Return the ordered key columns of each user table that has a primary key."""
    return (
        get_primary_key_segments(catalog)
        .groupBy(*TABLE)
        .agg(_collect_ordered_names().alias("pk_columns"))
        .join(catalog.user_tables, TABLE, "left_semi")
    )


def build_column_inventory(
    catalog: Catalog, type_name: Column | None = None
) -> DataFrame:
    """List all user table and view columns with type, nullability, primary key flag and default."""
    type_name = declared_type_name() if type_name is None else type_name
    types = catalog.types.select("db_id", "field_source", type_name.alias("type_name"))
    column_key = [*TABLE, "field_name"]
    pk_columns = (
        get_primary_key_segments(catalog)
        .select(*column_key, lit(True).alias("is_pk"))
        .distinct()
    )
    return (
        salted_join(
            catalog.columns, types, ["db_id", "field_source"], spread_by="table_name"
        )
        .join(catalog.user_relations, TABLE)
        .join(pk_columns, column_key, "left")
        .select(
            *column_key,
            "relation_kind",
            "field_position",
            "type_name",
            "not_null",
            holds(col("is_pk")).alias("is_pk"),
            "default_source",
        )
    )


def get_foreign_key_constraints(
    catalog: Catalog, into: DataFrame | None = None
) -> DataFrame:
    """Return each foreign key whose parent key exists, with the table and index on both sides.

    If ``into`` is given, keep only the foreign keys that reference one of those tables.
    """
    constraint_cols = ["db_id", "constraint_name", "table_name", "index_name"]
    foreign_keys = catalog.constraints(FOREIGN_KEY).select(constraint_cols)
    parents = catalog.constraints()
    if into is not None:
        parents = parents.join(into, TABLE, "left_semi")
    parent_key = ["db_id", "ref_name"]
    parents = parents.select(constraint_cols).toDF(
        *parent_key, "ref_table", "ref_index"
    )
    resolved = salted_join(catalog.references, parents, parent_key, spread_by="fk_name")
    return foreign_keys.withColumnRenamed("constraint_name", "fk_name").join(
        resolved, _FOREIGN_KEY
    )


def get_foreign_key_columns(catalog: Catalog) -> DataFrame:
    """Return one row per foreign key column, matched by position to the referenced column."""
    segments = catalog.segments.select(*INDEX_KEY, "field_name", "field_position")
    child_segments = segments.withColumnRenamed("field_name", "column_name")
    parent_segments = segments.toDF(
        "db_id", "ref_index", "ref_column", "field_position"
    )
    fk_columns = get_foreign_key_constraints(catalog).join(child_segments, INDEX_KEY)
    join_key = ["db_id", "ref_index", "field_position"]
    return salted_join(
        fk_columns, parent_segments, join_key, spread_by="fk_name"
    ).select(
        *_FOREIGN_KEY,
        "column_name",
        "ref_column",
        "table_name",
        "ref_table",
        "field_position",
    )


def get_foreign_key_definitions(catalog: Catalog) -> DataFrame:
    """Return one row per foreign key, with its key and referenced columns in matching order."""
    column_pairs = (
        get_foreign_key_columns(catalog)
        .groupBy(*_FOREIGN_KEY)
        .agg(_collect_by_position("column_name", "ref_column").alias("pairs"))
    )
    return (
        get_foreign_key_constraints(catalog)
        .join(column_pairs, _FOREIGN_KEY, "left")
        .select(
            *_FOREIGN_KEY,
            "table_name",
            or_empty("pairs.column_name").alias("key_columns"),
            "ref_table",
            or_empty("pairs.ref_column").alias("ref_columns"),
        )
    )


def get_index_segments(catalog: Catalog) -> DataFrame:
    """Return the columns of user indexes that do not back a foreign key."""
    indexes = catalog.indexes.where(col("is_user") & ~col("backs_foreign_key"))
    return catalog.segments.join(indexes, INDEX_KEY).select(
        *INDEX_KEY,
        col("field_name").alias("column_name"),
        "table_name",
        holds(col("unique_flag") == 1).alias("is_unique"),
        "field_position",
    )


def get_index_definitions(catalog: Catalog) -> DataFrame:
    """Return each index that has columns and does not back a foreign key, with ordered columns."""
    columns = catalog.segments.groupBy(*INDEX_KEY).agg(
        _collect_ordered_names().alias("index_columns")
    )
    pk_indexes = catalog.constraints(PRIMARY_KEY).select(
        *INDEX_KEY, lit(True).alias("is_primary")
    )
    return (
        catalog.indexes.where(~col("backs_foreign_key"))
        .join(columns, INDEX_KEY)
        .join(pk_indexes.distinct(), INDEX_KEY, "left")
        .select(
            *INDEX_KEY,
            "table_name",
            holds(col("unique_flag") != 0).alias("is_unique"),
            holds(col("is_primary")).alias("is_primary"),
            "index_columns",
        )
    )


def summarise_domains(catalog: Catalog) -> DataFrame:
    """Count the user columns and relations that use each domain (named column type)."""
    domain_key = ["db_id", "field_source"]
    usage_counts = (
        catalog.columns.join(catalog.user_relations, TABLE, "left_semi")
        .groupBy(*domain_key)
        .agg(
            count("*").alias("columns"), count_distinct("table_name").alias("relations")
        )
    )
    domains = catalog.types
    for prefix in GENERATED_TYPE_PREFIXES:
        domains = domains.where(~col("field_source").startswith(prefix))
    return domains.join(usage_counts, domain_key, "left").select(
        "db_id",
        col("field_source").alias("domain_name"),
        exported_type_name().alias("type_name"),
        or_zero("columns").alias("column_count"),
        or_zero("relations").alias("relation_count"),
    )


def get_check_constraints(catalog: Catalog) -> DataFrame:
    """Return each CHECK constraint with its table and whether that is a user table."""
    tables = catalog.user_tables.withColumn("is_user_table", lit(True))
    checks = catalog.constraints(CHECK).withColumnRenamed(
        "constraint_name", "check_name"
    )
    return salted_join(checks, tables, TABLE, "left", spread_by="check_name").select(
        "db_id",
        "check_name",
        "table_name",
        holds(col("is_user_table")).alias("is_user_table"),
    )


def build_source_inventory(catalog: Catalog) -> DataFrame:
    """Return the full source text of all views, procedures and user triggers."""

    def select_sources(
        kind: str, df: DataFrame, name_col: str, table_name: Column
    ) -> DataFrame:
        return df.select(
            "db_id", lit(kind), name_col, table_name.cast("string"), "source_text"
        ).toDF("db_id", "source_kind", "object_name", "table_name", "source_text")

    views = catalog.relations.where(col("relation_kind") == "VIEW")
    triggers = catalog.triggers.where("is_user")
    return (
        select_sources("view", views, "table_name", lit(None))
        .unionByName(
            select_sources("procedure", catalog.procedures, "procedure_name", lit(None))
        )
        .unionByName(
            select_sources("trigger", triggers, "trigger_name", col("table_name"))
        )
    )


def count_per_table(df: DataFrame, output_col: str) -> DataFrame:
    return df.groupBy(*TABLE).agg(count("*").alias(output_col))


def summarise_relations(
    relations: DataFrame,
    columns: DataFrame,
    pk_definitions: DataFrame,
    foreign_keys: DataFrame,
    indexes: DataFrame,
) -> DataFrame:
    """Return each relation's primary key and its column, foreign key and index counts."""
    is_table = col("relation_kind") == "TABLE"
    return (
        relations.join(count_per_table(columns, "column_count"), TABLE, "left")
        .join(pk_definitions, TABLE, "left")
        .join(count_per_table(foreign_keys, "fk_count"), TABLE, "left")
        .join(count_per_table(indexes, "index_count"), TABLE, "left")
        .select(
            *TABLE,
            "relation_kind",
            or_zero("column_count").alias("column_count"),
            or_empty("pk_columns").alias("pk_columns"),
            or_zero(when(is_table, col("fk_count"))).alias("fk_count"),
            or_zero(when(is_table, col("index_count"))).alias("index_count"),
        )
    )
