"""Entry points for database catalog snapshots. Each processes all snapshots at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lendscope.functions.field_types import exported_type_name
from lendscope.jobs.capture import capture_catalog
from lendscope.jobs.metadata import (
    export_metadata,
    export_page_records,
    export_schema_report,
)
from lendscope.jobs.training import train_procedure_categories
from lendscope.models.procedure_category import label_procedures
from lendscope.operators.catalog import (
    documentation,
    drift,
    links,
    procedures,
    sampling,
    structure,
)
from lendscope.operators.catalog.renames import detect_renames_and_copies
from lendscope.queries.inputs import open_source, read_catalog, load_system_rows
from lendscope.sinks.runs import publish
from lendscope.sources.scratch import create_scratch_folder


def _rename_to_relation_columns(rows: DataFrame) -> DataFrame:
    """Rename ``table_name`` to ``relation_name`` for results that include both tables and views."""
    return rows.withColumnRenamed("table_name", "relation_name")


def catalog_capture(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    db_id: int = 1,
    previous_db_id: int | None = None,
) -> DataFrame:
    """Publish raw system tables from a folder or JDBC URL as the catalog for downstream jobs."""
    system_rows = load_system_rows(open_source(spark, data_dir), db_id, previous_db_id)
    return capture_catalog(system_rows, output or create_scratch_folder(spark))


def metadata_export(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish every snapshot's schema, without data, and summarise each table and view."""
    catalog = read_catalog(spark, data_dir)
    return _rename_to_relation_columns(
        export_metadata(catalog, output or create_scratch_folder(spark))
    )


def schema_report(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish a readable Markdown description of every table and view."""
    catalog = read_catalog(spark, data_dir)
    return _rename_to_relation_columns(
        export_schema_report(catalog, output or create_scratch_folder(spark))
    )


def relation_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all user tables and views."""
    return _rename_to_relation_columns(read_catalog(spark, data_dir).user_relations)


def column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all user table and view columns with their type, nullability, key flag and default."""
    return _rename_to_relation_columns(
        structure.build_column_inventory(read_catalog(spark, data_dir))
    )


def field_type_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each catalog type to its type name in the metadata export."""
    types = read_catalog(spark, data_dir).types
    return types.select(
        "db_id", "field_source", exported_type_name().alias("type_name")
    )


def domain_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the domains (named column types) with their declared type and usage counts."""
    return structure.summarise_domains(read_catalog(spark, data_dir))


def check_constraint_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every CHECK constraint and the table it applies to."""
    return structure.get_check_constraints(read_catalog(spark, data_dir))


def primary_key_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ordered primary-key columns of every user table that has a primary key."""
    return structure.primary_keys(read_catalog(spark, data_dir))


def foreign_key_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's foreign-key columns and the parent columns they reference."""
    return structure.get_foreign_key_columns(read_catalog(spark, data_dir))


def index_segment_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List index columns, excluding system and foreign-key indexes."""
    return structure.get_index_segments(read_catalog(spark, data_dir))


def index_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List non-foreign-key indexes with their ordered columns and primary-key flag."""
    return structure.get_index_definitions(read_catalog(spark, data_dir))


def source_inventory(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish the source code of views, procedures and user triggers, partitioned by kind."""
    sources = structure.build_source_inventory(read_catalog(spark, data_dir))
    return publish(
        sources,
        output or create_scratch_folder(spark),
        "sources",
        split_by="source_kind",
    )


def sampling_plan(
    spark: SparkSession, data_dir: str, *, prefix: str = "", tables: Sequence[str] = ()
) -> DataFrame:
    """Return the column used to find the latest rows of each table."""
    catalog = read_catalog(spark, data_dir)
    return sampling.plan_sampling(
        catalog, sampling.select_tables(catalog, prefix, tables)
    )


def sensitive_column_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns whose names suggest personal or financial data, using both keyword lists."""
    return _rename_to_relation_columns(
        sampling.scan_sensitive_columns(read_catalog(spark, data_dir))
    )


def schema_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each snapshot's table and link counts and its special table types."""
    return documentation.summarise_schema(read_catalog(spark, data_dir))


def table_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each table's foreign-key in-degree and out-degree, including isolated tables."""
    return links.compute_table_degrees(read_catalog(spark, data_dir))


def schema_core(spark: SparkSession, data_dir: str, *, count: int = 22) -> DataFrame:
    """Return each snapshot's most connected tables and the links between them."""
    return links.get_schema_core(read_catalog(spark, data_dir), count)


def hierarchy_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables that store hierarchies using self-references or nested sets."""
    return links.find_hierarchy_tables(read_catalog(spark, data_dir))


def polymorphic_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polymorphic reference columns and the target tables named in their comments."""
    return links.find_polymorphic_links(read_catalog(spark, data_dir))


def schema_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components (subsystems) of each schema's foreign-key graph."""
    return links.find_schema_components(read_catalog(spark, data_dir))


def table_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topological load levels, parents first, grouping tables in a foreign-key cycle."""
    return links.compute_load_order(read_catalog(spark, data_dir))


def routine_version_check(
    spark: SparkSession,
    data_dir: str,
    *,
    markers: Sequence[str] = procedures.REVISION_MARKERS,
) -> DataFrame:
    """Detect the installed revision of each procedure from markers in its source."""
    return procedures.detect_installed_versions(read_catalog(spark, data_dir), markers)


def procedure_categories(
    spark: SparkSession,
    data_dir: str,
    *,
    prefixes: Sequence[str] = procedures.KNOWN_PREFIXES,
    min_size: int = 5,
) -> DataFrame:
    """Categorise procedures by known and inferred name prefixes."""
    return procedures.categorise_procedures(
        read_catalog(spark, data_dir), prefixes, min_size
    )


def procedure_category_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    prefixes: Sequence[str] = procedures.KNOWN_PREFIXES,
) -> DataFrame:
    """Classify all procedures using a model trained on the source of those with a known prefix."""
    labelled = label_procedures(read_catalog(spark, data_dir), prefixes)
    return train_procedure_categories(labelled, output or create_scratch_folder(spark))


def procedure_call_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the procedure call graph, with a call count for each caller and callee pair."""
    return procedures.build_call_graph(read_catalog(spark, data_dir))


def procedure_call_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each procedure's transitive call dependencies and flag recursive procedures."""
    return procedures.compute_call_reachability(read_catalog(spark, data_dir))


def hub_procedures(
    spark: SparkSession,
    data_dir: str,
    *,
    hubs: int = 10,
    min_hubs: int = 2,
    count: int = 14,
) -> DataFrame:
    """Find the procedures that reference the most hub tables in each snapshot."""
    return procedures.find_hub_procedures(
        read_catalog(spark, data_dir), hubs, min_hubs, count
    )


def table_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the procedures directly or transitively affected by a change to each table."""
    return procedures.compute_change_impact(read_catalog(spark, data_dir))


def export_page_parsing(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish the HTML documentation as records of kind, name, description and definition."""
    return export_page_records(
        read_catalog(spark, data_dir), output or create_scratch_folder(spark)
    )


def table_documentation(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish each table's description, size, triggers, checks and links."""
    records = documentation.document_tables(read_catalog(spark, data_dir))
    return publish(records, output or create_scratch_folder(spark), "tables")


def procedure_documentation(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish each exported procedure with its callers and callees."""
    records = documentation.document_procedures(read_catalog(spark, data_dir))
    return publish(records, output or create_scratch_folder(spark), "procedures")


def function_documentation(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish each exported function's description, parameter counts and definition."""
    records = documentation.document_functions(read_catalog(spark, data_dir))
    return publish(records, output or create_scratch_folder(spark), "functions")


def routine_parameter_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the input and output parameters of every exported procedure and function."""
    return documentation.extract_routine_parameters(read_catalog(spark, data_dir))


def procedure_inventory_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the procedures in the catalog with those in the HTML export."""
    return documentation.reconcile_procedure_lists(read_catalog(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect columns added, dropped or changed between two snapshots of a database."""
    return _rename_to_relation_columns(
        drift.detect_column_drift(read_catalog(spark, data_dir))
    )


def routine_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect procedures and triggers added, dropped or modified between two snapshots."""
    return drift.routine_drift(read_catalog(spark, data_dir))


def routine_line_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a minimal line diff for every modified procedure and trigger."""
    return drift.diff_routine_sources(read_catalog(spark, data_dir))


def procedure_renames_and_copies(
    spark: SparkSession, data_dir: str, *, min_percent: int = 70
) -> DataFrame:
    """Detect procedures renamed, copied or merged between two snapshots by source similarity."""
    return detect_renames_and_copies(read_catalog(spark, data_dir), min_percent)


def schema_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of tables linked more densely to each other than to other tables."""
    return links.detect_schema_communities(read_catalog(spark, data_dir))
