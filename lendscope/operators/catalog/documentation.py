"""Build documentation records from the catalog and its HTML export."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    create_map,
    explode,
    flatten,
    get,
    lit,
    lower,
    posexplode,
    split,
    stack,
    transform,
    trim,
    upper,
    when,
)

from lendscope.functions.lists import or_empty, sorted_set
from lendscope.functions.markup import code_blocks, count_tag, element_text, table_rows
from lendscope.functions.nulls import or_zero
from lendscope.functions.text import called_names
from lendscope.operators.catalog.links import (
    POLYMORPHIC_SUFFIX,
    find_hierarchy_tables,
    explode_link_ends,
    compute_table_degrees,
    get_table_links,
)
from lendscope.operators.catalog.model import (
    BUILDER_PREFIX,
    CHECK,
    PROCEDURE_KEY,
    TABLE,
    Catalog,
)
from lendscope.operators.catalog.procedures import resolve_calls
from lendscope.operators.catalog.structure import count_per_table
from lendscope.plans.lineage import materialize
from lendscope.plans.ordering import first_per_group
from lendscope.plans.skew import salted_join

# Opening tags of the input and output parameter rows in the HTML export.
PARAMETER_TAGS = {"in": '<tr class="in">', "out": '<tr class="out">'}


def parse_pages(catalog: Catalog) -> DataFrame:
    """Parse each page's object kind, title, description, parameter counts and DDL blocks."""
    return _parse_page_details(catalog, code_blocks(col("html")).alias("ddl"))


def _parse_page_details(catalog: Catalog, *extra_columns: Column) -> DataFrame:
    html = col("html")
    return _parse_page_titles(catalog).select(
        "db_id",
        "page",
        "object_kind",
        "title",
        trim(element_text(html, "p")).alias("description"),
        *(
            count_tag(html, tag).alias(f"params_{direction}")
            for direction, tag in PARAMETER_TAGS.items()
        ),
        *extra_columns,
    )


def _parse_page_titles(catalog: Catalog) -> DataFrame:
    """Split each page's 'Kind: name' heading into kind and title, both null if there is none."""
    heading = col("heading")
    parts = when(heading.contains(":"), split(heading, ":", 2))
    return (
        catalog.pages.fillna("", "html")
        .withColumn("heading", element_text(col("html"), "h1"))
        .withColumns(
            {"object_kind": lower(trim(parts[0])), "title": upper(trim(parts[1]))}
        )
    )


def _deduplicate_pages(pages: DataFrame, *object_kinds: str) -> DataFrame:
    """Keep one page per object of the given kinds, choosing the page name that sorts first."""
    matching_pages = pages.where(col("object_kind").isin(*object_kinds))
    return first_per_group(matching_pages, ["db_id", "object_kind", "title"], ["page"])


def document_tables(catalog: Catalog) -> DataFrame:
    """Return each user table's description, column and check counts, triggers and linked tables."""
    triggers = (
        catalog.triggers.where("is_user")
        .groupBy(*TABLE)
        .agg(sorted_set("trigger_name").alias("triggers"))
    )
    is_outgoing = col("is_outgoing")
    linked_table = col("other")
    neighbours = (
        explode_link_ends(get_table_links(catalog))
        .groupBy(*TABLE)
        .agg(
            sorted_set(when(is_outgoing, linked_table)).alias("parents"),
            sorted_set(when(~is_outgoing, linked_table)).alias("children"),
        )
    )
    return (
        catalog.user_tables.join(
            count_per_table(catalog.columns, "column_count"), TABLE, "left"
        )
        .join(count_per_table(catalog.constraints(CHECK), "check_count"), TABLE, "left")
        .join(triggers, TABLE, "left")
        .join(neighbours, TABLE, "left")
        .withColumn("title", upper("table_name"))
        .join(
            _deduplicate_pages(_parse_page_details(catalog), "table"),
            ["db_id", "title"],
            "left",
        )
        .select(
            *TABLE,
            "description",
            *(or_zero(name).alias(name) for name in ("column_count", "check_count")),
            *(
                or_empty(name).alias(name)
                for name in ("triggers", "parents", "children")
            ),
            col("table_name").startswith(BUILDER_PREFIX).alias("is_builder"),
        )
    )


def document_procedures(catalog: Catalog) -> DataFrame:
    """Return each exported procedure's description, parameter count, callees and callers."""
    # Extract calls first to avoid shuffling the DDL text.
    pages = parse_pages(catalog).withColumn(
        "calls", flatten(transform("ddl", called_names))
    )
    procedures = materialize(
        _deduplicate_pages(pages, "procedure").select(
            "db_id",
            col("title").alias("procedure_name"),
            "description",
            (col("params_in") + col("params_out")).alias("param_count"),
            "calls",
        )
    )
    call_endpoints = stack(
        lit(2), "caller", "callee", lit(None), "callee", lit(None), "caller"
    )
    neighbour_columns = ("uses", "called_by")
    neighbours = (
        resolve_calls(procedures, col("calls"))
        .select("db_id", call_endpoints.alias("procedure_name", *neighbour_columns))
        .groupBy(*PROCEDURE_KEY)
        .agg(*(sorted_set(name).alias(name) for name in neighbour_columns))
    )
    return procedures.join(neighbours, PROCEDURE_KEY, "left").select(
        *PROCEDURE_KEY,
        "description",
        "param_count",
        *(or_empty(name).alias(name) for name in neighbour_columns),
    )


def document_functions(catalog: Catalog) -> DataFrame:
    """Return each exported function's description, parameter counts and full definition."""
    return _deduplicate_pages(parse_pages(catalog), "function").select(
        "db_id",
        col("title").alias("function_name"),
        "description",
        "params_in",
        "params_out",
        array_join("ddl", "\n").alias("definition"),
    )


def extract_routine_parameters(catalog: Catalog) -> DataFrame:
    """Extract input and output parameter names and types for exported procedures and functions."""
    parameter_rows = {
        direction: table_rows(col("html"), tag)
        for direction, tag in PARAMETER_TAGS.items()
    }
    rows_by_direction = create_map(
        *(
            value
            for direction in parameter_rows
            for value in (lit(direction), col(direction))
        )
    )
    routine_key = ["db_id", "object_kind", col("title").alias("routine_name")]
    return (
        _deduplicate_pages(
            _parse_page_titles(catalog).withColumns(parameter_rows),
            "procedure",
            "function",
        )
        .select(*routine_key, explode(rows_by_direction).alias("direction", "rows"))
        .select("*", posexplode("rows").alias("index", "cells"))
        .withColumn("position", col("index") + 1)
        .withColumns(
            {"parameter_name": get("cells", 0), "parameter_type": get("cells", 1)}
        )
        .drop("rows", "index", "cells")
    )


def reconcile_procedure_lists(catalog: Catalog) -> DataFrame:
    """Report whether each procedure is in the catalog, the HTML export or both.

    Snapshots without an export are skipped.
    """
    exported_snapshots = catalog.pages.select("db_id").distinct()
    catalog_procedures = salted_join(
        catalog.procedures,
        exported_snapshots,
        ["db_id"],
        "left_semi",
        spread_by="procedure_name",
    ).select("db_id", upper("procedure_name"), lit(True))
    exported_procedures = (
        _parse_page_details(catalog)
        .where(col("object_kind") == "procedure")
        .select("db_id", "title", lit(False))
    )
    presence = (
        when(bool_and("in_catalog"), "catalog_only")
        .when(bool_or("in_catalog"), "both")
        .otherwise("export_only")
    )
    return (
        catalog_procedures.union(exported_procedures)
        .toDF(*PROCEDURE_KEY, "in_catalog")
        .groupBy(*PROCEDURE_KEY)
        .agg(presence.alias("presence"))
    )


def summarise_schema(catalog: Catalog) -> DataFrame:
    """Count the user tables, links and tables of each special kind per snapshot."""
    discriminator_columns = catalog.columns.where(
        upper("field_name").endswith(POLYMORPHIC_SUFFIX)
    )
    links = materialize(get_table_links(catalog))
    return (
        compute_table_degrees(catalog, links)
        .join(find_hierarchy_tables(catalog, links), TABLE, "left")
        .join(count_per_table(discriminator_columns, "kind_columns"), TABLE, "left")
        .groupBy("db_id")
        .agg(
            count("*").alias("table_count"),
            F.sum("links_out").alias("link_count"),
            count_if(col("links_total") == 0).alias("unlinked_tables"),
            count_if(col("table_name").startswith(BUILDER_PREFIX)).alias(
                "builder_tables"
            ),
            count("kind_columns").alias("polymorphic_tables"),
            count_if("is_self_referencing").alias("self_referencing_tables"),
            count_if("is_nested_set").alias("nested_set_tables"),
        )
    )
