"""Markdown schema documentation, with one section per table or view."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    format_string,
    initcap,
    lit,
    replace,
    sort_array,
    struct,
    when,
)

from lendscope.functions.field_types import exported_type_name
from lendscope.functions.text import collapse_white_space
from lendscope.operators.catalog import structure
from lendscope.operators.catalog.model import TABLE, Catalog

_COLUMNS_HEADING = "| Column | Type | Not null | Key | Default |\n|---|---|---|---|---|"


def describe_relations(catalog: Catalog) -> DataFrame:
    """Render ``markdown`` for each user relation: columns and, for tables, foreign keys and indexes."""
    column_line = format_string(
        "| %s | %s | %s | %s | %s |",
        _escape_markdown_cell(col("field_name")),
        "type_name",
        when(col("not_null"), "yes").otherwise(""),
        when(col("is_pk"), "yes").otherwise(""),
        _escape_markdown_cell(col("default_source")),
    )
    fk_line = format_string(
        "- %s: (%s) refers to %s (%s)",
        "fk_name",
        array_join("key_columns", ", "),
        coalesce("ref_table", lit("?")),
        array_join("ref_columns", ", "),
    )
    index_line = format_string(
        "- %s: (%s)%s",
        "index_name",
        array_join("index_columns", ", "),
        when(col("is_unique"), ", unique").otherwise(""),
    )
    inventory = structure.build_column_inventory(catalog, exported_type_name())
    columns = _render_section(
        inventory, "columns", _COLUMNS_HEADING, column_line, "field_position"
    )
    foreign_keys = _render_section(
        structure.get_foreign_key_definitions(catalog), "keys", "Foreign keys:", fk_line
    )
    indexes = _render_section(
        structure.get_index_definitions(catalog), "indexes", "Indexes:", index_line
    )

    title = format_string("## %s %s", initcap("relation_kind"), "table_name")
    table_sections = when(col("relation_kind") == "TABLE", array("keys", "indexes"))
    return (
        catalog.user_relations.join(columns, TABLE, "left")
        .join(foreign_keys, TABLE, "left")
        .join(indexes, TABLE, "left")
        .select(
            *TABLE,
            concat_ws("\n\n", title, "columns", table_sections).alias("markdown")
        )
    )


def _render_section(
    df: DataFrame, output_col: str, heading: str, line: Column, *order_by: str
) -> DataFrame:
    """Render a heading and one line per row for each table, sorted by ``order_by``, then by text."""
    lines = sort_array(collect_list(struct(*order_by, line.alias("line"))))["line"]
    return df.groupBy(*TABLE).agg(
        concat_ws("\n", lit(heading), lines).alias(output_col)
    )


def _escape_markdown_cell(text: Column) -> Column:
    """Collapse whitespace and escape pipes for use in a Markdown table cell."""
    return replace(collapse_white_space(coalesce(text, lit(""))), lit("|"), lit("\\|"))
