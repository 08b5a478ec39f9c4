"""Tests for catalog jobs using small synthetic schemas, procedure sources and HTML pages."""

from collections import Counter

import pyarrow.parquet as pq

from lendscope.queries import catalog
from lendscope.queries.specs import load_spec_sql
from tests.support import (
    to_multiset,
    index_by_key,
    get_published_path,
    to_records,
    run_sql,
)

NO_TITLE = (None, None, None)


def make_catalog_row(kind, name, db_id=1, **columns):
    return {"db_id": db_id, "kind": kind, "object_name": f"{name}  ", **columns}


def table(name, *pk_columns):
    """Build the catalog rows for a user table with the given primary key columns."""
    attrs = {"relation_name": name, "index_name": f"PK_{name}"}
    return [
        make_catalog_row("relation", name),
        make_catalog_row(
            "constraint", f"PK_{name}", constraint_type="PRIMARY KEY", **attrs
        ),
        make_catalog_row("index", f"PK_{name}", relation_name=name, unique_flag=1),
        *segments(f"PK_{name}", pk_columns),
    ]


def make_foreign_key_rows(child, parent, *columns):
    name = f"FK_{child}_{parent}"
    attrs = {"relation_name": child, "index_name": name}
    return [
        make_catalog_row("constraint", name, constraint_type="FOREIGN KEY", **attrs),
        make_catalog_row("ref_constraint", name, const_name_uq=f"PK_{parent} "),
        *segments(name, columns),
    ]


def segments(index, columns):
    return [
        make_catalog_row("segment", index, field_name=c, field_position=n)
        for n, c in enumerate(columns)
    ]


def procedures(sources):
    return [
        make_catalog_row("procedure", name, source_text=text)
        for name, text in sources.items()
    ]


def test_formats_declared_and_exported_type_names(spark, tables):
    cases = [
        ({"field_type": 27}, "DOUBLE PRECISION", "DOUBLE PRECISION"),
        ({"field_type": 7, "field_sub_type": 1}, "NUMERIC(4,0)", "NUMERIC(4,0)"),
        (
            {
                "field_type": 16,
                "field_sub_type": 2,
                "field_precision": 0,
                "field_scale": -2,
            },
            "DECIMAL(0,2)",
            "DECIMAL(18,2)",
        ),
        (
            {"field_type": 37, "char_len": 0, "field_length": 40},
            "VARCHAR(0)",
            "VARCHAR(40)",
        ),
        ({"field_type": 14}, None, "CHAR(None)"),
        (
            {"field_type": 261, "field_sub_type": 1},
            "BLOB SUB_TYPE 1",
            "BLOB SUB_TYPE 1 (TEXT)",
        ),
        ({"field_type": 261}, None, "BLOB SUB_TYPE None (None)"),
        ({"field_type": 99}, "TYPE_99", "UNKNOWN(99)"),
        ({}, None, "UNKNOWN(None)"),
    ]
    rows = table("T")
    for n, (field_attrs, *_) in enumerate(cases):
        rows += [make_catalog_row("field", n, **field_attrs)]
        rows += [
            make_catalog_row(
                "relation_field", "T", field_name=str(n), field_source=f" {n}"
            )
        ]
    folder = tables(catalog_rows=rows)
    declared = index_by_key(
        catalog.column_inventory(spark, folder), "field_name", "type_name"
    )
    exported = index_by_key(
        catalog.field_type_names(spark, folder), "field_source", "type_name"
    )
    for n, (_, *expected_names) in enumerate(cases):
        assert [declared[str(n)], exported[str(n)]] == expected_names


def test_composite_foreign_key_pairs_columns_and_counts_as_one_edge(
    spark, tables, output
):
    rows = [
        *table("P", "B", "A"),
        *table("C"),
        *make_foreign_key_rows("C", "P", "PB", "PA"),
        *table("ALONE"),
    ]
    folder = tables(
        catalog_rows=[*rows, make_catalog_row("relation", "P", db_id=2, system_flag=1)]
    )
    pairs = index_by_key(
        catalog.foreign_key_listing(spark, folder), "column_name", "ref_column"
    )
    assert pairs == {"PB": "B", "PA": "A"}
    degrees = index_by_key(
        catalog.table_degrees(spark, folder), "table_name", "links_out", "links_in"
    )
    assert degrees == {"P": (0, 1), "C": (1, 0), "ALONE": (0, 0)}

    summary_df = catalog.metadata_export(spark, folder, output=output)
    assert index_by_key(
        summary_df, "relation_name", "pk_columns", "fk_count", "index_count"
    ) == {
        "P": (["B", "A"], 0, 1),
        "C": ([], 1, 0),
        "ALONE": ([], 0, 0),
    }
    foreign_keys = pq.read_table(get_published_path(spark, output, "foreign_keys"))
    columns = index_by_key(foreign_keys, "table_name", "key_columns", "ref_columns")
    assert columns == {"C": (["PB", "PA"], ["B", "A"])}


def test_schema_report_lists_relations_in_order(spark, tables, output):
    def make_column_row(relation, name, position, **extra_attrs):
        attrs = {"field_name": name, "field_position": position, "field_source": "D"}
        return make_catalog_row("relation_field", relation, **attrs, **extra_attrs)

    rows = [
        make_catalog_row("relation", "V", view_blr=b""),
        make_catalog_row("field", "D", field_type=8),
        *table("T", "ID"),
        *make_foreign_key_rows("T", "T", "A"),
        make_column_row("T", "A", 1, default_source=" DEFAULT\n'a|b'"),
        make_column_row("T", "ID", 0, null_flag=1),
        make_column_row("T", None, 2),
    ]
    catalog.schema_report(spark, tables(catalog_rows=rows), output=output)
    files = sorted(get_published_path(spark, output, "report/db_id=1").glob("*.txt"))
    assert "".join(path.read_text() for path in files).splitlines() == [
        "## Table T",
        "",
        "| Column | Type | Not null | Key | Default |",
        "|---|---|---|---|---|",
        "| ID | INTEGER | yes | yes |  |",
        r"| A | INTEGER |  |  | DEFAULT 'a\|b' |",
        "|  | INTEGER |  |  |  |",
        "",
        "Foreign keys:",
        "- FK_T_T: (A) refers to T (ID)",
        "",
        "Indexes:",
        "- PK_T: (ID), unique",
        "",
        "## View V",
        "",
    ]


def test_schema_report_line_counts_match_metadata(spark, folder):
    summary = to_records(run_sql(folder, load_spec_sql("metadata_export")))
    expected = {
        (r["db_id"], r["relation_name"]): (
            r["column_count"],
            r["fk_count"] + r["index_count"],
        )
        for r in summary
    }
    assert expected == {
        (db_id, name): (text.count("\n| ") - text.count("\n|---"), text.count("\n- "))
        for db_id, name, text in catalog.schema_report(spark, folder).collect()
    }


def test_load_order_groups_cycles_and_uses_longest_path(spark, tables):
    edges = ("BA", "CB", "DC", "CD", "ED", "EA", "EE")
    rows = [r for name in "ABCDEF" for r in table(name)]
    rows += [r for edge in edges for r in make_foreign_key_rows(*edge)]
    load_order_df = catalog.table_load_order(spark, tables(catalog_rows=rows))
    assert index_by_key(
        load_order_df, "table_name", "load_group", "group_size", "load_level"
    ) == {
        "A": ("A", 1, 0),
        "B": ("B", 1, 1),
        "C": ("C", 2, 2),
        "D": ("C", 2, 2),
        "E": ("E", 1, 3),
        "F": ("F", 1, 0),
    }


def test_call_graph_matches_only_procedure_call_syntax(spark, tables):
    sources = {
        "Итог": None,
        "ИТОГ_2": "execute\r\n  Procedure итог; -- from ИТОГ (1)",
        "NEAR": "from итог x, join итог(1), xfrom итог(1), execute procedure итог$",
        "CHAINED": "execute procedure execute procedure итог",
        "SELF": "select 1 from self(0)",
    }
    calls_df = catalog.procedure_call_graph(
        spark, tables(catalog_rows=procedures(sources))
    )
    assert index_by_key(calls_df, "caller", "callee", "call_count") == {
        "ИТОГ_2": ("Итог", 2),
        "CHAINED": ("Итог", 1),
        "SELF": ("SELF", 1),
    }


def test_parses_long_source_without_truncation(spark, tables):
    source = "word " * 200_000 + "task-110 execute procedure p -- REV. 4"
    page = make_catalog_row(
        "page",
        "p",
        source_text=f"<h1>Procedure: p</h1><pre><code>{source}</code></pre>",
    )
    folder = tables(catalog_rows=[*procedures({"P": source}), page])
    assert index_by_key(
        catalog.routine_version_check(spark, folder), "db_id", "version"
    ) == {1: "rev. 4"}
    assert index_by_key(
        catalog.procedure_documentation(spark, folder), "db_id", "uses"
    ) == {1: ["P"]}


def test_pages_are_parsed_and_partitioned_by_kind(spark, tables, output):
    pages = {
        "<H1> Table : <b>a:b</b></H1><p> x &amp;lt; </p>": (
            "table",
            "A:B",
            "x &lt;",
            [],
        ),
        '<h1>Function:f</h1><pre class="x">\n<code> <i>1</i> &lt;b&gt;</code> </pre>'
        "<code>no</code><CODE><PRE>2</PRE></CODE>": (
            "function",
            "F",
            None,
            [" 1 <b>", "2"],
        ),
        "<pre><code>no</code> text </pre><pre><code>3</code></pre>": (
            None,
            None,
            None,
            ["3"],
        ),
        "<h1>no colon</h1><p></p><pre><code>cut off</code>": (None, None, "", []),
        "<h1>Procedure: cut<p>off": (None, None, None, []),
        "<pre><code>SELECT <code>ID</code> FROM T</code></pre>": (
            *NO_TITLE,
            ["SELECT ID FROM T"],
        ),
        "<pre><code>a <pre><code>b</code></pre> c</code></pre>": (
            *NO_TITLE,
            ["a b c", "b"],
        ),
        "</code></pre><pre><code>open <code><pre>4</pre></code>": (*NO_TITLE, ["4"]),
        "<pre><pre>no</pre></pre><pre><code></code></pre>": (*NO_TITLE, [""]),
        None: (None, None, None, []),
    }
    folder = tables(
        catalog_rows=[
            make_catalog_row("page", n, source_text=html)
            for n, html in enumerate(pages)
        ]
    )
    parsed_df = catalog.export_page_parsing(spark, folder, output=output)
    assert index_by_key(
        parsed_df, "page", "object_kind", "title", "description", "ddl"
    ) == {str(n): record for n, record in enumerate(pages.values())}
    partitions = {
        path.name
        for path in get_published_path(spark, output, "records").glob("section=*")
    }
    assert partitions == {"section=table", "section=function", "section=other"}


def test_prefix_shared_by_five_procedures_becomes_category(spark, tables):
    names = (
        [f"FIVE_{n}" for n in range(4)] + ["five_x_y"] + [f"FOUR_{n}" for n in range(4)]
    )
    folder = tables(
        catalog_rows=procedures(dict.fromkeys([*names, "cardx_1", "HPX", "PLAIN"]))
    )
    categories_df = catalog.procedure_categories(spark, folder)
    assert to_multiset(categories_df, "category", "origin", "category_size") == Counter(
        {("FIVE_", "found", 5): 5, ("CARD", "given", 1): 1, ("Other", "other", 6): 6}
    )


def test_reconciliation_detects_drift_between_catalog_and_export(spark, tables):
    procedure_rows = procedures({f"p{n}": None for n in range(7917)})
    pages = [
        make_catalog_row("page", n, source_text=f"<h1>Procedure: P{n}</h1>")
        for n in range(21, 7923)
    ]
    folder = tables(
        catalog_rows=[
            *procedure_rows,
            *pages,
            make_catalog_row("procedure", "NO_EXPORT", db_id=2),
        ]
    )
    presence = to_multiset(
        catalog.procedure_inventory_reconciliation(spark, folder), "presence"
    )
    assert presence == {("both",): 7896, ("catalog_only",): 21, ("export_only",): 6}


def test_sampling_plan_filters_by_prefix_or_table_list(spark, tables):
    names = ("CARD", "Cash", "DEBT", "UX$C")
    folder = tables(catalog_rows=[r for name in names for r in table(name)])

    def get_planned_tables(**options):
        return {
            r["table_name"]
            for r in to_records(catalog.sampling_plan(spark, folder, **options))
        }

    assert get_planned_tables(prefix="ca") == {"CARD", "Cash"}
    assert get_planned_tables(tables=["CASH", "debt", "ux$c"]) == {"Cash", "DEBT"}


def test_rebuilt_documentation_excludes_dropped_table(spark, tables, output):
    for rows in (table("A") + table("B"), table("A")):
        catalog.table_documentation(spark, tables(catalog_rows=rows), output=output)
    published_docs = pq.read_table(get_published_path(spark, output, "tables"))
    assert index_by_key(published_docs, "table_name", "parents", "description") == {
        "A": ([], None)
    }
