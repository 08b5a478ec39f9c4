"""Tests for catalog listings of a small synthetic schema, with hand-computed expected results."""

import random
import time

import pytest

from lendscope.queries import catalog
from tests.support import assert_rows, index_by_key, write_tables
from tests.test_catalog import (
    make_foreign_key_rows,
    procedures,
    make_catalog_row,
    segments,
    table,
)

FUNCTION_PAGE = """
<h1>Function: f_rate</h1><p> A &lt;daily&gt; <b>rate</b> </p>
<tr class="in"><td> day </td><td>DATE</td></tr><tr class="in"><td>kind</td></tr>
<TR CLASS="out"><td>rate</td><td><i>FLOAT</i></td></tr>
<pre><code>declare</code></pre> <code><pre>return 1</pre></code><tr class="out"><td>cut off
"""


def column(relation, name, source="SYS$1", **overrides):
    return make_catalog_row(
        "relation_field", relation, field_name=name, field_source=source, **overrides
    )


@pytest.fixture(scope="module")
def schema(tmp_path_factory):
    """Write a catalog where LOAN references CLIENT, itself and a view, UX$FORM references LOAN, and TREE is isolated."""
    rows = [
        *table("LOAN", "REGION", "ID"),
        *table("CLIENT", "ID"),
        make_catalog_row("relation", "TREE", system_flag=0),
        make_catalog_row("relation", "UX$FORM"),
        make_catalog_row("relation", "V", view_blr=b"", source_text=" select 1\n"),
        make_catalog_row("relation", "SYS$V", view_blr=b"", system_flag=1),
        make_catalog_row("constraint", "PK_V", relation_name="V"),
        *make_foreign_key_rows("LOAN", "CLIENT", "CLIENT_ID"),
        *make_foreign_key_rows("LOAN", "LOAN"),
        *make_foreign_key_rows("LOAN", "V"),
        *make_foreign_key_rows("UX$FORM", "LOAN"),
        make_catalog_row(
            "index", "FK_LOAN_CLIENT", relation_name="LOAN", foreign_key="PK_CLIENT"
        ),
        make_catalog_row("index", "EMPTY", relation_name="LOAN"),
        make_catalog_row("index", "SYS$I", system_flag=1),
        *segments("SYS$I", [None]),
        make_catalog_row("index", "IX", relation_name="GONE ", unique_flag=2),
        make_catalog_row("segment", "IX", field_name="A"),
        make_catalog_row("segment", "IX", field_name=" B", field_position=7),
        make_catalog_row("field", "SYS$1", field_type=8),
        make_catalog_row("field", "D_TEXT", field_type=37, char_len=80),
        make_catalog_row("field", "D_UNUSED", field_type=12),
        column(
            "LOAN", "OWNER_OBJECT_KIND", description="client, Tree or CLIENT_LOG; v"
        ),
        column("CLIENT", "x_object_kind"),
        column("TREE", "N_LEFT", "D_TEXT "),
        column("TREE", "n_right", "D_TEXT"),
        column("V", "СУММЫ", "D_TEXT"),
        column("SYS$V", "HOTEL", "D_TEXT"),
        column("SYS$V", None, "D_MISSING"),
        *(
            make_catalog_row(
                "constraint", f"CK_{n}", constraint_type="CHECK", relation_name=relation
            )
            for n, relation in enumerate(["LOAN ", "V", None])
        ),
        *procedures({"B": "loan -- client tree", "A": "Loan,loan,tree"}),
        *procedures({"C": "loan xtree", "N": None}),
        make_catalog_row(
            "trigger", "ON_LOAN", relation_name="LOAN ", source_text="begin"
        ),
        make_catalog_row("trigger", "SYS$T", system_flag=1),
        make_catalog_row("page", "a.html", source_text=FUNCTION_PAGE),
        make_catalog_row(
            "page",
            "b.html",
            source_text="<h1>function: F_RATE</h1><p>a repeated page</p>",
        ),
    ]
    return write_tables(tmp_path_factory.mktemp("schema"), catalog_rows=rows)


LISTINGS = {
    catalog.relation_listing: [
        *((name, "TABLE") for name in ("LOAN", "CLIENT", "TREE", "UX$FORM")),
        ("V", "VIEW"),
    ],
    catalog.primary_key_listing: [("LOAN", ("REGION", "ID")), ("CLIENT", ("ID",))],
    catalog.index_segment_listing: [
        ("PK_LOAN", "REGION", "LOAN", True, 0),
        ("PK_LOAN", "ID", "LOAN", True, 1),
        ("PK_CLIENT", "ID", "CLIENT", True, 0),
        ("IX", "A", "GONE", False, None),
        ("IX", "B", "GONE", False, 7),
    ],
    catalog.index_definitions: [
        ("PK_LOAN", "LOAN", True, True, ("REGION", "ID")),
        ("PK_CLIENT", "CLIENT", True, True, ("ID",)),
        ("IX", "GONE", True, False, ("B", "A")),
        ("SYS$I", None, False, False, ()),
    ],
    catalog.source_inventory: [
        ("view", "V", None, " select 1\n"),
        ("view", "SYS$V", None, None),
        ("procedure", "A", None, "Loan,loan,tree"),
        ("procedure", "B", None, "loan -- client tree"),
        ("procedure", "C", None, "loan xtree"),
        ("procedure", "N", None, None),
        ("trigger", "ON_LOAN", "LOAN", "begin"),
    ],
    catalog.sensitive_column_scan: [
        ("LOAN", "OWNER_OBJECT_KIND", False, False),
        ("CLIENT", "x_object_kind", False, False),
        ("TREE", "N_LEFT", False, False),
        ("TREE", "n_right", False, False),
        ("V", "СУММЫ", False, True),
        ("SYS$V", "HOTEL", True, False),
        ("SYS$V", None, False, False),
    ],
    catalog.domain_listing: [
        ("D_TEXT", "VARCHAR(80)", 3, 2),
        ("D_UNUSED", "DATE", 0, 0),
    ],
    catalog.check_constraint_listing: [
        ("CK_0", "LOAN", True),
        ("CK_1", "V", False),
        ("CK_2", None, False),
    ],
    catalog.schema_overview: [(4, 3, 1, 1, 2, 1, 1)],
    catalog.schema_core: [
        ("LOAN", 1, 4, ("CLIENT", "LOAN")),
        ("CLIENT", 2, 1, ()),
        ("UX$FORM", 3, 1, ("LOAN",)),
        ("TREE", 4, 0, ()),
    ],
    catalog.hierarchy_tables: [("LOAN", True, False), ("TREE", False, True)],
    catalog.polymorphic_links: [
        ("LOAN", "OWNER_OBJECT_KIND", ("CLIENT", "TREE"), True),
        ("CLIENT", "x_object_kind", (), False),
    ],
    catalog.hub_procedures: [
        ("B", 1, 3, ("CLIENT", "LOAN", "TREE")),
        ("A", 2, 2, ("LOAN", "TREE")),
    ],
    catalog.function_documentation: [
        ("F_RATE", "A <daily> rate", 2, 2, "declare\nreturn 1")
    ],
    catalog.routine_parameter_listing: [
        ("function", "F_RATE", "in", 1, "day", "DATE"),
        ("function", "F_RATE", "in", 2, "kind", None),
        ("function", "F_RATE", "out", 1, "rate", "FLOAT"),
    ],
}


@pytest.mark.parametrize("job", LISTINGS)
def test_listing_returns_expected_rows(spark, schema, job):
    assert_rows(job(spark, schema), *((1, *values) for values in LISTINGS[job]))


def test_schema_core_excludes_parents_outside_core(spark, schema):
    assert_rows(
        catalog.schema_core(spark, schema, count=1), (1, "LOAN", 1, 4, ("LOAN",))
    )


def test_column_drift_ignores_padding_and_position(spark, tables):
    rows = [
        *(
            make_catalog_row("snapshot", name, 2, previous_db_id=1)
            for name in ("A", "again")
        ),
        *(column("T", name, "D") for name in ("SAME", "GONE", "RETYPED", "REQUIRED")),
        column("T", " SAME", "D ", db_id=2, field_position=9, null_flag=0),
        column("T", "RETYPED", None, db_id=2),
        column("T", "REQUIRED", "D", db_id=2, null_flag=1),
        column("U", "NEW", "E", db_id=2),
    ]
    assert_rows(
        catalog.schema_drift(spark, tables(catalog_rows=rows)),
        (2, 1, "T", "GONE", "dropped", "D", None),
        (2, 1, "T", "RETYPED", "changed", "D", None),
        (2, 1, "T", "REQUIRED", "changed", "D", "D"),
        (2, 1, "U", "NEW", "added", None, "E"),
    )


def test_routine_drift_distinguishes_reformatting_from_code_changes(spark, tables):
    before = {"EMPTY": None, "SPACED": "a b", "CASED": "a b", "MOVED": "x"}
    after = {"EMPTY": "", "SPACED": " a\r\n\tb", "CASED": "A b"}
    rows = [
        make_catalog_row("snapshot", "2", 2, previous_db_id=1),
        *procedures(before),
        *(procedure | {"db_id": 2} for procedure in procedures(after)),
        make_catalog_row("trigger", "MOVED", 2, source_text="x"),
    ]
    assert_rows(
        catalog.routine_drift(spark, tables(catalog_rows=rows)),
        (2, 1, "procedure", "SPACED", "reformatted"),
        (2, 1, "procedure", "CASED", "changed"),
        (2, 1, "procedure", "MOVED", "dropped"),
        (2, 1, "trigger", "MOVED", "added"),
    )


def test_parses_pages_with_many_unclosed_tags_fully_and_quickly(spark, tables):
    # Synthetic, deliberately malformed markup.
    opening_tags = [
        "<pre><code>",
        "<pre><code>x<code><pre>",
        "<pre ",
        '<tr class="in"><td>',
        "<p><",
    ]
    block = "<pre><code>last</code></pre>"
    pages = [
        make_catalog_row(
            "page", n, source_text=f"<h1>Function: f{n}</h1>{tags * 20_000} {block}</p>"
        )
        for n, tags in enumerate(opening_tags)
    ]
    pages.append(
        make_catalog_row("page", "signs", source_text=f"<p>{'<' * 200_000}</p>{block}")
    )
    folder = tables(catalog_rows=pages)
    start_time = time.perf_counter()
    blocks_by_page = index_by_key(
        catalog.export_page_parsing(spark, folder), "page", "ddl"
    )
    assert_rows(catalog.routine_parameter_listing(spark, folder))
    assert time.perf_counter() - start_time < 15
    assert list(blocks_by_page.values()) == [["last"]] * len(pages)


def reference_code_blocks(tokens):
    """Extract code blocks from a page's tag and text tokens, using one stack per tag type."""
    stacks = {"pre": [], "code": []}
    closing_indices = {}
    for index, token in enumerate(tokens):
        if token in ("<pre>", "<code>"):
            stacks[token[1:-1]].append(index)
        elif token.startswith("</") and stacks[token[2:-1]]:
            closing_indices[stacks[token[2:-1]].pop()] = index
    return [
        "".join(token for token in tokens[start:end] if not token.startswith("<"))
        for start, end in sorted(closing_indices.items())
        if closing_indices.get(start - 1) == end + 1
        and tokens[start - 1] != tokens[start]
    ]


def test_code_blocks_match_stack_based_reference_parser(spark, tables):
    rng = random.Random(0)
    fragments = [
        "<pre> <code>",
        "</code> </pre>",
        "<code> <pre>",
        "</pre> </code>",
        "a",
        "b",
    ]
    fragments += ["<pre>", "</pre>", "<code>", "</code>"]
    pages = {
        str(n): " ".join(rng.choices(fragments, k=12)).split() for n in range(2000)
    }
    rows = [
        make_catalog_row("page", name, source_text="".join(tokens))
        for name, tokens in pages.items()
    ]
    blocks_by_page = index_by_key(
        catalog.export_page_parsing(spark, tables(catalog_rows=rows)), "page", "ddl"
    )
    assert blocks_by_page == {
        name: reference_code_blocks(tokens) for name, tokens in pages.items()
    }
