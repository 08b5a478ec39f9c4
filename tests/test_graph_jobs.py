"""Tests for graph traversal jobs, using synthetic rows and hand-computed expected results."""

from lendscope.queries import catalog, payments
from tests.support import assert_rows
from tests.test_catalog import make_foreign_key_rows, procedures, table

CALLS = procedures(
    {
        "A": "execute procedure B",
        "B": "select 1 from C(1)",
        "C": "execute procedure B; execute procedure D; delete from LOAN",
        "D": "update CLIENT",
        "E": "execute procedure MISSING",
    }
)
TABLES = [row for name in ("CLIENT", "LOAN", "NOTE", "RATE") for row in table(name)]


def test_operation_roots(spark, tables):
    parents = {1: None, 2: 1, 3: 2, 4: 404, 5: 5, 6: 7, 7: 6, 8: 7}
    rows = [
        {"operation_id": n, "parent_id": p, "message_id": 10 * n}
        for n, p in parents.items()
    ]
    assert_rows(
        payments.operation_roots(spark, tables(operations=rows)),
        *((n, 1, n - 1, 10) for n in (1, 2, 3)),
        *((n, n, 0, 10 * n) for n in (4, 5)),
        *((n, None, None, None) for n in (6, 7, 8)),
    )


def test_schema_components(spark, tables):
    rows = [
        *TABLES,
        *make_foreign_key_rows("LOAN", "CLIENT"),
        *make_foreign_key_rows("NOTE", "LOAN"),
        *make_foreign_key_rows("RATE", "RATE"),
    ]
    assert_rows(
        catalog.schema_components(spark, tables(catalog_rows=rows)),
        *((1, name, "CLIENT", 3) for name in ("CLIENT", "LOAN", "NOTE")),
        (1, "RATE", "RATE", 1),
    )


def test_procedure_call_reach(spark, tables):
    assert_rows(
        catalog.procedure_call_reach(spark, tables(catalog_rows=CALLS)),
        (1, "A", 3, 3, False),
        (1, "B", 2, 2, True),
        (1, "C", 2, 1, True),
        (1, "D", 0, 0, False),
        (1, "E", 0, 0, False),
    )


def test_table_change_impact(spark, tables):
    assert_rows(
        catalog.table_change_impact(spark, tables(catalog_rows=CALLS + TABLES)),
        (1, "CLIENT", 1, 4),
        (1, "LOAN", 1, 3),
        (1, "NOTE", 0, 0),
        (1, "RATE", 0, 0),
    )
