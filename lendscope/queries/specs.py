"""Load the DuckDB ``.sql`` specs that define each entry point's default output.

The specs favor clarity over speed, and the tests validate the Spark jobs against them. A file
that begins with ``-- uses: a, b`` may read the results of ``a.sql`` and ``b.sql`` as tables.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_USES_PATTERN = re.compile(r"-- uses: (.+)")


def list_spec_names() -> list[str]:
    return sorted(_SQL_FILES)


def load_spec_sql(name: str) -> str:
    """Load the named spec as a self-contained SQL statement over the input tables."""
    return prepend_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))


def prepend_dependencies(sql: str) -> str:
    """Prepend the specs listed in the statement's ``-- uses:`` header as CTEs."""
    uses_match = _USES_PATTERN.match(sql)
    if not uses_match:
        return sql
    ctes = ",\n".join(
        f"{name} AS (\n{load_spec_sql(name)})" for name in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
