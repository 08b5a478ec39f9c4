"""Apply tax flag corrections to the stored copy of the system accounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendscope.operators.ledger.tax import correct_tax_kind
from lendscope.operators.lookups import Lookups
from lendscope.sinks.stored import StoredTable

SYSTEM_ACCOUNT_SCHEMA = """
    system_key string, system_code string, is_exported int, old_tax_kind int, tax_kind int,
    changed boolean
"""


def update_tax_flags(
    lookups: Lookups, output: str, system_codes: Sequence[str], tax_kind: int
) -> DataFrame:
    """Update the tax flags of the stored system accounts and return the accounts.

    The table is initialized from the lookups on the first run. Balance accounts and existing
    postings are unchanged, so the flag only affects new postings.
    """
    table = StoredTable(lookups.rows.sparkSession, output, SYSTEM_ACCOUNT_SCHEMA)
    if table.exists():
        accounts = table.read()
    else:
        accounts = lookups.of_kind(
            "system", "ref_key", "code", "is_exported", "tax_kind"
        )
        accounts = accounts.withColumnsRenamed(
            {"ref_key": "system_key", "code": "system_code"}
        )
    table.replace(correct_tax_kind(accounts, system_codes, tax_kind))
    return table.read()
