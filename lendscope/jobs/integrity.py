"""Check referential integrity between tables and publish the orphan rows."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame

from lendscope.operators.profiling.integrity import (
    REFERENCES,
    Reference,
    find_orphan_rows,
    summarize_reference_counts,
    count_references,
)
from lendscope.plans.lineage import materialize
from lendscope.sinks.runs import new_run, write_all
from lendscope.sources.tables import TableSource


def check_references(
    source: TableSource, output: str, references: Sequence[Reference] = REFERENCES
) -> DataFrame:
    """Publish a ``summary`` and a folder of ``orphans`` per reference; return the summary."""
    read_table = cache(source.read)
    reference_counts = materialize(count_references(read_table, references))
    orphans = {
        f"orphans/{r.name}": find_orphan_rows(read_table(r.table), r, reference_counts)
        for r in references
    }
    with new_run(source.spark, output) as run:
        datasets = {
            "summary": summarize_reference_counts(reference_counts, references),
            **orphans,
        }
        return write_all(source.spark, datasets, run.path)["summary"]
