"""Atomically published outputs: each job run writes to its own numbered folder.

A run is committed once its marker file exists, and readers use the latest committed run. A rerun
therefore never mixes old and new files, a failed job leaves the previous result current, and
nothing is ever overwritten. Each output supports only one writer at a time.
"""

import json
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lendscope.plans.concurrency import map_concurrently
from lendscope.sources.files import Location

COMPLETION_MARKER = "_COMPLETE.json"
_RUN_NAME_PATTERN = re.compile(r"run-\d{9}")


@dataclass
class Run:
    """A run's folder and the metadata (``notes``) stored in its marker file for later runs."""

    output: str
    name: str
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def path(self) -> str:
        return f"{self.output}/{self.name}"


def list_run_names(spark: SparkSession, output: str) -> list[str]:
    """List an output's run names, oldest first, including uncommitted runs."""
    return [
        name
        for name in Location(spark, output).children()
        if _RUN_NAME_PATTERN.fullmatch(name)
    ]


@contextmanager
def new_run(spark: SparkSession, output: str) -> Iterator[Run]:
    """Yield a run with a new folder, and commit it if the block exits without an error."""
    run_numbers = [
        int(name.removeprefix("run-")) for name in list_run_names(spark, output)
    ]
    run = Run(output, f"run-{max(run_numbers, default=0) + 1:09d}")
    Location(spark, run.path).create_folder()
    yield run
    Location(spark, f"{run.path}/{COMPLETION_MARKER}").create_text(
        json.dumps(run.notes)
    )


def get_latest_run(spark: SparkSession, output: str) -> Run | None:
    """Return the latest committed run, or None if there is none."""
    for name in reversed(list_run_names(spark, output)):
        marker = Location(spark, f"{output}/{name}/{COMPLETION_MARKER}")
        if marker.exists():
            return Run(output, name, json.loads(marker.read_text()))
    return None


def write_parquet(df: DataFrame, path: str, split_by: str | None = None) -> DataFrame:
    """Write a new Parquet folder, optionally partitioned by ``split_by``, and read it back."""
    df.write.parquet(path, mode="errorifexists", partitionBy=split_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_all(
    spark: SparkSession, datasets: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write datasets concurrently under ``folder`` and return the stored DataFrames by name."""
    stored_dfs = map_concurrently(
        spark, lambda name: write_parquet(datasets[name], f"{folder}/{name}"), datasets
    )
    return dict(zip(datasets, stored_dfs, strict=True))


def publish(
    df: DataFrame, output: str, name: str, split_by: str | None = None
) -> DataFrame:
    """Publish one dataset as a new run of ``output`` and return the stored rows."""
    with new_run(df.sparkSession, output) as run:
        return write_parquet(df, f"{run.path}/{name}", split_by)
