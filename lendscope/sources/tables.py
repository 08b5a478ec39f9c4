"""Batch and streaming readers for Parquet tables."""

from dataclasses import dataclass
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from lendscope.sources.files import Location
from lendscope.sources.schemas import SCHEMAS

SUFFIX = ".parquet"


class TableSource(Protocol):
    """Storage-independent interface to a set of tables, used by the profiling jobs."""

    spark: SparkSession

    def names(self) -> list[str]:
        """Return all table names, sorted."""

    def read(self, name: str) -> DataFrame:
        """Read an entire table."""

    def first_rows(self, name: str, count: int) -> DataFrame:
        """Return up to ``count`` arbitrary rows without a full table scan."""

    def row_count(self, name: str) -> int:
        """Return the exact number of rows in a table."""

    def key(self, name: str) -> list[str]:
        """Return a table's primary key columns in order, or an empty list if it has none."""


@dataclass(frozen=True)
class TableFolder:
    """A folder of tables, each stored as a file or subfolder named ``<name>.parquet``.

    ``batch_bytes`` limits the micro-batch size, and thus the data reprocessed after a restart.
    """

    spark: SparkSession
    path: str
    batch_bytes: int = 256 * 1024**3

    def names(self) -> list[str]:
        entries = Location(self.spark, self.path).children()
        return [
            entry.removesuffix(SUFFIX) for entry in entries if entry.endswith(SUFFIX)
        ]

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, falling back to schema inference."""
        reader = self.spark.read
        if name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(self._path_of(name))

    def first_rows(self, name: str, count: int) -> DataFrame:
        """Return up to ``count`` arbitrary rows, scanning more files only as needed.

        A plain ``limit`` before a write would read that many rows from every file and shuffle
        them all to a single task.
        """
        df = self.read(name)
        files = df.inputFiles()
        reader = self.spark.read.schema(df.schema).option(
            "basePath", self._path_of(name)
        )
        num_files = 1
        while num_files < len(files):
            subset_df = reader.parquet(*map(unquote, files[:num_files]))
            if subset_df.count() >= count:
                return subset_df.limit(count)
            num_files *= 8
        return df.limit(count)

    def row_count(self, name: str) -> int:
        return self.read(name).count()

    def key(self, name: str) -> list[str]:
        """Return the first column as the key by convention, since Parquet has no primary keys."""
        return self.read(name).columns[:1]

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        # Without a long maxFileAge, a file delivered with an old modification time is ignored.
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(
            maxFileAge="36500d", maxBytesPerTrigger=self.batch_bytes
        )
        if Location(self.spark, self._path_of(name)).is_file():
            # The file source accepts a folder or a glob pattern, but not a single file's path.
            return reader.parquet(f"{self.path}/{{{name}{SUFFIX}}}")
        return reader.parquet(self._path_of(name))

    def _path_of(self, name: str) -> str:
        return f"{self.path}/{name}{SUFFIX}"


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables from a folder, in the given order."""
    return [TableFolder(spark, folder).read(name) for name in names]
