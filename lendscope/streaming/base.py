"""Base class for streaming jobs.

The feeds contain duplicates and rows that arrive weeks late. Late data must not be dropped, so no
watermark could safely evict state from Spark's state store. Each job therefore persists its state
in its own tables, and a micro-batch reads only the partitions that it affects.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lendscope.sources.tables import TableFolder


class StreamingJob(ABC):
    """A job that consumes the feeds in ``tables`` and updates the tables under ``output``.

    The checkpoint is also stored under ``output``, so a job started with the same output resumes
    from it. Static tables used in joins are reloaded for every micro-batch.
    """

    def __init__(self, tables: TableFolder, output: str):
        self.spark = tables.spark
        self.tables = tables
        self.output = output

    @abstractmethod
    def feed(self) -> DataFrame:
        """Return the input stream with only the rows and columns that the job needs."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the stored tables. Must be idempotent on replay."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the stored tables."""

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Process the feed at trigger interval ``every`` until the returned query is stopped."""
        return self._start(processingTime=every)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self._start(availableNow=True).awaitTermination()
        return self.result()

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        return (
            self.feed()
            .writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**trigger)
            .start()
        )
