"""Parquet tables with incremental, partition-level updates."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod, shiftright, trunc
from pyspark.sql.types import StructType

from lendscope.plans.skew import can_be_skewed
from lendscope.sinks.runs import get_latest_run, new_run, list_run_names
from lendscope.sources.files import Location
from lendscope.sources.literals import create_literal_df

# Default partition for rows whose partition value is null.
NULL_PARTITION = "none"

_PARTITION_COLUMN = "part"
_SMALL_UPDATE_TASKS = 8


@dataclass(frozen=True, eq=False)
class StoredTable:
    """A table that commits each update as a run containing only the changed partitions.

    The run's marker maps each partition to the runs that currently store it. Unlike an in-place
    partition overwrite, an update is therefore atomic, can truncate a partition, and does not
    affect jobs still reading the previous snapshot.

    ``partition`` is a date or integer expression with bounded cardinality, such as a day or a
    month. If it is omitted, the table has a single partition.

    ``combine`` turns appends into upserts: it merges existing and new rows into one row per key.
    A partition that spans more than ``max_runs`` runs after an append is compacted into one run;
    until then it is merged on read.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: Column | None = None
    combine: Callable[[DataFrame], DataFrame] | None = None
    max_runs: int = 64

    def exists(self) -> bool:
        return get_latest_run(self.spark, self.path) is not None

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current snapshot of the given partitions, or of the whole table."""
        runs_by_partition = self._state()["holders"]
        partition_values = (
            runs_by_partition if partitions is None else set(map(str, partitions))
        )
        paths = [
            f"{self.path}/{run}/rows/{_PARTITION_COLUMN}={value}"
            for value in sorted(partition_values)
            for run in runs_by_partition.get(value, ())
        ]
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*paths)
        needs_merge = any(
            len(runs_by_partition.get(value, ())) > 1 for value in partition_values
        )
        return self._conformed(self._combined(rows)) if needs_merge else rows

    def append(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        *,
        emptying: Iterable[object] = (),
    ) -> None:
        """Append rows, truncating the partitions in ``emptying`` in the same commit.

        With a ``batch_id``, the append is idempotent: a replayed micro-batch is skipped.
        """
        if batch_id is not None:
            last_batch_id = self._state()["batch_id"]
            if batch_id == last_batch_id:
                return
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"{self.path} is ahead of the stream; was its checkpoint lost?"
                )
        self._update(self._combined(rows), emptying, batch_id)
        runs_by_partition = self._state()["holders"]
        if to_compact := [
            value
            for value, runs in runs_by_partition.items()
            if len(runs) > self.max_runs
        ]:
            self.replace(self.read(to_compact), to_compact)

    def replace(
        self, rows: DataFrame, partitions: Iterable[object] | None = None
    ) -> None:
        """Replace the given partitions, or the whole table, with ``rows``."""
        self._update(
            rows, self._state()["holders"] if partitions is None else partitions
        )

    def without_stored(
        self,
        rows: DataFrame,
        key_columns: Sequence[str],
        *,
        within: DataFrame | None = None,
    ) -> DataFrame:
        """Return the ``rows`` whose key is not stored yet. A key must always map to one partition.

        Only the partitions that ``rows`` map to are read. Pass ``within`` to derive them from a
        DataFrame that covers the same partitions and is cheaper to compute.
        """
        partitions = self.partitions_met(rows if within is None else within)
        return rows.join(self.read(partitions), list(key_columns), "left_anti")

    def partitions_met(self, rows: DataFrame) -> list[str]:
        """Return the existing partitions that any of ``rows`` map to."""
        existing_partitions = list(self._state()["holders"])
        if not existing_partitions:
            return []
        partitions_df = (
            rows.select(self._label())
            .where(col(_PARTITION_COLUMN).isin(existing_partitions))
            .distinct()
        )
        return [value for (value,) in partitions_df.collect()]

    def superseded_runs(self) -> list[str]:
        """List run folders the table no longer references, for a retention policy to delete."""
        latest_run = get_latest_run(self.spark, self.path)
        if latest_run is None:
            return []
        referenced_runs = {
            run for runs in latest_run.notes["holders"].values() for run in runs
        }
        return [
            f"{self.path}/{run}"
            for run in list_run_names(self.spark, self.path)
            if run < latest_run.name and run not in referenced_runs
        ]

    def _state(self) -> dict:
        run = get_latest_run(self.spark, self.path)
        return run.notes if run else {"holders": {}, "batch_id": -1}

    def _combined(self, rows: DataFrame) -> DataFrame:
        return rows if self.combine is None else self.combine(rows)

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return rows.to(StructType.fromDDL(self.schema))

    def _label(self) -> Column:
        value = lit(None) if self.partition is None else self.partition
        return coalesce(value.cast("string"), lit(NULL_PARTITION)).alias(
            _PARTITION_COLUMN
        )

    def _update(
        self,
        rows: DataFrame,
        replaced_partitions: Iterable[object],
        batch_id: int | None = None,
    ) -> None:
        state = self._state()
        runs_by_partition = state["holders"]
        for value in replaced_partitions:
            runs_by_partition.pop(str(value), None)
        partitioned_df = _repartition_for_write(
            self._conformed(rows).select("*", self._label())
        )
        with new_run(self.spark, self.path) as run:
            partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(
                f"{run.path}/rows"
            )
            for folder in Location(self.spark, f"{run.path}/rows").children():
                if folder.startswith(f"{_PARTITION_COLUMN}="):
                    runs_by_partition.setdefault(folder.partition("=")[2], []).append(
                        run.name
                    )
            run.notes.update(
                state if batch_id is None else {**state, "batch_id": batch_id}
            )


def _repartition_for_write(rows: DataFrame) -> DataFrame:
    """Repartition rows so that a small partition is written as one file and a large one is split."""
    if can_be_skewed(rows):
        return rows.hint("rebalance", _PARTITION_COLUMN)
    # Rebalancing would coalesce a small update into one task that writes every file sequentially.
    return rows.repartition(_SMALL_UPDATE_TASKS, _PARTITION_COLUMN)


def partition_by_month(column: str) -> Column:
    """Partition by the month of a date or timestamp."""
    return trunc(col(column).cast("date"), "month")


def partition_by_id_range(
    column: str, bits: int = 22, num_partitions: int = 1024
) -> Column:
    """Partition by ranges of ``2 ** bits`` consecutive ids, assigned to partitions round-robin.

    Ids generated at about the same time share a partition, so a batch of recent rows leaves
    most partitions untouched.
    """
    return pmod(shiftright(column, bits), lit(num_partitions))
