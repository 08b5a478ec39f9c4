"""Materialize and cache intermediate results in ways that tolerate executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from lendscope.plans.sizing import get_input_sizes
from lendscope.sources.scratch import create_scratch_folder

_MIN_BYTES_PER_TASK = 4 * 1024**2


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate the lineage by writing the rows to the shared checkpoint folder.

    Unlike ``DataFrame.checkpoint``, this gives accurate size statistics. Spark's size estimate is
    multiplied at every join, so in a loop it would soon prevent all broadcast joins.
    """
    path = f"{create_scratch_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_selection(rows: DataFrame) -> DataFrame:
    """Materialize rows filtered from a potentially much larger table, then coalesce them.

    Each input split produces a file, however small. Coalescing sets the number of read tasks by
    total size rather than file count, without a shuffle.
    """
    materialized = materialize(rows)
    return materialized.coalesce(
        sum(get_input_sizes(materialized)) // _MIN_BYTES_PER_TASK + 1
    )


def materialize_counting(
    rows: DataFrame, *conditions: Column
) -> tuple[DataFrame, list[int]]:
    """Materialize the rows and count those matching each condition in the same pass."""
    counts = {
        f"count_{i}": count_if(condition) for i, condition in enumerate(conditions)
    }
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *(count.alias(name) for name, count in counts.items())
        )
    )
    return materialized, [observation.get[name] for name in counts]


def materialize_in_buckets(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize the rows bucketed by ``key``, so joins and groupings on it need not shuffle them.

    Each task writes one file per bucket it sees, so the input should be partitioned to match.
    """
    spark = rows.sparkSession
    table_name = f"lendscope_{uuid.uuid4().hex}"
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, format="parquet", path=path
    )
    bucketed = spark.table(table_name)
    # Drop only the catalog entry. The files remain, and the DataFrame already has the bucket spec.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed


@contextmanager
def joining_by_buckets(spark: SparkSession) -> Iterator[None]:
    """Temporarily allow bucketed joins when the bucket key is only a subset of the join keys."""
    config_key = "spark.sql.requireAllClusterKeysForCoPartition"
    previous = spark.conf.get(config_key)
    spark.conf.set(config_key, "false")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows within the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
