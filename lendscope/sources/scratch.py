"""Scratch folders on storage shared by all executors."""

import tempfile
import uuid

from pyspark.sql import SparkSession

from lendscope.sources.files import Location


def create_scratch_folder(spark: SparkSession) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    path = f"{get_scratch_root(spark)}/lendscope-{uuid.uuid4().hex}"
    Location(spark, path).create_folder(temporary=True)
    return path


def get_scratch_root(spark: SparkSession) -> str:
    """Return the folder for intermediate results, which must be configured except in local mode."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if context.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )
