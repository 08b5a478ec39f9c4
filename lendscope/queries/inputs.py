"""Input readers shared by several entry points."""

import os

from pyspark.sql import DataFrame, SparkSession

from lendscope.jobs.capture import stored_catalog
from lendscope.operators.catalog.model import Catalog
from lendscope.operators.lookups import Lookups
from lendscope.sources.jdbc import Database
from lendscope.sources.system_tables import read_system_rows, read_system_tables
from lendscope.sources.tables import TableFolder, TableSource

# Credentials come from the environment, which keeps them out of shell history and job listings.
CREDENTIAL_VARIABLES = {
    "user": "LENDSCOPE_DB_USER",
    "password": "LENDSCOPE_DB_PASSWORD",
}


def open_database(spark: SparkSession, url: str, num_connections: int = 8) -> Database:
    credentials = {
        key: value
        for key, env_var in CREDENTIAL_VARIABLES.items()
        if (value := os.getenv(env_var))
    }
    return Database(spark, url, credentials, num_connections)


def open_source(spark: SparkSession, location: str) -> TableSource:
    """Open ``location`` as a database if it is a JDBC URL, otherwise as a folder of tables."""
    if location.startswith("jdbc:"):
        return open_database(spark, location)
    return TableFolder(spark, location)


def load_system_rows(
    source: TableSource, db_id: int, previous_db_id: int | None
) -> DataFrame:
    """Read a database's system tables tagged with the given IDs, or a folder's full ``sys_rows``."""
    if isinstance(source, Database):
        return read_system_tables(source, db_id, previous_db_id)
    return read_system_rows(source.read("sys_rows"))


def read_lookups(spark: SparkSession, data_dir: str) -> Lookups:
    return Lookups(TableFolder(spark, data_dir).read("lookups"))


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Read the catalog from ``catalog_capture`` output, falling back to a folder of tables."""
    captured = stored_catalog(spark, data_dir)
    if captured.exists():
        return Catalog(captured.read())
    return Catalog(TableFolder(spark, data_dir).read("catalog_rows"))
