import os
from pathlib import Path

import pytest

from lendscope.session import local_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import large_data_paths, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    derby_log = (
        f"-Dderby.stream.error.file={tmp_path_factory.mktemp('derby')}/derby.log"
    )
    code_cache = "-XX:ReservedCodeCacheSize=512m"
    session = local_session(
        4,
        {
            "spark.driver.memory": "6g",
            # The test tables are too small for full JIT optimisation to pay off.
            "spark.driver.extraJavaOptions": f"-XX:TieredStopAtLevel=1 {code_cache} {derby_log}",
            "spark.sql.codegen.cache.maxEntries": "2000",
            # A zone with daylight saving time exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["sample_dir", "odd_dir"])
def folder(request):
    """Run a test once on the sample data and once on the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes rows to a new table folder, leaving all other tables empty."""
    return lambda **table_rows: write_tables(
        tmp_path_factory.mktemp("tables"), **table_rows
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def as_if_large(spark):
    with large_data_paths(spark):
        yield
