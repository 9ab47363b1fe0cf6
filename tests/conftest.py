"""Fixtures for the shared Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from daybook.session import local_session
from tests.odd_tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(
        8,
        {
            "spark.driver.memory": "6g",
            # The tests run many tiny jobs, for which the optimizing JIT compiler never pays off.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # This zone has DST transitions at midnight, which exposes any time zone dependence.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    """Run a test once on the sample tables and once on the edge-case tables."""
    return request.getfixturevalue(request.param)
