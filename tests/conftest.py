"""Shared fixtures, including a single Spark session for all tests."""

import pytest

from millwright.runtime import create_local_df
from millwright.session import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="test the jobs on this folder of TEST_DATA_DIR, not on a roughened sf0.01",
    )


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Disable the optimizing JIT compiler: its overhead outweighs the gain for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.log.level": "OFF",
    }
    return build_session("millwright tests", "local[*]", conf)


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_df(spark, rows, schema)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session config, and restore the original values after the test."""
    original_conf = {}

    def override_conf(overrides: dict) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)
