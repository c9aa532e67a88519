"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from orgdata.session import build_session
from tests.awkward_data import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "orgdata tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
                f"-Dderby.stream.error.file={tmp_dir}/derby.log"
            ),
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample data for each scale factor."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides Spark session settings for the duration of a test."""
    previous_settings = []

    def apply_overrides(options):
        for name, value in options.items():
            previous_settings.append((name, spark.conf.get(name, None)))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, previous_value in reversed(previous_settings):
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@pytest.fixture
def many_partitions(set_conf):
    """Disable AQE coalescing so small inputs span multiple partitions, as large inputs would."""
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
