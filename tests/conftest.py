"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tests import made_up_desk
from tierwise.plans.training import choose_cascades, train
from tierwise.runtime.session import build_session
from tierwise.sources.tables import read_table

# Thousands of tiny jobs run faster with the optimizing JIT compiler (C2) disabled.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_data_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the tables {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    """Path to the smallest sample dataset."""
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Path to a sample dataset large enough for meaningful accuracy checks."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Path to a small synthetic help desk dataset with nulls, duplicates, ties and edge-case text."""
    data_dir = tmp_path_factory.mktemp("odd")
    made_up_desk.write_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Path to a dataset in which every table is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    made_up_desk.write_tables(data_dir, empty=True)
    return str(data_dir)


@pytest.fixture(scope="session")
def trained_folder(tmp_path_factory):
    return tmp_path_factory.mktemp("trained")
