"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import unruly
from tests.build import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with a half-hour UTC offset, which must not affect any result."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins so small tables use large-table plans, including hot-key salting."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path of the sample dataset: a few months of data for sixty boards."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def unruly_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small edge-case dataset with hot keys, duplicates, ties and nulls."""
    return write_tables(tmp_path_factory.mktemp("unruly"), **unruly.generate_tables())


@pytest.fixture(params=["sample_dir", "unruly_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))
