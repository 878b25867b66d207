"""Fixtures shared by all tests."""

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cohortlift.session import build_session
from tests.builders import write_sources
from tests.metering import metered
from tests.rough_data import write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a copy of the smallest sample with injected nulls, duplicates, edge-case strings and a hot client key."""
    return write_dirty_copy(data_root / "sf0.001", tmp_path_factory.mktemp("rough"))


@pytest.fixture
def sources(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a function that writes the given rows as source tables in a temporary directory."""
    return lambda **rows_by_table: write_sources(
        tmp_path_factory.mktemp("sources"), **rows_by_table
    )


@pytest.fixture
def meter(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Callable:
    """Return a factory for context managers that count the rows read and shuffled by Spark tasks."""
    return lambda: metered(spark, tmp_path_factory.mktemp("events"))
