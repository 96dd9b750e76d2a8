"""Shared fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.captures import (
    SMALL_SLICE_SETTINGS,
    write_empty_capture,
    write_edge_case_capture,
)
from tickloom import settings
from tickloom.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a SparkSession in a time zone that observes DST, to expose any dependence on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tickloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    if not session.conf.get(settings.CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 captures."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def hostile(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_edge_case_capture(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def empty_capture(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Path:
    return write_empty_capture(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def fine_slices(spark: SparkSession) -> Iterator[None]:
    with settings.overridden(spark, SMALL_SLICE_SETTINGS):
        yield
