"""Shared fixtures for the Spark session and the test data folders."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quaybook import build_session
from tests.scramble import write_scrambled


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, object]], None]]:
    """Override session settings for the duration of one test."""
    previous_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            previous_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in previous_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Simulate large tables by disabling automatic broadcast joins and shuffle partition coalescing."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture(scope="session")
def data_folder() -> Path:
    """The folder that holds the sample tables at the sizes sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def scrambled_folder(
    data_folder: Path, tmp_path_factory: pytest.TempPathFactory
) -> Path:
    return write_scrambled(
        data_folder / "sf0.001", tmp_path_factory.mktemp("scrambled"), seed=1
    )
