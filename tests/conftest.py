from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from snaplake.lake import Lake
from snaplake.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import LARGE_DATA_CONFIG, settings, write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone with daylight saving time, which must not affect any result."""
    session = build_session(
        "snaplake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_DATA_CONFIG):
        yield


@pytest.fixture(params=["small", "as_if_huge"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with the default config, and forcing the code paths for large, skewed tables."""
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake root"))


@pytest.fixture(scope="session")
def small_archive() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_archive() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_archive() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_archive(
        tmp_path_factory.mktemp("odd"), parts=3, **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))
