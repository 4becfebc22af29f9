"""Shared fixtures: the Spark session and the sample, edge-case and empty forum datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from boardpulse.session import build_session
from tests.awkward_forum import generate_edge_case_tables
from tests.builders import write_forum


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        # Fail on codegen compilation errors instead of falling back to slower execution.
        "spark.sql.codegen.fallback": "false",
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf: dict[str, str] = {}

    def set_option(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield set_option
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(configure: Callable[[str, object], None]) -> None:
    """Disable automatic broadcast joins to exercise the code path for large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def _sample(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_sample() -> str:
    return _sample("sf0.001")


@pytest.fixture(scope="session")
def sample() -> str:
    return _sample("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    return _sample("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_forum(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_forum(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["awkward", "sample", "large_sample"])
def any_forum(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
