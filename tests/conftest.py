import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from footfall.session import MIN_TASK_ROWS, build_session, settings
from tests import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Spark session whose time zone (DST, half-hour offset) must not affect results."""
    conf = {
        "spark.buffer.pageSize": "1m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "4",
    }
    session = build_session("footfall-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def small_tasks(spark) -> Iterator[None]:
    """Lower the per-task row threshold so that small inputs exercise skew handling."""
    with settings(spark, {MIN_TASK_ROWS: "1"}):
        yield


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_data.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_data.tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward_data.write_tables(tmp_path_factory.mktemp("empty"), {})
