import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from plumecast.session import build_session
from plumecast.storage import Folder
from tests import odd_rows
from tests.building import network, to_readings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
    }
    session = build_session(4, conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def samples_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples_root: str) -> str:
    """Sample data directory with about 60,000 readings from 30 stations, plus all related tables."""
    return os.path.join(samples_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Data directory with small tables covering edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.build_tables())


@pytest.fixture(scope="session")
def network_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Data directory with one reading per day and station, generated by `building.network`."""
    return write_tables(
        tmp_path_factory.mktemp("network"), readings=to_readings(network())
    )
