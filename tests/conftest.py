import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from loanlens.operators.skew import HOT_ROWS_SETTING
from tests.books import EdgeCaseBook, write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.driver.memory": "4g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_cluster(spark: SparkSession) -> SparkSession:
    """Return a session that plans small tables like large ones, with auto-broadcast disabled and a low hot-key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(HOT_ROWS_SETTING, 40)
    return session


def sample_dir(name: str) -> str:
    """Return the directory of a sample dataset, or skip the test if TEST_DATA_DIR is not set."""
    return os.path.join(
        os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set"), name
    )


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to a sample loan book with a few hundred facilities."""
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a sample loan book large enough for model evaluation."""
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to a sample dataset large enough for training on rare events."""
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), EdgeCaseBook(seed=7).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})
