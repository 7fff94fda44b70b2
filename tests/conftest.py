import os
from pathlib import Path

import pytest

from reviewloom.session import build_session
from reviewloom.sources.dataset import Dataset
from reviewloom.sources.storage import OutputFolder
from tests.odd_tables import EDGE_CASE_TABLES
from tests.random_tables import RANDOM_TABLES
from tests.support import TINY_LIMITS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Return a session with size thresholds low enough that the test tables trigger the large-data plans.

    It also uses a non-default time zone, which must not affect any result.
    """
    session = spark.newSession()
    for key, value in TINY_LIMITS.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    return session


def get_sample_dir(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables {name}.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def random_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("random"), RANDOM_TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(EDGE_CASE_TABLES, [])
    )


@pytest.fixture(scope="session")
def odd(spark, odd_dir):
    return Dataset(spark, odd_dir)


@pytest.fixture(scope="session")
def medium(spark, medium_dir):
    return Dataset(spark, medium_dir)


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "output"))
