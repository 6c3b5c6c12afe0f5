import os
from pathlib import Path

import pytest

from playlake.operators.skew import MAX_GROUP_ROWS_SETTING
from playlake.session import get_session
from playlake.sources.lake import Lake
from tests import odd_tables
from tests.helpers import write_tables

REPO_ROOT = Path(__file__).resolve().parents[1]


@pytest.fixture(scope="session")
def session():
    spark = get_session(
        "tests",
        {
            # Retry each failed task once, to mimic a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            # A large, fractional-hour UTC offset: results must not depend on the time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.executorEnv.PYTHONPATH": str(REPO_ROOT),
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@pytest.fixture
def spark(session):
    """Return an isolated session so that settings and temp views do not leak between tests."""
    return session.newSession()


@pytest.fixture
def crowd(spark):
    """Return a function that sets the row count above which a group is treated as skewed."""
    return lambda max_rows: spark.conf.set(MAX_GROUP_ROWS_SETTING, str(max_rows))


@pytest.fixture
def lake(tmp_path):
    return Lake(str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def tiny_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
