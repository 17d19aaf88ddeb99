"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from shelfwatch.operators.ordered import CHUNK_ROWS_SETTING
from shelfwatch.runtime import build_session
from shelfwatch.sources.store import Store
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a small chunk size and a non-UTC time zone to expose time zone bugs."""
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            CHUNK_ROWS_SETTING: "7",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


def _sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.", returncode=4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def setting(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
