"""Shared pytest fixtures for the Spark session and test data directories."""

import os

import pytest

from dockside import session
from tests import odd_tables
from tests.support import SMALL_TASK_SETTINGS, settings, write_tables


@pytest.fixture(scope="session")
def spark():
    # Use an unusual UTC offset to expose any dependence on the session time zone.
    local_conf = {
        "spark.master": f"local[{os.environ.get('TEST_CPUS', '*')}]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return session.build_session("dockside tests", local_conf)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def largest_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.generate_tables())


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def tiny_tasks(spark):
    with settings(spark, SMALL_TASK_SETTINGS):
        yield


@pytest.fixture(params=["default limits", "tiny tasks"])
def any_limits(request):
    if request.param == "tiny tasks":
        request.getfixturevalue("tiny_tasks")
