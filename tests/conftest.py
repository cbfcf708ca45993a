"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from signupsieve import build_session
from tests.support import CLUSTER_LIKE_CONF, session_settings
from tests.tables import generate_edge_case_tables, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A large, fractional UTC offset exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data():
    """A source folder with about five hundred registrations."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_data():
    """A source folder with about five thousand registrations."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def as_on_a_cluster(spark):
    """Make Spark use the query plans for large inputs on small test data."""
    with session_settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    """A source folder with nulls, duplicates, ties, malformed text and hot keys.

    Each table is split into three files.
    """
    return write_sources(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    """A source folder whose tables have no rows."""
    return write_sources(tmp_path_factory.mktemp("empty"))
