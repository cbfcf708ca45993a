"""Fixtures for the corpus tests."""

import pytest

from signupsieve.llm.frames import BROADCAST_ROWS_CONF_KEY
from tests.support import CLUSTER_LIKE_CONF, session_settings

NO_BROADCAST_CONF = CLUSTER_LIKE_CONF | {BROADCAST_ROWS_CONF_KEY: "-1"}


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins for lookups and salt keys with only a few rows."""
    with session_settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture(params=[{}, NO_BROADCAST_CONF], ids=["broadcast", "salted"])
def either_join(spark, request):
    """Run a test once per lookup join strategy: broadcast and salted."""
    with session_settings(spark, request.param):
        yield
