"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from spyhop.scale.joins import MAX_BROADCAST_ROWS_SETTING
from spyhop.scale.skew import MAX_GROUP_ROWS_SETTING
from spyhop.session import build_session
from tests.builders import settings, write_tables


@pytest.fixture(scope="session")
def spark():
    """Yield a Spark session in a DST time zone, since results must be time zone independent."""
    session = build_session(
        "spyhop-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Return the path to a sample dataset large enough to evaluate models and estimates."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def warehouse(tmp_path) -> str:
    """Return the path to a warehouse directory that does not exist yet."""
    return str(tmp_path / "warehouse")


@pytest.fixture
def as_if_large(spark):
    """Force the large-data code paths: treat small groups as hot keys and disable broadcast joins."""
    overrides = {
        MAX_GROUP_ROWS_SETTING: "3",
        MAX_BROADCAST_ROWS_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request):
    """Parametrize a test over the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def many_tasks(spark, as_if_large):
    """Yield a fixed shuffle partition count, with AQE disabled to prevent coalescing or splitting."""
    num_partitions = 16
    overrides = {
        MAX_GROUP_ROWS_SETTING: "100",
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, overrides):
        yield num_partitions
