"""Shared fixtures for the Spark session and test warehouses."""

import os
from pathlib import Path

import pytest

from pricewright import get_session
from tests import odd_warehouse
from tests.support import LARGE_SCALE_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The executor loss tests inject failures far more often than they occur on a real cluster.
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the session time zone, so use one with a half-hour offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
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
def large_dir():
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    odd_warehouse.write(folder)
    return str(folder)


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_size(request):
    """Run a test on both the broadcast (small table) and shuffle (large table) code paths."""
    if request.param == "shuffled":
        request.getfixturevalue("as_if_huge")
