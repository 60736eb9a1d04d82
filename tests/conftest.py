"""Fixtures shared by all tests."""

import os

import pytest

from tests.messy import generate_messy_tables
from tests.support import write_tables
from vaultloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    """A small local session in a time zone with DST, which must not affect any result."""
    session = build_session(
        {
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.ui.retainedExecutions": "1",
            "spark.ui.liveUpdate.period": "0",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    """Path to the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Path to a sample dataset large enough for model training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory) -> str:
    """Path to small generated tables in which nearly every row collides with another."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=10)
    )
