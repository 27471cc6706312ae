"""Shared fixtures: one local Spark session and the sample table folders."""

from __future__ import annotations

import os

import pytest

from fundscope.session import checkpoint_dir, get_session


@pytest.fixture(scope="session")
def spark():
    session = get_session("fundscope-tests", master="local[4]",
                          conf={"spark.sql.shuffle.partitions": "8",
                                "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(session)
    yield session
    session.stop()


def data_root(scale: str) -> str:
    """Folder of one sample scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def mid_root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    return data_root("odd")
