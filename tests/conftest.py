"""Shared fixtures: one local Spark session and the raw-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from salesmart.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app="salesmart-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    if session.sparkContext.getCheckpointDir() is None and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root.rstrip('/')}/sf0.001"


@pytest.fixture(scope="session")
def mid_dir(data_root) -> str:
    return f"{data_root.rstrip('/')}/sf0.01"


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="salesmart-test-")
