"""Shared fixtures: one local Spark session for the whole run, UTC everywhere,
and the folder of test tables from TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from tidemark.session import build_session
    session = build_session("local[*]", app_name="tidemark-tests", extra={
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    # Tests name their own checkpoint folder; a cluster names a shared one.
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def log_dir(request, data_root) -> str:
    """The small tables and their copy with NULLs, repeated rows and keys."""
    return os.path.join(data_root, request.param)
