"""Shared fixtures: one local Spark session and the table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from larkspur.session import build_session


def data_root(scale: str) -> str:
    """Folder of one scale of the warehouse tables (``TEST_DATA_DIR`` must be set)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="larkspur-tests-", dir="/tmp")
    session = build_session(
        master="local[8]",
        app_name="larkspur-tests",
        shuffle_partitions=8,
        checkpoint_dir=scratch,
        extra_conf={"spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_root("odd")
