"""Shared fixtures: one local Spark session and the test tables' folders."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from playmart.session import build_session


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="playmart-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def sf_odd() -> str:
    return str(data_root() / "odd")
