"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from screenwright.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "screenwright-tests", shuffle_partitions=8,
                            state_dir=tempfile.mkdtemp(prefix="screenwright-state-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return scale_dir("odd")


@pytest.fixture()
def workdir(tmp_path):
    return str(tmp_path)
