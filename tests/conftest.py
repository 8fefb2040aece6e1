"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from aularisk.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="aularisk-tests", shuffle_partitions=8,
                      checkpoint_dir=tempfile.mkdtemp(prefix="aularisk-test-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s
