"""Shared fixtures: one local Spark session and the test-data folder.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from driftgrid.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "driftgrid-tests", **{"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
