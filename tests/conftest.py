"""Shared fixtures: one local Spark session and the test table folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from siteward.session import build_session


def data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "siteward-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture()
def work_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
