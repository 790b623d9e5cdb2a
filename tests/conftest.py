"""Shared fixtures: one local Spark session and the test table folders.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets is taken from TEST_DATA_DIR.
"""

from __future__ import annotations

import os

import pytest

from orderlens.session import build_session
from table_folders import DATA_ROOT


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", "orderlens-tests", {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(DATA_ROOT, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(DATA_ROOT, "sf0.01")
