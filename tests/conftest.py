"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from vigilmap.session import build_session


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="vigilmap-tests-")
    s = build_session("local[4]", 4, app_name="vigilmap-tests",
                      extra={"spark.checkpoint.dir": f"{work}/checkpoints",
                             "spark.sql.warehouse.dir": f"{work}/warehouse"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def tiny_folder() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def small_folder() -> str:
    return str(data_root() / "sf0.01")
