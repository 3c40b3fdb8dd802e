"""Shared fixtures: one local Spark session and access to the sample data."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parents[1]
if str(REPO) not in sys.path:
    sys.path.insert(0, str(REPO))


def data_root(scale: str) -> str:
    """Folder of one sample scale (``sf0.01``, ``odd`` ...) under ``TEST_DATA_DIR``."""
    base = os.environ["TEST_DATA_DIR"]
    return f"{base.rstrip('/')}/{scale}"


@pytest.fixture(scope="session")
def spark():
    from taxilake.session import build_session
    session = build_session("local[4]", shuffle_partitions=8, app_name="taxilake-tests")
    if session.sparkContext.getCheckpointDir() is None and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="taxilake-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_root("odd")


@pytest.fixture()
def scratch():
    """A fresh folder for files a test writes."""
    return tempfile.mkdtemp(prefix="taxilake-test-")
