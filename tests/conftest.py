"""Shared fixtures: one local session with a private checkpoint folder, and
the folder of test tables named by TEST_DATA_DIR."""

from __future__ import annotations

import os
import sys
import tempfile
import time

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

# Timestamps come back as naive Python datetimes in the local zone; pin it.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from creditval.session import build_session

    scratch = tempfile.mkdtemp(prefix="creditval-tests-")
    session = build_session(
        "local[4]",
        app_name="creditval-tests",
        spark__sql__shuffle__partitions="8",
        spark__checkpoint__dir=f"{scratch}/checkpoints",
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
