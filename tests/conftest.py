"""Shared fixtures: one local Spark session per test run, with its own scratch warehouse."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tillroll-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    from tillroll.session import local_session

    session = local_session(
        "local[4]", 4, warehouse=os.path.join(scratch, "warehouse"), checkpoint=os.path.join(scratch, "checkpoints")
    )
    yield session
    session.stop()
