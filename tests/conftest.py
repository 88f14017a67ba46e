"""Shared fixtures: one local session and the test-data folders."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from seqtab.session import local_session
    s = local_session(cores=4, shuffle_partitions=4, app_name="seqtab-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
