"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the environment variable
``TEST_DATA_DIR``; tests that need the tables are skipped when it is not set.
"""

from __future__ import annotations

import os

import pytest

from ledgerline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="ledgerline-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.skip("TEST_DATA_DIR is not set")
    return folder
