"""Shared fixtures: one local Spark session, the test-table folders, a DuckDB twin."""

from __future__ import annotations

import tempfile

import pytest

from ripple.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="ripple-tests",
        shuffle_partitions=4,
        checkpoint_dir=tempfile.mkdtemp(prefix="ripple-test-ckpt-"),
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="ripple-test-out-")


