"""Shared fixtures: one local SparkSession and the folder of landed test tables."""

from __future__ import annotations

import os
import tempfile

import pytest


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from bourse.session import local_session

    session = local_session(cores="*", shuffle_partitions=8,
                            checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> str:
    """A fresh folder for one test's tables."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
