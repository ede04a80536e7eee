"""Shared fixtures: one local SparkSession and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from adpulse.session import build_session


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables (``sf0.01``, ``odd`` ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="adpulse-tests", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="adpulse-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
