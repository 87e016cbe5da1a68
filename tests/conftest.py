"""Shared fixtures: one local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the test tables")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="statsync-test-checkpoints-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("statsync-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", checkpoints)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    """Folder of the sf0.01 tables."""
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_tables():
    """Small tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="statsync-test-")
