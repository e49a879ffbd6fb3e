"""Shared fixtures: one local Spark session and the test data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR; the
small copy with extra NULLs, repeated rows and repeated keys is its ``odd``
sibling.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tests.golden import golden_raw


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .appName("gridshare-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    # Tests own their checkpoint folder; a cluster session names its own.
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gridshare-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """A small copy of the tables with extra NULLs, repeated rows and keys."""
    inside = os.path.join(data_root(), "odd")
    if os.path.isdir(inside):
        return inside
    return os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")


@pytest.fixture()
def workdir(tmp_path) -> str:
    return str(tmp_path)


@pytest.fixture(scope="session")
def raw(spark):
    return golden_raw(spark)
