"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR environment
variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding the sf* table folders", returncode=2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="orthoplane-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("orthoplane-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
