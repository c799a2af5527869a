"""Shared Spark session and data folders for the tests.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01``
and ``sf0.1`` table folders.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="cohortflow-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("cohortflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{work}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return data_dir("sf0.01")
