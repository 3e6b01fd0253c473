"""Shared fixtures: one local Spark session and the folder of generated test archives."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="flightwx-tests-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1 archives (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


RAW = "file_name string, line_no bigint, ttime string, content string"


def raw_lines(spark, rows):
    """A raw archive table from (file_name, line_no, ttime, content) tuples."""
    return spark.createDataFrame(rows, RAW)
