"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB helper.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession



def _data_dir() -> str:
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        pytest.exit("TEST_DATA_DIR must name the folder holding the test data sets", returncode=2)
    return d


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return f"{data_dir}/odd"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    s = (
        SparkSession.builder.master("local[8]")
        .appName("mktlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", str(scratch / "warehouse"))
        .config("spark.mktlens.output.dir", str(scratch / "out"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    yield s
    s.stop()
