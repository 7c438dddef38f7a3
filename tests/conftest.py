"""Shared fixtures: one local Spark session and the folder of sample tables.

The sample tables live in the folder named by TEST_DATA_DIR, which holds one
sub-folder per size (sf0.001, sf0.01, sf0.1) and may hold an ``odd`` folder of
tables with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def sample(size: str) -> str:
    return os.path.join(data_dir(), size)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="retail-lake-tests-")
    session = (SparkSession.builder.master("local[8]")
               .appName("retail-lake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.driver.memory", "8g")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    return sample("sf0.001")


@pytest.fixture(scope="session")
def mid_root():
    return sample("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    path = sample("odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir().rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd sample tables")
    return path
