"""Shared fixtures: one local Spark session and the folder of test tables.

The tables folder comes from the TEST_DATA_DIR environment variable; it holds
``sf0.001``, ``sf0.01`` and ``sf0.1`` sub-folders of parquet tables.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
# Python workers start outside this process and need the package, too.
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, *filter(None, [os.environ.get("PYTHONPATH")])])


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from fleetscope.session import configure

    session = (
        SparkSession.builder.master("local[4]")
        .appName("fleetscope-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetscope-test-"))
    configure(session)
    yield session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return data_dir("sf0.001")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="fleetscope-case-")
