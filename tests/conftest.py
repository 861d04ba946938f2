"""Fixtures for a local Spark session and the datasets used to check each analysis against a reference implementation."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cellfade.operators.skew import GROUP_ROWS_SETTING
from tests.support.folders import Folder, write_corrupted_copy
from tests.support.sessions import settings

# Low enough that high-volume vehicles in the corrupted dataset are split across several tasks.
SMALL_GROUP_ROWS = 24


def pytest_addoption(parser):
    parser.addoption(
        "--folder",
        action="append",
        help="compare the analyses on this data folder instead",
    )


def pytest_generate_tests(metafunc):
    if "folder" in metafunc.fixturenames:
        metafunc.parametrize(
            "folder",
            metafunc.config.getoption("folder") or ["sample", "damaged"],
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC -Xmn400m")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root) -> Folder:
    return Folder(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample(data_root) -> Folder:
    return Folder(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root) -> Folder:
    return Folder(data_root / "sf0.1")


@pytest.fixture(scope="session")
def damaged(sample, tmp_path_factory) -> Folder:
    return write_corrupted_copy(sample, tmp_path_factory.mktemp("damaged"))


@pytest.fixture(scope="session")
def tiny_damaged(tiny, tmp_path_factory) -> Folder:
    return write_corrupted_copy(tiny, tmp_path_factory.mktemp("tiny_damaged"))


@pytest.fixture
def folder(request, spark):
    """Yield the dataset under test. The corrupted one also uses skew splitting, tiny Arrow batches and a large UTC offset."""
    if request.param == "damaged":
        stress_config = {
            GROUP_ROWS_SETTING: SMALL_GROUP_ROWS,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
        with settings(spark, stress_config):
            yield request.getfixturevalue("damaged")
    elif request.param == "sample":
        yield request.getfixturevalue("sample")
    else:
        yield Folder(Path(request.param))
