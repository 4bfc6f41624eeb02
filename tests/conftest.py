"""Shared fixtures: the Spark session and the datasets that every job is tested against."""

import os
from pathlib import Path

import pytest

from pagestrata.session import session_builder
from tests import odd_rows
from tests.support import Tables

SYNTHETIC_TABLES = {
    "awkward": odd_rows.EDGE_CASE_TABLES,
    "alike": odd_rows.IDENTICAL_FEATURE_TABLES,
    "empty": odd_rows.EMPTY_TABLES,
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="run the jobs on this set only: awkward, alike, empty or a folder under TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("tables", None) or [
            "sf0.01",
            *SYNTHETIC_TABLES,
        ]
        metafunc.parametrize("tables", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "4g",
        # On tables this small, the optimizing JIT compiler costs more time than it saves, as do
        # the subprocesses that Hadoop spawns for every local file and checksum.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
        "-XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=vfork",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.maxMetadataStringLength": "10000",
        "spark.ui.showConsoleProgress": "false",
        # Daylight saving and a half-hour offset expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = session_builder().master("local[4]").config(map=spark_conf).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(request, tmp_path_factory) -> Tables:
    if request.param in SYNTHETIC_TABLES:
        return Tables.create(
            tmp_path_factory.mktemp(request.param), **SYNTHETIC_TABLES[request.param]
        )
    return Tables(Path(os.environ["TEST_DATA_DIR"], request.param))


@pytest.fixture(scope="session")
def small() -> Tables:
    return Tables(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> Tables:
    return Tables.create(tmp_path_factory.mktemp("odd"), **odd_rows.EDGE_CASE_TABLES)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")
