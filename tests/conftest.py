import os
from pathlib import Path

import pytest

from tests.awkward_tables import EdgeCaseTables
from tests.builders import Feed
from tillstream.schemas import TABLE_SCHEMAS
from tillstream.session import build_session
from tillstream.sinks.streams import AVAILABLE_NOW, StreamRun

# Reduce per-job overhead, which dominates the runtime of the suite's hundreds of small jobs.
TEST_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.01", help="the subfolder of TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("tillstream-tests", "local[*]", conf | TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    return str(
        Path(os.environ["TEST_DATA_DIR"], request.config.getoption("scale", "sf0.01"))
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("awkward")
    EdgeCaseTables(seed=1).write(tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("empty")
    for table in TABLE_SCHEMAS:
        Feed(spark, tables_dir, table).add([])
    return str(tables_dir)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def tables(request) -> str:
    """Parametrize a test over the standard and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable auto broadcast joins and AQE partition coalescing to exercise large-input plans."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def run(tmp_path) -> StreamRun:
    return StreamRun(str(tmp_path / "checkpoint"), AVAILABLE_NOW)
