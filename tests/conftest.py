"""Fixtures for the shared Spark session and the input table directories."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from chargesift.operators.skew import HOT_KEY_THRESHOLD_CONF
from chargesift.plans.stages import Stores
from chargesift.scratch import SHARED_DIR_CONF
from chargesift.session import build_session, session_settings
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        SHARED_DIR_CONF: str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # These settings only reduce the overhead of thousands of tiny jobs and files.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms4g",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    # Retry failed tasks once, as they would be retried on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of sample tables with ten thousand uploaded transactions."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small edge-case tables with ties, nulls, duplicates and boundary values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case table directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def hot_groups(spark):
    """Treat every key with more than five rows as hot, and keep AQE from coalescing its slices."""
    settings = {
        HOT_KEY_THRESHOLD_CONF: "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["ordinary groups", "hot groups"])
def either_group_size(request):
    """Run a test once with the default settings and once with :func:`hot_groups`."""
    if request.param == "hot groups":
        request.getfixturevalue("hot_groups")


@pytest.fixture
def distant_time_zone(spark):
    """Use a session time zone with a large, fractional-hour UTC offset."""
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Chatham"}):
        yield


@pytest.fixture
def stores(spark, tmp_path):
    return Stores.under(spark, str(tmp_path / "stores"))


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan, with untruncated paths, of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield plans
