"""Shared pytest fixtures."""

import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from countyweave.jobs.refresh import refresh_warehouse
from tests import worked_example
from tests.support import assert_same_rows

# Tests run many small plans once each, so limiting the JVM to the C1 compiler is faster.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            f"{FAST_JIT_OPTIONS} -Dderby.system.home={spark_dir}",
        )
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.codegen.useIdInClassName", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a time zone far from UTC to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(spark_dir / "catalog"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(spark_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the generated tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory) -> str:
    """Write the worked example's raw tables and return their directory."""
    return worked_example.write_tables(tmp_path_factory.mktemp("example"))


@pytest.fixture(scope="session")
def refreshed(spark, example_dir, tmp_path_factory) -> str:
    """Build the worked example's warehouse and return its path."""
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    counts = refresh_warehouse(spark, example_dir, warehouse_dir)
    assert_same_rows(
        counts,
        [(name, row_count, 0) for name, row_count in worked_example.ROW_COUNTS.items()],
    )
    return warehouse_dir


@pytest.fixture
def loaded(refreshed, tmp_path) -> str:
    """Return the path to a copy of the example warehouse that a test may modify."""
    return str(shutil.copytree(refreshed, tmp_path / "warehouse"))


@pytest.fixture
def conf(spark):
    """Yield a function that overrides session settings for one test."""
    original_settings = {}

    def set_conf(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(conf):
    """Simulate a cluster on small data: disable partition coalescing and auto-broadcast, and shrink Arrow batches."""
    conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
    )
