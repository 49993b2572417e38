"""Shared fixtures: the Spark session and overrides that force large-input code paths."""

import os

import pytest
from pyspark.sql import SparkSession

from pointscope.operators import centers, neighbors, patches, regions
from pointscope.plans import sizing, skew
from pointscope.sources.store import Store
from tests.samples import PointSet, make_edge_case_points

SPARK_CONFIG = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A UTC+5:45 offset exposes any result that depends on the session time zone.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    # The remaining settings only reduce the overhead of running thousands of tiny jobs.
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.leafNodeDefaultParallelism": "2",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]").config(map=SPARK_CONFIG).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def other_layout(spark):
    """Return a session with different input and shuffle partitioning."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def bag() -> PointSet:
    return make_edge_case_points()


@pytest.fixture(scope="session")
def points(spark, bag):
    return bag.frame(spark)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def salting(monkeypatch):
    """Treat every input as large, and every key with more than 40 rows as a hot key."""
    monkeypatch.setattr(sizing, "SMALL_INPUT_BYTES", -1)
    monkeypatch.setattr(skew, "SLICE_ROWS", 20)
    monkeypatch.setattr(skew, "LOAD_SAMPLE", 1.0)
    monkeypatch.setattr(centers, "GROUP_POINTS", 20)


@pytest.fixture
def crowding(salting, monkeypatch):
    """Force salting, and treat tiles with more than 900 pairs as dense."""
    monkeypatch.setattr(neighbors, "CROWDED_PAIRS", 900)
    monkeypatch.setattr(neighbors, "CROWDED_SIDE", 3)
    monkeypatch.setattr(neighbors, "BOX_POSITIONS", 24)


@pytest.fixture(params=["roomy", "partly crowded"])
def small_patches(request, monkeypatch):
    """Partition the plane into many patches across tasks; dense patches fall back to joins."""
    monkeypatch.setattr(skew, "LOAD_SAMPLE", 1.0)
    monkeypatch.setattr(regions, "REGION_ROWS", 500)
    monkeypatch.setattr(patches, "PATCH_BITS", 3)
    if request.param == "partly crowded":
        monkeypatch.setattr(patches, "PATCH_POSITIONS", 60)
