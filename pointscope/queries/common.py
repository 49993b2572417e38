"""Default parameters for the built-in queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from pointscope.plans.lineage import new_scratch_path
from pointscope.sources.store import Store

D = 10.0
M = 5
TOP_N = 10

# Radius for subsets of the data, such as a single day, which are sparser than the full dataset.
SLICE_D = 25.0

# Two-round k-center. Runs that derive their radius from it use more centers and a larger m.
NUM_CENTERS = 16
NUM_PARTS = 256
AUTO_K = 50
AUTO_M = 10

# Spark config key for the directory where queries store their tables and models.
STORE_CONFIG_KEY = "spark.pointscope.store"


def get_job_store(spark: SparkSession) -> Store:
    """Return the store set by ``STORE_CONFIG_KEY``, or a new temporary store if it is unset."""
    return Store(
        spark, spark.conf.get(STORE_CONFIG_KEY, None) or new_scratch_path(spark)
    )
