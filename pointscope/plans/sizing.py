"""Size-based decisions on collecting, broadcasting and repartitioning DataFrames."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointscope.plans.lineage import materialize

# Inputs below this size cannot overload a task, so a job to detect hot keys is not worthwhile.
SMALL_INPUT_BYTES = 8 << 20

# Minimum input size that justifies a separate task in a compute-heavy step.
HEAVY_TASK_BYTES = 256 << 10

# Row limit for broadcasting a table with a few numeric columns. Larger tables are shuffled.
MAX_BROADCAST_ROWS = 500_000


def _estimated_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_small(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is at most ``SMALL_INPUT_BYTES``. Triggers no job."""
    return _estimated_bytes(rows) <= SMALL_INPUT_BYTES


def collect_if_small(rows: DataFrame, limit: int) -> pa.Table | None:
    """Collect the rows as an Arrow table, or return None if there are more than ``limit``."""
    if not is_small(rows) and rows.count() > limit:
        return None
    head = rows.limit(limit + 1).toArrow()
    return head if head.num_rows <= limit else None


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count a narrow table, and mark it for broadcast if it has at most ``MAX_BROADCAST_ROWS``."""
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ensure_min_partitions(rows: DataFrame, min_partitions: int) -> DataFrame:
    """Repartition to ``min_partitions`` if the input has fewer; otherwise skip the shuffle."""
    if min_partitions > 1 and rows.rdd.getNumPartitions() < min_partitions:
        return rows.repartition(min_partitions)
    return rows


def repartition_small_input(
    rows: DataFrame, *keys: str, reused: bool = False
) -> DataFrame:
    """Repartition a small input, which Spark would read in one task, before a compute-heavy step.

    It is partitioned by the step's ``keys``, if any, and materialized if it is ``reused`` across
    passes. Large inputs are returned unchanged.
    """
    size_bytes = _estimated_bytes(rows)
    n_partitions = min(
        size_bytes // HEAVY_TASK_BYTES,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    if size_bytes > SMALL_INPUT_BYTES or n_partitions < 2:
        return rows
    repartitioned = rows.repartition(n_partitions, *keys)
    return materialize(repartitioned) if reused else repartitioned
