"""Spatial partitioning into regions with roughly equal position counts, for per-task processing.

As in range partitioning, boundaries are computed from a sample, so dense areas get small regions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointscope.kernels.batches import get_coordinates
from pointscope.kernels.kdtree import KDTree
from pointscope.plans.frames import with_sql_columns

# Positions per region: as many as fit in a task's memory, or fewer to keep all cores busy.
REGION_ROWS = 200_000
MIN_REGION_ROWS = 4_000
SAMPLES_PER_REGION = 256

# Upper bounds on the size of the region index and the sample, regardless of table size.
MAX_REGIONS = 1 << 19
MAX_SAMPLES = 16 * MAX_REGIONS


def compute_task_count(points: DataFrame, n_rows: int) -> int:
    """Return the number of tasks for ``n_rows`` points, so that each task's rows fit in memory."""
    n_cores = points.sparkSession.sparkContext.defaultParallelism
    return max(n_rows // REGION_ROWS + 1, min(n_cores, n_rows // MIN_REGION_ROWS))


def plan_regions(points: DataFrame, share: float = 1.0) -> KDTree:
    """Build a k-d tree over a sample of the points. Its leaves are the regions.

    If ``points`` is itself a random sample, pass its sampling fraction as ``share`` to size the
    regions for the full table.
    """
    n_points = points.count()
    n_tasks = compute_task_count(points, round(n_points / share))
    n_regions = min(1 << (n_tasks - 1).bit_length(), MAX_REGIONS)
    n_samples = min(n_regions * SAMPLES_PER_REGION, MAX_SAMPLES)
    sampled_points = points.select("x", "y").sample(
        fraction=min(1.0, n_samples / max(n_points, 1)), seed=0
    )
    x, y = get_coordinates(sampled_points.toArrow())
    sample = np.unique(
        np.append(x + 1j * y, 0)
    )  # Deduplicate; the origin keeps it non-empty
    # Leaves hold one to two times the requested size, so target the middle of that range.
    regions = KDTree(
        sample.real, sample.imag, max(len(sample) * 2 // (3 * n_regions), 1)
    )
    regions.drop_points()
    return regions


def assign_regions(rows: DataFrame, regions: KDTree) -> DataFrame:
    """Add ``_region``, the region containing each row."""

    @F.arrow_udf("long")
    def locate_region(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array(regions.locate(x.to_numpy(), y.to_numpy()))

    # Mark the UDF nondeterministic so that filters inferred from joins do not evaluate it again.
    return rows.withColumn("_region", locate_region.asNondeterministic()("x", "y"))


def repartition_round_robin(
    rows: DataFrame, group_id_sql: str, n_tasks: int
) -> DataFrame:
    """Distribute numbered groups across tasks round-robin, adding the partition ID as ``_task``.

    Callers should include ``_task`` in their grouping keys. Hash partitioning so few, equally
    large groups would leave some tasks idle and overload others.
    """
    with_task_id = with_sql_columns(rows, _task=f"int(pmod({group_id_sql}, {n_tasks}))")
    return with_task_id.repartitionById(n_tasks, "_task")
