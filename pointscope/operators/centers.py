"""Assign points to given centers and compute metrics for the resulting clusters."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointscope.kernels.batches import get_coordinates, append_columns
from pointscope.kernels.kdtree import MAX_SCANNED_POINTS, make_nearest_center_finder
from pointscope.operators.nearest import NeighborIndex
from pointscope.operators.points import distinct_points
from pointscope.plans.frames import (
    aggregate,
    cogroup,
    with_sql_columns,
    extend_schema,
    union_all,
)
from pointscope.plans.sizing import collect_if_small, repartition_small_input
from pointscope.plans.skew import salt_hot_keys

# Maximum number of centers to broadcast. Larger sets are joined by region instead.
MAX_BROADCAST_CENTERS = 100_000

# Approximate number of points per salted chunk when each group has its own centers.
GROUP_POINTS = 100_000


def _assign_by_broadcast(
    points: DataFrame, centers: pa.Table, result_type: str
) -> DataFrame:
    centers = centers.sort_by("_key")
    keys = centers["_key"].combine_chunks()
    find_nearest = make_nearest_center_finder(*get_coordinates(centers))

    @F.arrow_udf(result_type)
    def nearest(x: pa.Array, y: pa.Array) -> pa.Array:
        index, dist = find_nearest(x.to_numpy(), y.to_numpy())
        return pa.StructArray.from_arrays([dist, keys.take(index)], ["dist", "key"])

    if len(keys) > MAX_SCANNED_POINTS:
        points = repartition_small_input(points)
    # Mark the UDF nondeterministic so that downstream filters do not evaluate it a second time.
    return points.withColumn("_hit", nearest.asNondeterministic()("x", "y"))


def _assign_by_region(
    points: DataFrame, centers: DataFrame, result_type: str
) -> DataFrame:
    distinct_centers = distinct_points(centers.withColumnRenamed("_key", "point_id"))
    # Alias the pass-through columns to avoid name collisions with the search's own columns.
    aliases = (
        c if c in ("x", "y") else f"_carried{n}" for n, c in enumerate(points.columns)
    )
    nearest_sql = f"CAST(nearest[0] AS {result_type})"
    assigned = NeighborIndex(distinct_centers, 1, centers).search(
        points.toDF(*aliases), nearest_sql
    )
    return assigned.toDF(*points.columns, "_hit")


def nearest_center(
    points: DataFrame,
    centers: DataFrame,
    key: str = "center_rank",
    keep_unassigned: bool = False,
) -> DataFrame:
    """Add the nearest center's integer ``key`` and its ``dist``, breaking ties by lowest key.

    If the centers are small enough to broadcast, this is a map-only operation with no shuffle. If
    there are no centers, the result is empty, or has null assignments if ``keep_unassigned`` is set.
    """
    result_type = (
        f"STRUCT<dist: DOUBLE, key: {centers.schema[key].dataType.simpleString()}>"
    )
    centers = centers.selectExpr(f"`{key}` AS _key", "x", "y")
    local_centers = collect_if_small(centers, MAX_BROADCAST_CENTERS)
    if local_centers is None:
        assigned = _assign_by_region(points, centers, result_type)
    elif local_centers.num_rows:
        assigned = _assign_by_broadcast(points, local_centers, result_type)
    else:
        assigned = with_sql_columns(points, _hit=f"CAST(NULL AS {result_type})").filter(
            F.lit(keep_unassigned)
        )
    return with_sql_columns(assigned, **{key: "_hit.key"}, dist="_hit.dist").drop(
        "_hit"
    )


def clustering_radius(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Return one row with ``radius``, the maximum nearest-center distance (null if an input is empty)."""
    return aggregate(
        nearest_center(points.select("x", "y"), centers), [], radius="max(dist)"
    )


def farthest_point(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Return the point farthest from its nearest center, with that distance as ``dist``."""
    assigned = nearest_center(points, centers).drop("center_rank")
    return assigned.orderBy(F.desc("dist"), "point_id").limit(1)


def _farthest_per_batch(points: DataFrame, centers: pa.Table) -> DataFrame:
    """Return each batch's farthest point from every center set, using a single scan."""
    center_sets = (
        centers.group_by("center_set")
        .aggregate([("x", "list"), ("y", "list")])
        .to_pylist()
    )
    finders = {
        s["center_set"]: make_nearest_center_finder(
            *np.array([s["x_list"], s["y_list"]])
        )
        for s in center_sets
    }

    def find_farthest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, find_nearest in finders.items():
                _, dist = find_nearest(*get_coordinates(batch))
                farthest = batch.filter(dist == dist.max()).sort_by("point_id")[:1]
                yield farthest.append_column("center_set", [name]).append_column(
                    "dist", [dist.max()]
                )

    return points.mapInArrow(
        find_farthest, extend_schema(points, "center_set STRING, dist DOUBLE")
    )


def compare_center_sets(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Return ``n_centers``, the clustering ``radius`` and the farthest point per ``center_set``."""
    points = points.select("point_id", "x", "y")
    set_sizes = aggregate(centers, ["center_set"], n_centers="count(*)")
    local_centers = collect_if_small(centers, MAX_BROADCAST_CENTERS)
    if local_centers is not None:
        candidates = _farthest_per_batch(repartition_small_input(points), local_centers)
    else:
        candidates = union_all(
            farthest_point(
                points, centers.filter(F.col("center_set") == name)
            ).withColumn("center_set", F.lit(name))
            for name, _ in set_sizes.toLocalIterator()
        )
    farthest = aggregate(
        candidates,
        ["center_set"],
        _worst="min_by(struct(dist AS radius, point_id, x, y), struct(-dist, point_id))",
    )
    return set_sizes.join(farthest, "center_set", "left").select(
        "center_set", "n_centers", "_worst.*"
    )


def clustering_radius_by(
    points: DataFrame, centers: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the clustering ``radius`` of each group, using only that group's centers."""
    points = points.select(*by, "x", "y")
    salted_points, salted_centers, keys = salt_hot_keys(
        points, centers, by, group_rows=GROUP_POINTS
    )

    def compute_max_distance(chunk: pa.Table, group_centers: pa.Table) -> pa.Table:
        _, dist = make_nearest_center_finder(*get_coordinates(group_centers))(
            *get_coordinates(chunk)
        )
        return append_columns(chunk[:1], dist=np.sort(dist)[-1:])

    chunk_maxima = cogroup(salted_points, salted_centers, keys).applyInArrow(
        compute_max_distance, extend_schema(salted_points, "dist DOUBLE")
    )
    return aggregate(chunk_maxima, by, radius="max(dist)")


def summarize_clusters(assigned: DataFrame) -> DataFrame:
    """Aggregate a ``nearest_center`` result into ``n_points, radius, mean_dist`` per center."""
    return aggregate(
        assigned,
        ["center_rank"],
        n_points="count(*)",
        radius="max(dist)",
        mean_dist="avg(dist)",
    )


def distance_quantiles(
    assigned: DataFrame, quantiles: Mapping[str, float], rank_error: float = 0.0005
) -> DataFrame:
    """Return ``n_points``, the named approximate quantiles of ``dist``, and ``radius`` per center."""
    probabilities = ", ".join(map(str, quantiles.values()))
    stats = aggregate(
        assigned,
        ["center_rank"],
        n_points="count(*)",
        _quantiles=f"percentile_approx(dist, array({probabilities}), {round(1 / rank_error)})",
        radius="max(dist)",
    )
    quantile_exprs = (
        f"_quantiles[{index}] AS {name}" for index, name in enumerate(quantiles)
    )
    return stats.selectExpr("center_rank", "n_points", *quantile_exprs, "radius")
