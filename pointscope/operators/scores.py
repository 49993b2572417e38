"""Outlier scores based on nearest neighbors, which do not require a radius."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pointscope.arguments import validate_count
from pointscope.functions.geometry import operand
from pointscope.kernels.batches import append_columns
from pointscope.operators.nearest import NeighborIndex
from pointscope.operators.outliers import split_outliers
from pointscope.operators.points import distinct_points
from pointscope.plans import skew
from pointscope.plans.frames import (
    aggregate,
    prefix_other_columns,
    with_sql_columns,
    union_all,
)
from pointscope.plans.lineage import materialize
from pointscope.plans.skew import salted_join, top_n_overall

# Keeps local densities finite where distances round to zero.
MIN_REACHABILITY_DISTANCE = 1e-9

LOF_COLUMNS = ("k_dist", "density", "lof")


def kth_distance(points: DataFrame, k: int, output_column: str) -> DataFrame:
    """Return ``distinct_points`` with the distance to the ``k``-th nearest other point.

    The distance is null if there are fewer than ``k`` other points.
    """
    validate_count("k", k)
    index = NeighborIndex(distinct_points(points), k + 1, points)
    return index.search_targets(f"get(nearest, {k}).dist").withColumnRenamed(
        "nearest", output_column
    )


def critical_radius(points: DataFrame, m: int) -> DataFrame:
    """Add ``critical_radius``: the point is an outlier for any smaller ``d``, or always if null."""
    radii = kth_distance(points, m, "critical_radius").drop("point_id", "copies")
    return salted_join(points, radii, ["x", "y"])


def knn_distance_outliers(points: DataFrame, k: int, top: int) -> DataFrame:
    """Return the ``top`` points by ``k``-th neighbor distance, with ``outlier_rank, score``."""
    validate_count("top", top)
    order_by = "score DESC, point_id"
    scored = kth_distance(points, k, "score").where("score IS NOT NULL")
    # A position ranks no lower than any point at it, so the top positions contain the top points.
    top_positions = top_n_overall(scored, order_by, top, "_place").select(
        "x", "y", "score"
    )
    return top_n_overall(
        points.join(top_positions, ["x", "y"]), order_by, top, "outlier_rank"
    ).select("outlier_rank", *points.columns, "score")


def _score_region(knn_results: pa.Table, k: int) -> pa.Table:
    """Add the ``LOF_COLUMNS``, which are null wherever they depend on another region."""
    knn_results = knn_results.sort_by("point_id")
    point_ids = knn_results["point_id"].to_numpy()
    k_dist = density = lof = np.full(len(point_ids), np.nan)
    if len(point_ids) > k:
        neighbors = knn_results["nearest"].combine_chunks().flatten()
        dist, neighbor_ids = (
            field.to_numpy().reshape(-1, k + 1) for field in neighbors.flatten()
        )
        non_self_indices = np.argsort(
            neighbor_ids == point_ids[:, None], axis=1, kind="stable"
        )[:, :k]
        dist, neighbor_ids = (
            np.take_along_axis(values, non_self_indices, 1)
            for values in (dist, neighbor_ids)
        )
        neighbor_indices = np.searchsorted(point_ids, neighbor_ids)

        # Mark unfinished cross-region searches with NaN, which propagates to all derived values.
        is_cross_region = (
            knn_results["_abroad"].combine_chunks().value_lengths().to_numpy() > 0
        )
        dist[is_cross_region] = np.nan
        k_dist = dist[:, -1]
        mean_reach_dist = (
            np.maximum(dist, k_dist[neighbor_indices])
            .clip(MIN_REACHABILITY_DISTANCE)
            .mean(1)
        )
        density = 1 / mean_reach_dist
        lof = density[neighbor_indices].mean(1) * mean_reach_dist
    scores = (pa.array(values, from_pandas=True) for values in (k_dist, density, lof))
    return append_columns(knn_results, **dict(zip(LOF_COLUMNS, scores)))


def _score_across_regions(
    knn_results: DataFrame, resolved: DataFrame, k: int
) -> DataFrame:
    """Compute LOF with joins for the positions that could not be scored within their region.

    Every neighbor in ``nearest`` must be in ``knn_results`` or already scored in ``resolved``.
    """
    knn_results = materialize(
        with_sql_columns(knn_results, k_dist=f"get(nearest, {k - 1}).dist")
    )
    explode_neighbors_sql = "inline_outer(nearest) AS (dist, other_point_id)"
    edges = knn_results.selectExpr("point_id", "k_dist", explode_neighbors_sql)

    def aggregate_neighbors(
        values: DataFrame, value_column: str, **aggregations: str
    ) -> DataFrame:
        lookup = union_all(
            df.select("point_id", value_column) for df in (values, resolved)
        )
        joined = edges.join(prefix_other_columns(lookup), "other_point_id", "left")
        return aggregate(joined, ["point_id", "k_dist"], **aggregations)

    mean_reach_dist = (
        f"avg(greatest(dist, other_k_dist, {operand(MIN_REACHABILITY_DISTANCE)}))"
    )
    reach_distances = materialize(
        aggregate_neighbors(knn_results, "k_dist", reach=mean_reach_dist)
    )
    densities = with_sql_columns(reach_distances, density="1 / reach")
    neighbor_densities = aggregate_neighbors(
        densities, "density", around="avg(other_density)"
    ).drop("k_dist")
    return reach_distances.join(neighbor_densities, "point_id").selectExpr(
        "point_id", "k_dist", "IF(k_dist IS NULL, NULL, around * reach) AS lof"
    )


def local_outlier_factor(points: DataFrame, k: int) -> DataFrame:
    """Return ``point_id, k_dist, lof`` for each distinct position (Breunig et al., 2000).

    A factor well above 1 means a position has a lower local density than its ``k`` nearest
    neighbors. Both values are null if there are fewer than ``k`` other positions. Each region is
    searched and scored in the same task; neighbor lists are materialized and joined only for
    positions near another region.
    """
    validate_count("k", k, minimum=1)
    index = NeighborIndex(
        with_sql_columns(distinct_points(points), copies="1"), k + 1, points
    )
    score_fields = (f"{name} DOUBLE" for name in LOF_COLUMNS)
    scored = index.search_at_home(lambda table: _score_region(table, k), *score_fields)
    unresolved_only_columns = {
        c: f"IF(lof IS NULL, {c}, NULL)" for c in ("x", "y", "nearest", "_reach")
    }
    scored = materialize(with_sql_columns(scored, **unresolved_only_columns))

    resolved = scored.where("lof IS NOT NULL")
    unresolved = scored.where("lof IS NULL")
    exclude_self_sql = (
        f"slice(filter(nearest, hit -> hit.point_id != point_id), 1, {k})"
    )
    knn_results = index.finish(
        unresolved.drop(*LOF_COLUMNS), ["point_id", "x", "y"], exclude_self_sql
    )
    return _score_across_regions(knn_results.drop("x", "y"), resolved, k).union(
        resolved.select("point_id", "k_dist", "lof")
    )


def nearest_inliers(points: DataFrame, d: float, m: int) -> DataFrame:
    """Return the nearest inlier to each exact outlier: ``point_id, inlier_id, dist``.

    ``inlier_id`` and ``dist`` are null if there are no inliers.
    """
    outliers, inliers = split_outliers(points.select("point_id", "x", "y"), d, m)
    # Region planning scans its input twice, so use a materialized sample instead of all points.
    sample = materialize(skew.sample_for_load_estimate(points.select("x", "y")))
    knn_results = NeighborIndex(
        distinct_points(inliers), 1, sample, skew.LOAD_SAMPLE
    ).search(outliers)
    return knn_results.selectExpr(
        "point_id",
        "get(nearest, 0).point_id AS inlier_id",
        "get(nearest, 0).dist AS dist",
    )
