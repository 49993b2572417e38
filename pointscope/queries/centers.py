"""Queries that evaluate and refine existing sets of centers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointscope.operators import centers, refinement, silhouette
from pointscope.operators.traversal import extend_centers
from pointscope.queries import sql
from pointscope.sources.tables import load_centers, load_points, read_valid

ADDED_CENTERS = 8
AVERAGING_STEPS = 10

_ASSIGNED_SQL = sql.nearest_center_assignments(sql.POINTS, sql.centers("regional"))


def _load_points_and_centers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_points(spark, data_dir), load_centers(spark, data_dir, "regional")


def nearest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to its nearest regional center."""
    return centers.nearest_center(*_load_points_and_centers(spark, data_dir)).drop(
        "x", "y"
    )


NEAREST_CENTER_SQL = f"SELECT point_id, center_rank, dist FROM {_ASSIGNED_SQL}"


def farthest_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point farthest from its nearest regional center."""
    return centers.farthest_point(*_load_points_and_centers(spark, data_dir))


FARTHEST_POINT_SQL = f"""
SELECT point_id, x, y, dist FROM {_ASSIGNED_SQL} ORDER BY dist DESC, point_id LIMIT 1"""


def clustering_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the covering radius and farthest point for each candidate set of centers."""
    candidates = read_valid(spark, data_dir, "centers")
    return centers.compare_center_sets(load_points(spark, data_dir), candidates)


CLUSTERING_RADIUS_SQL = f"""
WITH usable AS (SELECT * FROM centers WHERE {sql.VALID_POINT_FILTER})
SELECT * FROM (SELECT center_set, count(*) AS n_centers FROM usable GROUP BY ALL)
LEFT JOIN (
    SELECT center_set, min({sql.dist()}) AS radius, point_id, a.x, a.y
    FROM {sql.POINTS} a, usable b GROUP BY center_set, point_id, a.x, a.y
    QUALIFY row_number() OVER (PARTITION BY center_set ORDER BY radius DESC, point_id) = 1
) USING (center_set)"""


def kcenter_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select additional centers for the coarse set by farthest-first traversal."""
    points = load_points(spark, data_dir)
    initial_centers = load_centers(spark, data_dir, "coarse")
    new_centers = extend_centers(points, initial_centers, ADDED_CENTERS)
    return new_centers.selectExpr("center_rank AS step", "point_id", "x", "y", "dist")


KCENTER_EXTEND_SQL = f"""
WITH served AS {sql.nearest_center_assignments(sql.POINTS, sql.centers("coarse"))}
SELECT center_rank AS step, point_id, x, y, dist
FROM {sql.farthest_first_traversal("served", f"step <= {ADDED_CENTERS}", gap="dist")}"""


def kmeans_refinement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the regional centers with k-means (Lloyd) iterations."""
    return refinement.refine_with_kmeans(
        *_load_points_and_centers(spark, data_dir), AVERAGING_STEPS
    )


_AVERAGING_STEPS_SQL = "".join(f""", step{n + 1} AS MATERIALIZED (
        SELECT center_rank, coalesce(avg(p.x), c.x) AS x, coalesce(avg(p.y), c.y) AS y
        FROM step{n} c LEFT JOIN {sql.nearest_center_assignments(sql.POINTS, f"step{n}")} p USING (center_rank)
        GROUP BY center_rank, c.x, c.y)""" for n in range(AVERAGING_STEPS))
KMEANS_REFINEMENT_SQL = f"""
WITH step0 AS {sql.centers("regional")} {_AVERAGING_STEPS_SQL},
     final AS (FROM step{AVERAGING_STEPS})
SELECT center_rank, c.x, c.y, count(dist) AS n_points, coalesce(sum(dist * dist), 0) AS sum_squares
FROM final c LEFT JOIN {sql.nearest_center_assignments(sql.POINTS, "final")} p USING (center_rank) GROUP BY ALL"""


def cluster_enclosing_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regional cluster's minimum enclosing circle and its original center's radius."""
    return refinement.enclosing_circles(*_load_points_and_centers(spark, data_dir))


def approx_center_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 distance to the center for each regional cluster."""
    assigned = nearest_center(spark, data_dir)
    return centers.distance_quantiles(assigned, {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score of each regional cluster."""
    return silhouette.cluster_silhouette(*_load_points_and_centers(spark, data_dir))
