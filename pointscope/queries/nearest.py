"""Queries for nearest-neighbor joins and the scores derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointscope.operators import coverage, scores
from pointscope.operators.centers import nearest_center
from pointscope.operators.consolidation import consolidate_sites
from pointscope.operators.nearest import nearest_neighbors
from pointscope.queries import sql
from pointscope.queries.common import D, M
from pointscope.sources.tables import load_points, read_valid

NEIGHBORS = 5
ISOLATION_NEIGHBOR, MOST_ISOLATED = 20, 100


def _with_kth_distance_sql(k: int) -> str:
    kth_distance_expr = f"min({sql.dist()}, {k + 1})[{k + 1}] AS kth"
    return f"""(
    WITH nearby AS (SELECT a.x, a.y, {kth_distance_expr}
                    FROM {sql.POSITIONS} a JOIN {sql.POINTS} b ON {sql.within_distance(20)} GROUP BY ALL),
         anywhere AS (SELECT a.x, a.y, {kth_distance_expr}
                      FROM nearby a, {sql.POINTS} b WHERE a.kth IS NULL GROUP BY ALL)
    SELECT * FROM {sql.POINTS}
    JOIN (FROM nearby WHERE kth IS NOT NULL UNION ALL FROM anywhere) USING (x, y))"""


def critical_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smallest radius at which each point is an inlier."""
    return scores.critical_radius(load_points(spark, data_dir), M).drop("x", "y")


CRITICAL_RADIUS_SQL = (
    f"SELECT point_id, kth AS critical_radius FROM {_with_kth_distance_sql(M)}"
)


def knn_distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 points that are farthest from their 20th nearest neighbor."""
    points = load_points(spark, data_dir)
    return scores.knn_distance_outliers(points, ISOLATION_NEIGHBOR, MOST_ISOLATED)


KNN_DISTANCE_OUTLIERS_SQL = f"""
SELECT row_number() OVER (ORDER BY kth DESC, point_id)::INT AS outlier_rank,
       point_id, x, y, kth AS score
FROM {_with_kth_distance_sql(ISOLATION_NEIGHBOR)} WHERE kth IS NOT NULL
QUALIFY outlier_rank <= {MOST_ISOLATED}"""


def local_outlier_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local outlier factor (LOF) of each distinct position."""
    return scores.local_outlier_factor(load_points(spark, data_dir), NEIGHBORS)


LOCAL_OUTLIER_FACTOR_SQL = f"""
WITH spots AS {sql.POSITIONS},
     reaches AS (
        SELECT a.point_id, a.x, a.y, min({sql.dist()}, {NEIGHBORS + 1})[{NEIGHBORS + 1}] AS k_dist
        FROM spots a, spots b GROUP BY ALL),
     edges AS (
        SELECT a.point_id, b.point_id AS other, greatest({sql.dist()}, b.k_dist, 1e-9) AS reach
        FROM reaches a JOIN reaches b ON {sql.within_distance("a.k_dist")} AND a.point_id != b.point_id
        QUALIFY row_number() OVER (PARTITION BY a.point_id ORDER BY {sql.dist()}, b.point_id)
                <= {NEIGHBORS}),
     densities AS (SELECT point_id AS other, 1 / avg(reach) AS density FROM edges GROUP BY point_id)
SELECT point_id, k_dist, avg(density) * avg(reach) AS lof
FROM reaches LEFT JOIN edges USING (point_id) LEFT JOIN densities USING (other) GROUP BY ALL"""


def outlier_nearest_inlier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlier's nearest inlier and the distance to it."""
    return scores.nearest_inliers(load_points(spark, data_dir), D, M)


OUTLIER_NEAREST_INLIER_SQL = f"""
WITH counted AS {sql.with_neighbors(sql.POINTS, D)}
SELECT point_id, best.id AS inlier_id, best.dist
FROM (SELECT a.point_id, min({{dist: {sql.dist()}, id: b.point_id}}) AS best
      FROM counted a LEFT JOIN (SELECT * FROM counted WHERE neighbors > {M}) b ON true
      WHERE a.neighbors <= {M} GROUP BY ALL)"""


def probe_nearest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five stored points nearest to each probe point."""
    probes = read_valid(spark, data_dir, "probe_points")
    neighbors = nearest_neighbors(probes, load_points(spark, data_dir), NEIGHBORS)
    return neighbors.selectExpr(
        "probe_id", "neighbor_rank", "neighbor_id AS point_id", "dist"
    )


PROBE_NEAREST_POINTS_SQL = f"""
WITH reaches AS (
    SELECT probe_id, a.x, a.y, list_max(min({sql.dist()}, {NEIGHBORS})) AS reach
    FROM {sql.PROBES} a, {sql.POINTS} b GROUP BY ALL)
SELECT probe_id,
       row_number() OVER (PARTITION BY probe_id ORDER BY {sql.dist()}, point_id)::INT
           AS neighbor_rank,
       point_id, {sql.dist()} AS dist
FROM reaches a JOIN {sql.POINTS} b ON {sql.within_distance("a.reach")}
QUALIFY neighbor_rank <= {NEIGHBORS}"""


def nearest_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's nearest site. Supports any number of sites."""
    points = load_points(spark, data_dir)
    sites = read_valid(spark, data_dir, "sites")
    return nearest_center(points, sites, "site_id", keep_unassigned=True).drop("x", "y")


NEAREST_SITE_SQL = f"""
SELECT point_id, best.id AS site_id, best.dist
FROM (SELECT point_id, min({{dist: {sql.dist()}, id: site_id}}) AS best
      FROM {sql.POINTS} a LEFT JOIN (SELECT * FROM sites WHERE {sql.VALID_POINT_FILTER}) b ON true
      GROUP BY ALL)"""


def site_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points each site covers, both in total and exclusively."""
    points = load_points(spark, data_dir)
    sites = read_valid(spark, data_dir, "sites")
    return coverage.site_coverage(sites, points)


SITE_COVERAGE_SQL = f"""
WITH active AS (SELECT * FROM sites WHERE {sql.VALID_POINT_FILTER} AND reach BETWEEN 0 AND 1e9),
     covers AS (SELECT site_id, count(*) OVER (PARTITION BY point_id) AS n_sites
                FROM active a JOIN {sql.POINTS} b ON {sql.within_distance("a.reach")})
SELECT site_id, count(n_sites) AS n_covered, count(*) FILTER (n_sites = 1) AS n_only
FROM active LEFT JOIN covers USING (site_id) GROUP BY ALL"""


def site_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the sites to keep, busiest first, and those that can close without losing coverage."""
    return consolidate_sites(
        read_valid(spark, data_dir, "sites"), load_points(spark, data_dir)
    )
