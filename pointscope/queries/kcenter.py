"""Queries for farthest-first k-center clustering and outlier detection at the resulting radius."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointscope.operators import kcenter, traversal
from pointscope.operators.budget import kcenter_with_budget
from pointscope.operators.centers import (
    clustering_radius,
    nearest_center,
    summarize_clusters,
)
from pointscope.operators.outliers import split_outliers
from pointscope.plans.frames import with_sql_columns
from pointscope.plans.lineage import materialize
from pointscope.plans.skew import salted_join
from pointscope.queries import sql
from pointscope.queries.common import AUTO_K, AUTO_M, NUM_PARTS, D, NUM_CENTERS, M
from pointscope.queries.points import PARTITION_POINTS_SQL
from pointscope.sources.tables import load_points, read_table

TRAVERSAL_K = 32
DATASET_K = 8
DIVISORS = [2, 4, 8, 16]
GROUP_COUNTS = [1, 16, 256, 4096]


def farthest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centers from a single traversal of all points, with the radius after each step."""
    return traversal.farthest_first(load_points(spark, data_dir), TRAVERSAL_K).drop(
        "dist"
    )


FARTHEST_FIRST_SQL = f"""
SELECT * EXCLUDE (dist) FROM {sql.farthest_first_traversal(sql.POINTS, f"step <= {TRAVERSAL_K}")}"""


def kcenter_target_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the centers needed to reduce the single-center radius by each factor in ``DIVISORS``."""
    return traversal.centers_needed(load_points(spark, data_dir), DIVISORS)


KCENTER_TARGET_RADIUS_SQL = f"""
WITH widest AS (SELECT radius AS r1 FROM {sql.farthest_first_traversal(sql.POINTS, "step <= 1")}),
     scaled AS (FROM {sql.POINTS}, widest)
SELECT divisor, r1 / divisor AS target, min(center_rank) AS n_centers, max(radius) AS radius
FROM {sql.farthest_first_traversal("scaled", f"c.gap > r1 / {max(DIVISORS)}", ["r1"])},
     unnest({DIVISORS}) u(divisor)
WHERE radius <= r1 / divisor GROUP BY ALL"""


def kcenter_coreset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted coreset made up of each partition's centers."""
    return kcenter.kcenter_coreset(load_points(spark, data_dir), NUM_CENTERS, NUM_PARTS)


KCENTER_CORESET_SQL = f"""
WITH split AS ({PARTITION_POINTS_SQL}), chosen AS {sql.farthest_first_traversal("split", f"step <= {NUM_CENTERS}", ["part"])}
SELECT part, center_rank, c.point_id, c.x, c.y, count(*) AS weight
FROM chosen c JOIN {sql.nearest_center_assignments("split", "chosen", ["part"])} USING (part, center_rank)
GROUP BY ALL"""


def kcenter_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two-round k-center centers, with the clustering radius over all points."""
    points = load_points(spark, data_dir)
    centers = kcenter.kcenter_centers(points, NUM_CENTERS, NUM_PARTS)
    return kcenter.with_radius(
        centers, clustering_radius(points, centers).first().radius
    )


KCENTER_CENTERS_SQL = f"""
SELECT center_rank, point_id, x, y, {sql.two_round_radius(NUM_CENTERS, NUM_PARTS)} AS radius
FROM {sql.two_round_centers(NUM_CENTERS, NUM_PARTS)}"""


def kcenter_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the clustering radius of two-round k-center."""
    return kcenter.kcenter_radius(load_points(spark, data_dir), NUM_CENTERS, NUM_PARTS)


KCENTER_RADIUS_SQL = (
    f"SELECT radius FROM {sql.two_round_radius(NUM_CENTERS, NUM_PARTS)}"
)


def kcenter_split_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare coreset size and clustering radius across partition counts."""
    return kcenter.compare_splits(
        load_points(spark, data_dir), NUM_CENTERS, GROUP_COUNTS
    )


KCENTER_SPLIT_COMPARISON_SQL = f"""
WITH splits AS (SELECT unnest({GROUP_COUNTS}) AS n_groups),
     split AS (SELECT *, (point_id % n_groups + n_groups) % n_groups AS part
               FROM {sql.POINTS}, splits),
     coreset AS {sql.farthest_first_traversal("split", f"step <= {NUM_CENTERS}", ["n_groups", "part"])},
     chosen AS {sql.farthest_first_traversal("coreset", f"step <= {NUM_CENTERS}", ["n_groups"])}
SELECT n_groups, (SELECT count(*) FROM coreset c WHERE c.n_groups = s.n_groups) AS coreset_size,
       max(dist) AS radius
FROM splits s LEFT JOIN {sql.nearest_center_assignments("split", "chosen", ["n_groups"])} USING (n_groups)
GROUP BY n_groups"""


def kcenter_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each dataset using its configured number of centers."""
    settings = (
        read_table(spark, data_dir, "datasets")
        .filter("k >= 1")
        .select("dataset_id", "k")
    )
    points = salted_join(
        load_points(spark, data_dir, "dataset_id"), settings, ["dataset_id"]
    )
    centers = traversal.farthest_first_by(points, "k", settings.columns, weighted=False)
    centers_with_radius = with_sql_columns(
        centers, radius="min(radius) OVER (PARTITION BY dataset_id)"
    )
    return centers_with_radius.select("dataset_id", *kcenter.CENTER_COLUMNS, "radius")


KCENTER_BY_DATASET_SQL = f"""
WITH own AS (SELECT * FROM {sql.POINTS} JOIN datasets USING (dataset_id) WHERE k >= 1)
SELECT dataset_id, center_rank, point_id, x, y, min(radius) OVER (PARTITION BY dataset_id) AS radius
FROM {sql.farthest_first_traversal("own", "step <= k", ["dataset_id", "k"])}"""


def kcenter_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centers chosen after removing the exact outliers, so that strays cannot capture them."""
    inliers = materialize(split_outliers(load_points(spark, data_dir), D, M)[1])
    centers = traversal.farthest_first(inliers, NUM_CENTERS).select(
        kcenter.CENTER_COLUMNS
    )
    clusters = summarize_clusters(nearest_center(inliers, centers)).drop("mean_dist")
    return centers.join(clusters, "center_rank")


KCENTER_WITHOUT_OUTLIERS_SQL = f"""
WITH inliers AS (FROM {sql.with_neighbors(sql.POINTS, D)} WHERE neighbors > {M}),
     chosen AS {sql.farthest_first_traversal("inliers", f"step <= {NUM_CENTERS}")}
SELECT center_rank, c.point_id, c.x, c.y, count(*) AS n_points, max(p.dist) AS radius
FROM chosen c JOIN {sql.nearest_center_assignments("inliers", "chosen")} p USING (center_rank) GROUP BY ALL"""


def kcenter_with_outlier_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly select centers and up to 100 outliers to discard, keeping the radius small."""
    return kcenter_with_budget(load_points(spark, data_dir), NUM_CENTERS, budget=100)


def auto_radius_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sure and uncertain outliers, using the k-center radius as d."""
    return kcenter.auto_radius_outliers(
        load_points(spark, data_dir), AUTO_M, AUTO_K, NUM_PARTS
    )


AUTO_RADIUS_OUTLIERS_SQL = f"""
WITH found AS {sql.two_round_radius(AUTO_K, NUM_PARTS)},
     scaled AS (FROM {sql.POINTS}, found WHERE radius >= 1e-6)
SELECT (SELECT count(*) FROM {sql.POINTS}) AS n_points, radius, n_sure, n_uncertain
FROM found LEFT JOIN {sql.grid_counts("scaled", "radius", AUTO_M, ["radius"])} USING (radius)"""


def auto_radius_exact_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact outliers, with the k-center radius as d."""
    return kcenter.auto_radius_exact_outliers(
        load_points(spark, data_dir), AUTO_M, AUTO_K, NUM_PARTS
    )


AUTO_RADIUS_EXACT_OUTLIERS_SQL = f"""
WITH scaled AS MATERIALIZED (FROM {sql.POINTS}, {sql.two_round_radius(AUTO_K, NUM_PARTS)})
SELECT point_id, x, y, neighbors, radius
FROM {sql.with_neighbors("scaled", "radius", ["radius"])} WHERE neighbors <= {AUTO_M}"""


def auto_radius_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers per dataset, using each dataset's k-center radius as d."""
    points = load_points(spark, data_dir, "dataset_id").filter("dataset_id IS NOT NULL")
    return kcenter.auto_radius_outliers_by(points, M, DATASET_K, ["dataset_id"])


AUTO_RADIUS_BY_DATASET_SQL = f"""
WITH radii AS (
        SELECT dataset_id, min(radius) AS radius
        FROM {sql.farthest_first_traversal(sql.POINTS, f"step <= {DATASET_K}", ["dataset_id"])} GROUP BY ALL),
     own AS (FROM {sql.POINTS} JOIN radii USING (dataset_id)),
     scaled AS (FROM own WHERE radius >= 1e-6)
SELECT dataset_id, count(*) AS n_points, radius, n_sure, n_uncertain
FROM own LEFT JOIN {sql.grid_counts("scaled", "radius", M, ["dataset_id"])} USING (dataset_id)
GROUP BY ALL"""
