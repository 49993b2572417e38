"""Queries on the density grid that need no distance computations."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from pointscope.operators import density, grid
from pointscope.queries import sql
from pointscope.queries.common import SLICE_D, TOP_N, D, M
from pointscope.queries.points import EVENTS_AS_POINTS_SQL, events_as_points
from pointscope.sources.tables import load_points

SECOND_WEEK = datetime(2025, 3, 10, tzinfo=timezone.utc)


def assign_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to its grid cell."""
    return grid.assign_cells(load_points(spark, data_dir), D)


ASSIGN_CELLS_SQL = (
    f"SELECT point_id, x, y, i, j FROM {sql.with_cell_index(sql.POINTS, D)}"
)


def cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points in each non-empty cell."""
    return grid.cell_counts(load_points(spark, data_dir), D)


CELL_COUNTS_SQL = f"SELECT * FROM {sql.cells(sql.POINTS, D)}"


def cell_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points in the 3x3 and 7x7 neighborhoods of each non-empty cell."""
    return grid.cell_neighborhoods(cell_counts(spark, data_dir))


CELL_NEIGHBORHOODS_SQL = (
    f"SELECT i, j, size, n3, n7 FROM {sql.classified_cells(sql.POINTS, D, M)}"
)


def classify_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each non-empty cell as sure outlier, uncertain or inlier."""
    return grid.classify_cells(load_points(spark, data_dir), D, M)


CLASSIFY_CELLS_SQL = f"SELECT * FROM {sql.classified_cells(sql.POINTS, D, M)}"


def approx_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points in cells classified as sure outlier or uncertain."""
    return grid.approx_outliers(load_points(spark, data_dir), D, M)


APPROX_OUTLIERS_SQL = f"""
SELECT point_id, x, y, i, j, status
FROM {sql.with_cell_index(sql.POINTS, D)} JOIN ({CLASSIFY_CELLS_SQL}) USING (i, j)
WHERE status != 'inlier'"""


def approx_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sure outliers and the uncertain points."""
    return grid.approx_outlier_counts(load_points(spark, data_dir), D, M).drop(
        "n_points"
    )


APPROX_OUTLIER_COUNTS_SQL = (
    f"SELECT n_sure, n_uncertain FROM {sql.grid_counts(sql.POINTS, D, M)}"
)


def sparsest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty cells with the fewest points."""
    return grid.sparsest_cells(load_points(spark, data_dir), D, TOP_N)


SPARSEST_CELLS_SQL = f"{CELL_COUNTS_SQL} ORDER BY size, i, j LIMIT {TOP_N}"


def isolated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that are approximate outliers in time and value."""
    return grid.approx_outliers(events_as_points(spark, data_dir), D, M)


ISOLATED_EVENTS_SQL = f"""
WITH placed AS ({EVENTS_AS_POINTS_SQL})
SELECT event_id, x, y, i, j, status
FROM {sql.with_cell_index("placed", D)} JOIN {sql.classified_cells("placed", D, M)} USING (i, j)
WHERE status != 'inlier'"""


def density_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells that are local density maxima, such as hot spots or default coordinates."""
    return density.density_peaks(load_points(spark, data_dir), D, M)


DENSITY_PEAKS_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY n3 DESC, size DESC, i, j) AS place
    FROM ({CLASSIFY_CELLS_SQL}))
SELECT a.i, a.j, a.size, a.n3
FROM {sql.explode_neighbor_cells("ranked", 3)} a JOIN ranked b ON b.i = ni AND b.j = nj
WHERE a.n3 > {M} GROUP BY ALL HAVING min(a.place) = min(b.place)"""


def weekly_density_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells that changed from sparse to dense, or vice versa, between the two weeks."""
    points = load_points(spark, data_dir, "observed_at")
    return density.density_shift(points, SLICE_D, M, SECOND_WEEK)


WEEKLY_DENSITY_SHIFT_SQL = f"""
WITH halves AS (
    SELECT i, j, count(*) FILTER (observed_at < TIMESTAMPTZ '{SECOND_WEEK}') AS early,
           count(*) - early AS late
    FROM {sql.with_cell_index(sql.POINTS, SLICE_D)} WHERE observed_at IS NOT NULL GROUP BY i, j)
SELECT a.i, a.j, sum(b.early)::BIGINT AS n3_before, sum(b.late)::BIGINT AS n3_after,
       if(n3_after > {M}, 'appeared', 'vanished') AS shift
FROM {sql.explode_neighbor_cells("halves", 1)} a JOIN halves b ON b.i = ni AND b.j = nj
GROUP BY a.i, a.j HAVING (n3_before > {M}) != (n3_after > {M})"""


def cell_thinning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample that downsamples dense cells and keeps every possible outlier."""
    return density.thin_cells(load_points(spark, data_dir), D, M)


CELL_THINNING_SQL = f"""
SELECT point_id, x, y, count(*) OVER cell / least(count(*) OVER cell, {M + 1}) AS weight
FROM {sql.with_cell_index(sql.POINTS, D)}
WINDOW cell AS (PARTITION BY i, j)
QUALIFY row_number() OVER (PARTITION BY i, j ORDER BY point_id) <= {M + 1}"""


def approx_grid_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of non-empty grid cells for each of several radii."""
    return density.approx_grid_sizes(
        load_points(spark, data_dir), [1, 3, 10, 30, 100, 300]
    )


def approx_neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each point's neighbor count within a radius of 100 (radius tolerance 10)."""
    return density.approx_neighbor_counts(
        load_points(spark, data_dir), 100.0, 10.0
    ).drop("x", "y")
