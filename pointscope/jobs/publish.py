"""Full-refresh jobs that derive tables from all points. Rerunning a job overwrites its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pointscope.functions.geometry import is_valid_position
from pointscope.operators.capacity import assign_with_capacity
from pointscope.operators.centers import nearest_center, summarize_clusters
from pointscope.operators.density import grid_pyramid
from pointscope.operators.kcenter import kcenter_centers
from pointscope.operators.outliers import exact_outliers
from pointscope.operators.points import filter_valid_points
from pointscope.plans.frames import with_sql_columns
from pointscope.plans.lineage import materialize
from pointscope.sources.store import Store, Table
from pointscope.sources.text import write_points

CLEAN_POINTS = Table("kept")
QUARANTINE = Table("quarantine")
CLEAN_POINTS_TEXT = Table("kept_text")

CENTERS = Table("centers", "center_rank INT, point_id BIGINT, x DOUBLE, y DOUBLE")
MEMBERSHIPS = Table("memberships", "point_id BIGINT, center_rank INT, dist DOUBLE")
ASSIGNMENTS = Table("assignments", MEMBERSHIPS.schema)

PYRAMID = Table(
    "pyramid",
    "i BIGINT, j BIGINT, size BIGINT, n_base_cells BIGINT, level INT",
    partition_by=("level",),
)


def export_clean_points(
    raw_points: DataFrame, d: float, m: int, store: Store
) -> DataFrame:
    """Split raw points into ``CLEAN_POINTS`` and ``QUARANTINE``, preserving all columns.

    The clean points are also written as text to ``CLEAN_POINTS_TEXT``. Each run writes to its own
    version directory, so ``store.location`` of these tables contains each row of the latest run
    exactly once. Returns the ``point_id`` and ``verdict`` ('kept', 'outlier' or 'invalid') of every
    written row.
    """
    outliers = exact_outliers(
        filter_valid_points(raw_points).select("point_id", "x", "y"), d, m
    )
    outliers = materialize(outliers.selectExpr("point_id", "'outlier' AS verdict"))
    classified = with_sql_columns(
        raw_points.join(outliers, "point_id", "left"),
        verdict=f"IF({is_valid_position()}, coalesce(verdict, 'kept'), 'invalid')",
    )
    with store.commit() as commit:
        clean_points = commit.replace(
            CLEAN_POINTS,
            classified.filter("verdict = 'kept'").select(raw_points.columns),
        )
        quarantined = commit.replace(QUARANTINE, classified.filter("verdict != 'kept'"))
        write_points(clean_points, commit.new_location(CLEAN_POINTS_TEXT))
    clean_verdicts = clean_points.selectExpr("point_id", "'kept' AS verdict")
    return clean_verdicts.union(quarantined.select("point_id", "verdict"))


def publish_clusters(points: DataFrame, k: int, parts: int, store: Store) -> DataFrame:
    """Cluster with two-round k-center, writing ``CENTERS`` and ``MEMBERSHIPS``.

    Returns ``center_rank, point_id, n_points, radius, mean_dist`` for every cluster.
    """
    centers = kcenter_centers(points, k, parts)
    assignments = nearest_center(points, centers).select(
        "point_id", "center_rank", "dist"
    )
    with store.commit() as commit:
        commit.replace(CENTERS, centers)
        memberships = commit.replace(MEMBERSHIPS, assignments)
    return centers.drop("x", "y").join(summarize_clusters(memberships), "center_rank")


def publish_assignment(
    points: DataFrame, centers: DataFrame, slack: float, store: Store
) -> DataFrame:
    """Write the result of ``assign_with_capacity`` to ``ASSIGNMENTS`` and return it."""
    with store.commit() as commit:
        return commit.replace(ASSIGNMENTS, assign_with_capacity(points, centers, slack))


def publish_pyramid(
    points: DataFrame, d: float, levels: int, store: Store
) -> DataFrame:
    """Write the result of ``grid_pyramid`` to ``PYRAMID``, partitioned by level, and return it."""
    with store.commit() as commit:
        commit.replace(PYRAMID, grid_pyramid(points, d, levels))
    return store.read(PYRAMID).select("level", "i", "j", "size", "n_base_cells")
