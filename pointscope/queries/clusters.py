"""Queries for density-based clusters, dense regions and covers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointscope.operators import clusters, coverage, hierarchy
from pointscope.operators.peeling import peel_outliers
from pointscope.queries.common import D, M
from pointscope.sources.tables import load_points


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the inliers by density, and label the outliers as border or noise."""
    return clusters.density_clusters(load_points(spark, data_dir), D, M)


def dense_cell_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense regions using only grid cell counts."""
    return clusters.dense_cell_regions(load_points(spark, data_dir), D, M)


def density_cluster_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most stable clusters across all radii, for data whose density varies widely."""
    return hierarchy.density_cluster_hierarchy(
        load_points(spark, data_dir), M, min_cluster_size=50
    )


def outlier_peeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove outliers iteratively to find the points they mask and the round exposing each."""
    return peel_outliers(load_points(spark, data_dir), D, M)


def radius_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to its nearest representative in an r-net of radius 25."""
    return coverage.radius_net(load_points(spark, data_dir), 25.0)
