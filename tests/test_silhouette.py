"""Tests comparing estimated silhouette scores with brute-force results."""

import numpy as np
import pytest

from pointscope.operators import silhouette
from pointscope.operators.silhouette import cluster_silhouette
from tests import brute_force
from tests.samples import PointSet, collect_sorted


def _assert_silhouettes_close(spark, point_set, centers, tolerance, **kwargs):
    actual = cluster_silhouette(
        point_set.frame(spark), centers.centers(spark), **kwargs
    ).collect()
    expected = brute_force.silhouettes(point_set, centers)
    assert {
        rank: (n, pytest.approx(score, abs=tolerance)) for rank, n, score in actual
    } == expected


@pytest.mark.parametrize(("n_proxies", "tolerance"), [(1024, 0.001), (64, 0.01)])
def test_handles_duplicates_outliers_singleton_and_empty_clusters(
    spark, bag, n_proxies, tolerance
):
    centers = PointSet.of(
        [(40, -17), (-60, 40), (-90, -80), (0, 120), (-1e9, 1e9), (0, -1e8)]
    )
    _assert_silhouettes_close(spark, bag, centers, tolerance, n_proxies=n_proxies)


@pytest.mark.parametrize("stray", [1e3, 1e6])
def test_clusters_with_more_positions_than_proxies(spark, stray):
    coords = np.random.default_rng(0).normal(0, 10, (5_000, 2))
    _assert_silhouettes_close(
        spark,
        PointSet.of([*coords, (stray, 0)]),
        PointSet.of([(-5, 0), (5, 0), (0, 20)]),
        0.002,
    )


def test_join_fallback_matches_broadcast_result(spark, salting, monkeypatch):
    # Every ring cluster is a nearest-cluster candidate for the central one, so the search must expand.
    angles = np.linspace(0, 2 * np.pi, 40, endpoint=False)
    center_coords = np.array([(0, 0), *zip(100 * np.cos(angles), 100 * np.sin(angles))])
    coords = np.repeat(center_coords, 12, axis=0) + np.random.default_rng(0).normal(
        0, 2, (41 * 12, 2)
    )
    point_set = PointSet.of([*coords, *[(0, 0)] * 250, (1e6, 0)])
    centers = PointSet.of([*center_coords, (1e6, 5)])
    broadcast_rows = collect_sorted(
        cluster_silhouette(point_set.frame(spark), centers.centers(spark))
    )
    monkeypatch.setattr(silhouette, "MAX_BROADCAST_CLUSTERS", 0)
    joined_rows = collect_sorted(
        cluster_silhouette(point_set.frame(spark), centers.centers(spark))
    )
    assert joined_rows == broadcast_rows
    actual = {
        rank: (n, pytest.approx(score, abs=0.001)) for rank, n, score in joined_rows
    }
    assert actual == brute_force.silhouettes(point_set, centers)


@pytest.mark.parametrize("limit", [0, silhouette.MAX_BROADCAST_CLUSTERS])
def test_single_cluster_has_null_score_and_empty_input_returns_no_rows(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(silhouette, "MAX_BROADCAST_CLUSTERS", limit)
    points = PointSet.of([(0, 0), (1, 1)]).frame(spark)
    centers = PointSet.of([(0, 0), (9, 9)]).centers(spark)
    single_cluster_df = cluster_silhouette(points, centers)
    assert collect_sorted(
        single_cluster_df, "center_rank", "n_points", "silhouette"
    ) == [(1, 2, None)]
    assert cluster_silhouette(points.limit(0), centers).isEmpty()
