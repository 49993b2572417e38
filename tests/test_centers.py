"""Tests for nearest-center assignment and center refinement."""

from itertools import combinations

import numpy as np
import pytest

from pointscope.operators import centers, nearest, refinement, regions
from tests.samples import PointSet, make_edge_case_points, collect_sorted
from tests.traffic import bytes_per_point

# The third center duplicates the second, and the last two are equidistant from some lattice points.
FIXED_CENTERS = PointSet.of(
    [(0, 100), (40, -20), (40, -20), (5e8, 5e8), (-97, -80), (-91, -80)]
)


@pytest.fixture(params=["broadcast", "regions"])
def either_join(request, monkeypatch):
    if request.param == "regions":
        monkeypatch.setattr(centers, "MAX_BROADCAST_CENTERS", 3)
        monkeypatch.setattr(refinement, "MAX_BROADCAST_CENTERS", 3)


@pytest.mark.parametrize(
    "given",
    [FIXED_CENTERS, PointSet.of(make_edge_case_points(seed=1).xy)],
    ids=["few", "many"],
)
def test_nearest_center_breaks_ties_by_lowest_rank(
    spark, points, bag, either_join, given
):
    distances = bag.distances_to(given)
    assigned = centers.nearest_center(points, given.centers(spark))
    assert assigned.dtypes[-2:] == [("center_rank", "int"), ("dist", "double")]
    expected = list(zip(bag.ids, given.ids[distances.argmin(1)], distances.min(1)))
    assert collect_sorted(assigned, "point_id", "center_rank", "dist") == expected


def test_region_join_preserves_duplicate_rows_and_extra_columns(
    spark, points, bag, salting, monkeypatch
):
    monkeypatch.setattr(centers, "MAX_BROADCAST_CENTERS", 3)
    monkeypatch.setattr(regions, "REGION_ROWS", 4)
    monkeypatch.setattr(nearest, "GROUP_PROBES", 50)
    center_set = PointSet.of(np.random.default_rng(3).integers(-150, 150, (30, 2)))
    distances = bag.distances_to(center_set)
    input_df = points.selectExpr(
        "'kept' AS nearest", "x", "y", "timestamp_seconds(7) AS seen"
    )
    assigned = centers.nearest_center(input_df, center_set.centers(spark))
    assert assigned.columns == [*input_df.columns, "center_rank", "dist"]
    preserved = assigned.filter("nearest = 'kept' AND unix_seconds(seen) = 7").drop(
        "nearest", "seen"
    )
    assert collect_sorted(preserved) == sorted(
        zip(*bag.xy.T, center_set.ids[distances.argmin(1)], distances.min(1))
    )


def test_region_join_shuffles_points_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(centers, "MAX_BROADCAST_CENTERS", 3)
    centers_df = PointSet.of(
        np.random.default_rng(3).uniform(0, 700, (400, 2))
    ).centers(spark)
    assert (
        bytes_per_point(
            spark, tmp_path, lambda df: centers.nearest_center(df, centers_df)
        )
        < 80
    )


def test_points_are_dropped_or_unassigned_when_centers_are_empty(spark):
    point_df = PointSet.of([(1, 2)]).frame(spark)
    empty_centers = PointSet.of([]).centers(spark)
    assert centers.nearest_center(point_df, empty_centers).isEmpty()
    unassigned = centers.nearest_center(point_df, empty_centers, keep_unassigned=True)
    assert collect_sorted(unassigned) == [(1, 1, 2, None, None)]


def test_center_sets_are_compared_by_farthest_point(spark, either_join):
    points = PointSet.of([(0, 0), (0, 200), (-200, -80), (-200, -80)]).frame(spark)
    center_sets = FIXED_CENTERS.centers(spark).selectExpr(
        "IF(center_rank = 1, 'one', 'One') AS center_set", "*"
    )
    farthest = centers.compare_center_sets(points, center_sets)
    assert collect_sorted(farthest, "center_set", "n_centers", "point_id") == [
        ("One", 5, 2),
        ("one", 1, 3),
    ]


def test_distance_quantiles_are_within_rank_tolerance(spark, points, bag):
    distances = bag.distances_to(FIXED_CENTERS)
    assigned = centers.nearest_center(points, FIXED_CENTERS.centers(spark))
    for rank, n_points, p90, radius in collect_sorted(
        centers.distance_quantiles(assigned, {"p90": 0.9})
    ):
        cluster_dists = distances.min(1)[distances.argmin(1) == rank - 1]
        assert (n_points, radius) == (len(cluster_dists), cluster_dists.max())
        assert (
            (cluster_dists < p90).sum() - 1
            <= 0.9 * n_points
            <= (cluster_dists <= p90).sum() + 1
        )


def test_kmeans_updates_centers_and_leaves_empty_clusters_unchanged(spark, either_join):
    point_set = make_edge_case_points(extremes=False)
    centroids = PointSet.of(FIXED_CENTERS.xy)
    for _ in range(2):
        labels = point_set.distances_to(centroids).argmin(1)
        for center_idx in np.unique(labels):
            centroids.xy[center_idx] = point_set.xy[labels == center_idx].mean(0)
    distances = point_set.distances_to(centroids)
    totals = (
        np.bincount(distances.argmin(1), w, len(centroids))
        for w in (None, distances.min(1) ** 2)
    )
    actual = collect_sorted(
        refinement.refine_with_kmeans(
            point_set.frame(spark), FIXED_CENTERS.centers(spark), 2
        )
    )
    np.testing.assert_allclose(
        actual, np.column_stack([centroids.ids, centroids.xy, *totals])
    )


def _smallest_circle_radius(point_set):
    """Return the minimum enclosing radius: the largest among all pairs and acute triangles."""
    radius = point_set.distances.max() / 2
    for vertices in combinations(range(len(point_set)), 3):
        a, b, c = sorted(
            point_set.distances[pair] for pair in combinations(vertices, 2)
        )
        if c * c < a * a + b * b:
            area = np.sqrt((a + b + c) * (b + c - a) * (a + c - b) * (a + b - c)) / 4
            radius = max(radius, a * b * c / (4 * area))
    return radius


def test_enclosing_circles_are_near_minimal(spark):
    rng = np.random.default_rng(3)
    angles = rng.uniform(0, 2 * np.pi, 100)
    clusters = [
        np.column_stack([np.cos(angles), np.sin(angles)])
        * rng.uniform(9.9, 10, (100, 1)),
        rng.normal(1000, 5, (40, 2)),
        [(5000 + step, 5000 + 2 * step) for step in range(10)],
        [(1e9, -1e9)] * 3,
    ]
    centers_df = PointSet.of([cluster[0] for cluster in clusters]).centers(spark)
    points = PointSet.of(np.concatenate(clusters)).frame(spark)
    circles = collect_sorted(refinement.enclosing_circles(points, centers_df))
    for cluster, circle in zip(map(PointSet.of, clusters), circles, strict=True):
        _, n_points, old_radius, x, y, radius = circle
        assert (n_points, old_radius) == (len(cluster), cluster.distances[0].max())
        assert radius == cluster.distances_to(PointSet.of([(x, y)])).max()
        assert radius <= _smallest_circle_radius(cluster) * 1.001 + 1e-6
