"""Tests for nearest-neighbor joins and scores against brute force, across many regions."""

import numpy as np
import pytest

from pointscope.operators import nearest, regions, scores
from pointscope.plans import skew
from tests.samples import (
    PointSet,
    make_edge_case_points,
    collect_by_key,
    frame,
    collect_sorted,
)
from tests.traffic import bytes_per_point, rows_read_per_point


@pytest.fixture(autouse=True)
def small_regions(monkeypatch):
    monkeypatch.setattr(regions, "REGION_ROWS", 120)
    monkeypatch.setattr(regions, "SAMPLES_PER_REGION", 4)
    monkeypatch.setattr(nearest, "GROUP_PROBES", 50)


def test_neighbors_are_ranked_by_distance_then_id(spark, points, bag, salting):
    probes = PointSet.of([*make_edge_case_points(seed=1).xy, (-1e9, -1e9), (0, 120)])
    distances = probes.distances_to(bag)
    expected = [
        (probe_id, rank, bag.ids[index], row[index])
        for probe_id, row in zip(probes.ids, distances)
        for rank, index in enumerate(np.argsort(row, kind="stable")[:5], 1)
    ]
    actual = nearest.nearest_neighbors(probes.frame(spark), points, 5)
    assert (
        collect_sorted(actual, "point_id", "neighbor_rank", "neighbor_id", "dist")
        == expected
    )


@pytest.mark.parametrize("n_points", [0, 2])
def test_nearest_neighbors_returns_all_points_when_fewer_than_k(spark, bag, n_points):
    actual = nearest.nearest_neighbors(
        PointSet.of([(1, 1)]).frame(spark), bag[:n_points].frame(spark), 5
    )
    assert actual.count() == n_points


@pytest.mark.parametrize("m", [5, 150])
def test_critical_radius_counts_duplicates(points, bag, m):
    expected = bag.keyed(np.sort(bag.distances)[:, m])
    assert (
        collect_by_key(scores.critical_radius(points, m), "critical_radius") == expected
    )


def test_knn_distance_outliers_include_duplicates(points, bag):
    knn_distances = np.sort(bag.distances)[:, 20]
    top_indices = np.argsort(-knn_distances, kind="stable")[:30]
    actual = scores.knn_distance_outliers(points, 20, 30).drop("x", "y")
    assert collect_sorted(actual) == list(
        zip(range(1, 31), bag.ids[top_indices], knn_distances[top_indices])
    )


def test_local_outlier_factor(points, bag):
    distinct_points = bag[
        np.sort(np.unique(bag.xy + 0.0, axis=0, return_index=True)[1])
    ]
    distances = np.where(
        np.eye(len(distinct_points)), np.inf, distinct_points.distances
    )
    knn_indices = np.argsort(distances, kind="stable")[:, :5]
    knn_distances = np.take_along_axis(distances, knn_indices, 1)
    density = 1 / np.maximum(knn_distances, knn_distances[knn_indices, -1]).clip(
        1e-9
    ).mean(1)
    expected = distinct_points.keyed(density[knn_indices].mean(1) / density)
    assert collect_by_key(
        scores.local_outlier_factor(points, 5), "lof"
    ) == pytest.approx(expected)


def test_local_outlier_factor_does_not_shuffle_interior_neighbor_lists(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(regions, "REGION_ROWS", 50_000)
    monkeypatch.setattr(regions, "MIN_REGION_ROWS", 50_000)
    assert (
        bytes_per_point(spark, tmp_path, lambda df: scores.local_outlier_factor(df, 5))
        < 300
    )


def test_local_outlier_factor_is_null_with_too_few_positions(spark):
    points = PointSet.of([(0, 0), (0, 0), (1, 0)]).frame(spark)
    assert collect_sorted(scores.local_outlier_factor(points, 2)) == [
        (1, None, None),
        (3, None, None),
    ]


@pytest.mark.parametrize("share", [0.01, 0.5])
def test_nearest_inliers_match_brute_force(points, bag, share, monkeypatch):
    monkeypatch.setattr(skew, "LOAD_SAMPLE", share)
    outliers = bag[bag.neighbors(10) <= 5]
    inliers = bag[bag.neighbors(10) > 5]
    distances = outliers.distances_to(inliers)
    expected = list(
        zip(outliers.ids, inliers.ids[distances.argmin(1)], distances.min(1))
    )
    assert collect_sorted(scores.nearest_inliers(points, 10, 5)) == expected


def test_nearest_inliers_plan_regions_in_one_pass(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(regions, "REGION_ROWS", 20_000)
    assert (
        rows_read_per_point(
            spark, tmp_path, lambda df: scores.nearest_inliers(df, 10, 5)
        )
        < 7.5
    )


def test_regions_planned_from_sample_are_sized_for_full_table(spark, monkeypatch):
    monkeypatch.setattr(regions, "SAMPLES_PER_REGION", 256)
    sample = PointSet.of(np.random.default_rng(0).uniform(0, 700, (100, 2))).frame(
        spark
    )
    assert regions.plan_regions(sample, 0.25).n_leaves == 4


def test_nearest_inliers_with_duplicate_and_null_ids(spark):
    rows = [
        (1, 0, 0),
        (1, 0, 0),
        (2, 1, 0),
        (3, 50, 0),
        (3, 50, 0),
        (4, -20, 0),
        (None, 0, 1),
    ]
    points = frame(spark, "point_id LONG, x DOUBLE, y DOUBLE", rows)
    assert collect_sorted(scores.nearest_inliers(points, 2, 2)) == [
        (3, 2, 49),
        (3, 2, 49),
        (4, 1, 20),
    ]
    assert scores.nearest_inliers(points.limit(0), 2, 2).isEmpty()


def test_nearest_inlier_is_null_without_inliers(spark):
    points = PointSet.of([(0, 0)]).frame(spark)
    assert collect_sorted(scores.nearest_inliers(points, 10, 5)) == [(1, None, None)]
