"""Tests for density clustering, dense regions and peeling, using small tiles so chains span many."""

import numpy as np
import pytest

from pointscope.operators import clusters, components, peeling
from pointscope.operators.hierarchy import density_cluster_hierarchy
from tests import brute_force
from tests.samples import (
    PointSet,
    make_edge_case_points,
    collect_by_key,
    collect_sorted,
)
from tests.traffic import bytes_per_point


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(components, "TILE_BITS", 3)


@pytest.mark.parametrize("carried", [1, clusters.CARRIED_POSITIONS])
def test_density_clusters_follow_the_definition(
    points, bag, small_tiles, monkeypatch, carried
):
    monkeypatch.setattr(clusters, "CARRIED_POSITIONS", carried)
    is_core = bag.neighbors(10) > 4
    core_points = bag[is_core]
    cluster_ids = core_points.ids[brute_force.components(core_points.distances <= 10)]
    distances_to_cores = bag.distances_to(core_points)
    expected = [
        (
            (
                point_id,
                "core" if is_core_point else "border",
                cluster_ids[distances.argmin()],
            )
            if distances.min() <= 10
            else (point_id, "noise", None)
        )
        for point_id, is_core_point, distances in zip(
            bag.ids, is_core, distances_to_cores
        )
    ]
    assert collect_sorted(clusters.density_clusters(points, 10, 4)) == expected


def test_clusters_and_borders_span_patches(
    points, bag, small_tiles, small_patches, monkeypatch
):
    test_density_clusters_follow_the_definition(
        points, bag, small_tiles, monkeypatch, carried=1
    )


def test_border_point_tie_is_broken_by_lowest_id(spark):
    point_set = PointSet.of([(x, 0) for x in (-15, 10, -10, 0, 15, 16, -16)])
    int_coords_df = point_set.frame(spark).selectExpr(
        "point_id", "int(x) AS x", "int(y) AS y"
    )
    assert (4, "border", 2) in collect_sorted(
        clusters.density_clusters(int_coords_df, 10, 3)
    )


def test_clustering_shuffle_bytes_per_point_are_bounded(spark, tmp_path):
    n_bytes = bytes_per_point(
        spark, tmp_path, lambda df: clusters.density_clusters(df, 10, 5)
    )
    assert n_bytes < 150


def test_clustering_handles_all_noise_input(spark):
    point_df = PointSet.of([(0, 0)]).frame(spark)
    assert collect_sorted(clusters.density_clusters(point_df, 10, 5)) == [
        (1, "noise", None)
    ]
    assert collect_sorted(density_cluster_hierarchy(point_df, 5, 2)) == [
        (1, None, None, None, None)
    ]


def test_regions_merge_adjacent_dense_cells(points, bag, small_tiles):
    dense_cells = brute_force.cells(bag, 15)[brute_force.block_totals(bag, 15)[0] > 4]
    cells, counts = np.unique(dense_cells, axis=0, return_counts=True)
    labels = brute_force.components(np.abs(cells[:, None] - cells).max(2) <= 1)
    expected = []
    for label in np.unique(labels):
        (i, j), n_points = cells[labels == label].T, counts[labels == label].sum()
        expected.append((*cells[label], len(i), n_points, i.max(), j.min(), j.max()))
    assert collect_sorted(clusters.dense_cell_regions(points, 15, 4)) == expected


def test_peeling_propagates_along_a_line_across_areas(points, bag, monkeypatch):
    monkeypatch.setattr(peeling, "AREA_WIDTH", 36)
    expected = brute_force.peel_outliers(bag, 10, 5)
    assert max(step for _, step, _ in expected) > 10
    assert collect_sorted(peeling.peel_outliers(points, 10, 5)) == expected


def test_hierarchy_selects_most_stable_clusters(spark):
    point_set = make_edge_case_points(extremes=False)
    # Use every power-of-two radius from twice the point set's extent to the coordinate resolution.
    expected = brute_force.stable_clusters(
        point_set, 5, 20, [2.0**n for n in range(10, -21, -1)]
    )
    assert len(expected) > 3
    df = (
        density_cluster_hierarchy(point_set.frame(spark), 5, 20)
        .drop("critical_radius")
        .dropna()
    )
    expected_rows = [
        (point_id, ids.min(), *stats) for ids, *stats in expected for point_id in ids
    ]
    assert collect_sorted(df) == sorted(expected_rows)


@pytest.mark.parametrize("n_loose", [600, 6_000])
def test_dense_clusters_stay_separate_regardless_of_sparse_point_count(spark, n_loose):
    rng = np.random.default_rng(5)
    dense = [rng.uniform(0, 1, (200, 2)) + (4 * n, 0) for n in range(2)]
    point_set = PointSet.of(
        np.concatenate([*dense, rng.uniform(0, 400, (n_loose, 2)) + (900, 0)])
    )
    labels = collect_by_key(
        density_cluster_hierarchy(point_set.frame(spark), 5, 100), "cluster_id"
    )
    assert [{labels[point_id] for point_id in range(n, n + 200)} for n in (1, 201)] == [
        {1},
        {201},
    ]


def test_hierarchy_finds_clusters_that_no_single_radius_separates(spark):
    rng = np.random.default_rng(5)
    # The gap between the two dense clusters is smaller than the neighbor spacing in the sparse one.
    groups = [
        rng.uniform(0, 1, (200, 2)),
        rng.uniform(0, 1, (200, 2)) + (4, 0),
        rng.uniform(0, 100, (200, 2)) + (900, 0),
        [(-4000, 3000), (5000, -4000)],
    ]
    point_set = PointSet.of(np.concatenate(groups))
    labels = collect_by_key(
        density_cluster_hierarchy(point_set.frame(spark), 5, 100), "cluster_id"
    )
    for first_id in (1, 201, 401):
        group_labels = [
            labels[point_id] for point_id in range(first_id, first_id + 200)
        ]
        (cluster_id,) = set(group_labels) - {None}
        assert group_labels.count(None) <= 10
        assert cluster_id == first_id + group_labels.index(cluster_id)
    assert labels[601] is None and labels[602] is None
