"""Tests for hierarchical density clustering across spatial partitions."""

import numpy as np

from pointscope.operators import components, regions
from pointscope.operators.hierarchy import density_cluster_hierarchy
from tests import brute_force
from tests.samples import make_edge_case_points, collect_sorted
from tests.traffic import bytes_per_point


def test_merges_clusters_across_spatial_partitions(spark, monkeypatch):
    monkeypatch.setattr(regions, "REGION_ROWS", 100)
    monkeypatch.setattr(components, "TILE_BITS", 3)
    point_set = make_edge_case_points(seed=2, extremes=False)
    clusters = brute_force.stable_clusters(
        point_set, 5, 20, [2.0**power for power in range(10, -21, -1)]
    )
    labels = {
        point_id: (ids.min(), *metrics)
        for ids, *metrics in clusters
        for point_id in ids
    }
    radii = zip(point_set.ids, np.sort(point_set.distances)[:, 5])
    expected = [
        (point_id, radius, *labels.get(point_id, [None] * 3))
        for point_id, radius in radii
    ]
    assert (
        collect_sorted(density_cluster_hierarchy(point_set.frame(spark), 5, 20))
        == expected
    )


def test_empty_input_returns_no_rows(spark, bag):
    assert collect_sorted(density_cluster_hierarchy(bag[:0].frame(spark), 5, 20)) == []


def test_does_not_shuffle_points_at_every_level(spark, tmp_path):
    shuffle_bytes = bytes_per_point(
        spark, tmp_path, lambda df: density_cluster_hierarchy(df, 5, 50)
    )
    assert shuffle_bytes < 260
