"""Tests for parallel site selection against sequential greedy set cover."""

import numpy as np

from pointscope.operators import consolidation
from tests import brute_force
from tests.samples import PointSet, collect_sorted

SITES_SCHEMA = "site_id BIGINT, x DOUBLE, y DOUBLE, reach DOUBLE"


def _assert_matches_greedy_cover(spark, sites, radii, point_set):
    rows = list(zip(sites.ids.tolist(), *sites.xy.T.tolist(), radii.tolist()))
    actual = consolidation.consolidate_sites(
        spark.createDataFrame(rows, SITES_SCHEMA), point_set.frame(spark)
    )
    n_added = brute_force.greedy_cover(sites.distances_to(point_set) <= radii[:, None])
    assert collect_sorted(actual, "site_id", "is_kept", "n_added") == list(
        zip(sites.ids, n_added > 0, n_added)
    )


def test_small_groups_large_radii_and_skewed_tiles(spark, bag, crowding, monkeypatch):
    monkeypatch.setattr(consolidation, "GROUP_ROWS", 12)
    monkeypatch.setattr(consolidation, "FIRST_TILE_REACHES", 4)
    rng = np.random.default_rng(1)
    sites = PointSet.of(
        [*rng.integers(-130, 130, (50, 2)), (200, 9), (200, 9), (35, -15)]
    )
    _assert_matches_greedy_cover(
        spark, sites, np.append(rng.choice([10.0, 25, 40], 50), [0, 0, 70]), bag
    )


def test_long_chain_of_ties_matches_greedy_cover(spark):
    line_points = PointSet.of([(x, 0) for x in range(600)])
    _assert_matches_greedy_cover(
        spark, line_points, np.ones(len(line_points)), line_points
    )


def test_valid_sites_are_marked_not_kept_when_points_are_empty(spark, points):
    rows = [
        (i, 0.0, 0.0, radius)
        for i, radius in enumerate([5.0, None, -1.0, float("nan"), 2e9])
    ]
    actual = consolidation.consolidate_sites(
        spark.createDataFrame(rows, SITES_SCHEMA), points.limit(0)
    )
    assert collect_sorted(actual, "site_id", "is_kept", "n_added") == [(0, False, 0)]
