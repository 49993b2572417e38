"""Tests for direct, salted and bounding-box fixed-radius searches against brute force."""

import numpy as np
import pytest

from pointscope.operators import neighbors, pairs
from pointscope.operators.coverage import radius_net, site_coverage
from pointscope.operators.density import pair_distance_profile
from pointscope.operators.outliers import classify_probes
from pointscope.plans import skew
from pointscope.sources.tables import SCHEMAS
from tests.samples import (
    PointSet,
    make_edge_case_points,
    collect_by_key,
    frame,
    collect_sorted,
)


@pytest.fixture(params=["direct", "salting", "crowding"])
def every_path(request):
    if request.param != "direct":
        request.getfixturevalue(request.param)


def test_radius_join_returns_each_pair_once(points, bag, salting):
    src, dst = np.nonzero(bag.distances <= 5)
    expected = list(zip(bag.ids[src], bag.ids[dst], bag.distances[src, dst]))
    assert collect_sorted(pairs.radius_join(points, 5)) == expected


def test_neighbor_counts(points, bag, every_path):
    assert collect_by_key(
        neighbors.neighbor_counts(points, 10), "neighbors"
    ) == bag.keyed(bag.neighbors(10))


def test_falls_back_to_bounding_boxes_when_hot_key_limit_is_exceeded(
    points, bag, crowding, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    expected = [
        (
            radius,
            (bag.neighbors(radius) - 1).sum() // 2,
            (bag.neighbors(radius) == 1).sum(),
        )
        for radius in (0, 5, 40)
    ]
    assert collect_sorted(pair_distance_profile(points, [40, 0, 5])) == expected


def test_counts_dense_cluster_of_distinct_points_without_materializing_all_pairs(spark):
    dense_cluster = PointSet.of(
        np.random.default_rng(0).normal(0, 0.01, (100_000, 2))
    ).frame(spark)
    matches = neighbors.match_self(dense_cluster, [1.0])
    assert matches.pairs.count() < 1_000_000
    counts = neighbors.count_matches(matches, ["point_id"], {"n": 1.0})
    assert collect_sorted(counts.groupBy("n").count()) == [(100_000, 100_000)]


def test_probe_neighbor_counts_include_self_and_exclude_other_probes(
    spark, points, bag, every_path
):
    probes = PointSet.of([*make_edge_case_points(seed=1).xy, (5e5, 5e5), (5e5, 5e5)])
    counts = collect_by_key(
        classify_probes(probes.frame(spark), points, 10, 5), "neighbors"
    )
    assert counts == probes.keyed((probes.distances_to(bag) <= 10).sum(1) + 1)


def test_site_coverage_with_varying_radii(spark, points, bag, every_path):
    rng = np.random.default_rng(2)
    rows = [
        (*xy, rng.uniform(0, 9)) for xy in rng.normal([35, -15], 12, (60, 2)).round()
    ]
    rows += [
        (-94, -92, 5),
        (-94, -92, 5),
        (200, 9, 0),
        (0, 0, 0),
        (-60, 90, 70),
        (1e9, 5e8, 1e9),
    ]
    sites = PointSet.of([row[:2] for row in rows])
    radii = np.array([row[2] for row in rows])
    invalid_rows = [(0, 0, None), (0, 0, float("nan")), (0, 0, -1), (0, 0, 2e9)]
    site_rows = [(site_id, *row) for site_id, row in enumerate(rows + invalid_rows, 1)]
    coverage = sites.distances_to(bag) <= radii[:, None]
    exclusive = coverage[:, coverage.sum(0) == 1]
    actual = site_coverage(frame(spark, SCHEMAS["sites"], site_rows), points)
    assert collect_sorted(actual) == list(
        zip(sites.ids, coverage.sum(1), exclusive.sum(1))
    )


def test_prefilter_keeps_all_neighbors_and_drops_distant_rows(
    spark, points, bag, salting
):
    probes = PointSet.of([(-90, -90), (0, 100)])
    candidate_ids = set(
        collect_by_key(
            pairs.prefilter_near_probes(points, probes.frame(spark), 10), "x"
        )
    )
    distances = bag.distances_to(probes).min(1)
    assert (
        set(bag.ids[distances <= 10]) <= candidate_ids <= set(bag.ids[distances <= 60])
    )


def test_radius_net_satisfies_separation_and_coverage(points, bag):
    rows = collect_sorted(radius_net(points, 5))
    representatives = bag[np.isin(bag.ids, [row[1] for row in rows])]
    assert (representatives.neighbors(5) == 1).all()
    distances = bag.distances_to(representatives)
    assert rows == list(
        zip(bag.ids, representatives.ids[distances.argmin(1)], distances.min(1))
    )
    assert distances.min(1).max() <= 5
