"""Tests for farthest-first traversal and two-round k-center against a sequential reference."""

import numpy as np
import pytest

from pointscope.operators import kcenter, traversal
from tests import brute_force
from tests.samples import (
    FIFTEEN_POINTS,
    PointSet,
    make_edge_case_points,
    collect_sorted,
)


@pytest.fixture
def small_pools(monkeypatch):
    """Lower the limits so that oversized groups and poor initial candidates force refinement."""
    monkeypatch.setattr(traversal, "TASK_POINTS", 100)
    monkeypatch.setattr(traversal, "SCOUT_GRID", 2)
    monkeypatch.setattr(traversal, "NOMINEES_PER_STEP", 6)
    monkeypatch.setattr(traversal, "FULL_QUOTA_SLICES", 1)


def _center_ids(centers):
    return [
        point_id for _, point_id in collect_sorted(centers, "center_rank", "point_id")
    ]


@pytest.mark.parametrize(
    ("k", "parts", "ids", "counts"),
    [
        (3, 1, [1, 15, 6], (1.9416487838947594, 1, 8)),
        (3, 2, [1, 15, 5], (1.846104005737488, 2, 7)),
        (4, 8, [1, 15, 6, 11], (1.1713667231059623, 7, 4)),
    ],
)
def test_centers_and_outlier_counts_match_worked_example(spark, k, parts, ids, counts):
    points = PointSet.of(FIFTEEN_POINTS).frame(spark)
    assert _center_ids(kcenter.kcenter_centers(points, k, parts)) == ids
    assert collect_sorted(kcenter.auto_radius_outliers(points, 3, k, parts)) == [
        (15, *counts)
    ]


@pytest.mark.parametrize(
    ("positions", "k", "expected"),
    [
        pytest.param([(0, 0), (1, 0)], 5, [(1, 1), (2, 0)], id="fewer points than k"),
        pytest.param([(1, 1)] * 5, 2, [(1, 0)], id="all identical"),
        pytest.param([(0, 0), (1, 0), (-1, 0)], 2, [(1, 1), (2, 1)], id="tie"),
        pytest.param([], 2, [], id="no points"),
    ],
)
def test_traversal_edge_cases(spark, positions, k, expected):
    centers = traversal.farthest_first(PointSet.of(positions).frame(spark), k)
    assert collect_sorted(centers, "point_id", "radius") == expected


def test_refinement_converges_to_exact_traversal(points, bag, small_pools):
    center_indices, radii = brute_force.traversal(bag, 25)
    actual = collect_sorted(
        traversal.farthest_first(points, 25), "center_rank", "point_id", "radius"
    )
    assert actual == list(zip(range(1, 26), bag.ids[center_indices], radii))


def test_traversal_breaks_lattice_ties_by_lowest_id(spark, small_pools):
    positions = [(i, j) for i in range(9) for j in range(9)] * 3
    lattice = PointSet.of(np.random.default_rng(0).permutation(positions))
    expected = lattice.ids[brute_force.traversal(lattice, 30)[0]].tolist()
    assert _center_ids(traversal.farthest_first(lattice.frame(spark), 30)) == expected


def test_centers_and_weights_are_exact_for_any_group_size(
    points, bag, small_pools, salting
):
    group_ids = np.minimum(bag.ids % 20, 2)
    grouped = points.selectExpr("*", "least(pmod(point_id, 20), 2) AS g").selectExpr(
        "named_struct('file', 'f', 'line', point_id) AS point_id",
        "x",
        "y",
        "g",
        "int(3 + g) AS k",
    )
    expected = []
    for g in range(3):
        members = bag[group_ids == g]
        center_indices, radii = brute_force.traversal(members, 3 + g)
        weights = np.bincount(members.distances[center_indices].argmin(0))
        expected += [
            (g, *row)
            for row in zip(range(1, 9), members.ids[center_indices], radii, weights)
        ]
    centers = traversal.farthest_first_by(grouped, "k", ["g", "k"])
    assert (
        collect_sorted(centers, "g", "center_rank", "point_id.line", "radius", "weight")
        == expected
    )
    unweighted = traversal.farthest_first_by(grouped, "k", ["g", "k"], weighted=False)
    assert "weight" not in unweighted.columns
    actual = collect_sorted(unweighted, "g", "center_rank", "point_id.line", "radius")
    assert actual == [row[:-1] for row in expected]


def test_extend_centers_adds_farthest_points(spark, points, bag, small_pools):
    initial_centers = PointSet.of([(0, 0), (1e9, 1e9)])
    center_indices, _ = brute_force.traversal(
        bag, 6, bag.distances_to(initial_centers).min(1)
    )
    new_centers = traversal.extend_centers(points, initial_centers.centers(spark), 6)
    assert _center_ids(new_centers) == bag.ids[center_indices].tolist()
    assert traversal.extend_centers(
        points, initial_centers[:0].centers(spark), 6
    ).isEmpty()


def test_centers_needed_for_target_radius(spark):
    point_set = make_edge_case_points(extremes=False)
    radii = np.array(brute_force.traversal(point_set, len(point_set))[1])
    stop_indices = {
        divisor: np.argmax(radii <= radii[0] / divisor) for divisor in (1, 2, 8)
    }
    expected = [
        (divisor, radii[0] / divisor, n + 1, radii[n])
        for divisor, n in stop_indices.items()
    ]
    assert (
        collect_sorted(
            traversal.centers_needed(point_set.frame(spark), list(stop_indices))
        )
        == expected
    )
    duplicates = PointSet.of([(1, 1)] * 2).frame(spark)
    assert collect_sorted(traversal.centers_needed(duplicates, [2])) == [(2, 0, 1, 0)]


@pytest.mark.parametrize("local_limit", [0, kcenter.MAX_LOCAL_CORESET])
def test_two_round_centers_are_independent_of_partitioning(
    points, bag, monkeypatch, local_limit
):
    monkeypatch.setattr(kcenter, "MAX_LOCAL_CORESET", local_limit)
    expected = brute_force.two_round_centers(bag, 9, 7).ids.tolist()
    assert _center_ids(kcenter.kcenter_centers(points.repartition(3), 9, 7)) == expected


def test_grouped_radius_uses_per_group_centers(points, bag, salting):
    grouped = points.selectExpr("*", "x > 0 AS g", "pmod(point_id, 3) AS part")
    groups = {key: bag[(bag.xy[:, 0] > 0) == key] for key in (False, True)}
    expected = [
        (
            key,
            group.distances_to(brute_force.two_round_centers(group, 5, 3)).min(1).max(),
        )
        for key, group in groups.items()
    ]
    assert collect_sorted(kcenter.kcenter_radius_by(grouped, 5, ["g"])) == expected


def test_zero_radius_skips_grid_or_raises_in_strict_mode(spark):
    points = PointSet.of([(1, 1)] * 5 + [(2, 2)]).frame(spark)
    assert collect_sorted(kcenter.auto_radius_outliers(points, 3, 2, 2)) == [
        (6, 0, None, None)
    ]
    assert collect_sorted(kcenter.auto_radius_exact_outliers(points, 3, 2, 2)) == [
        (6, 2, 2, 1, 0)
    ]
    with pytest.raises(ValueError, match="radius is 0"):
        kcenter.auto_radius_outliers(points, 3, 2, 2, strict=True)


def test_empty_input_returns_null_radius(spark):
    empty_df = PointSet.of([]).frame(spark)
    assert collect_sorted(kcenter.auto_radius_outliers(empty_df, 3, 2, 2)) == [
        (0, None, None, None)
    ]
    assert collect_sorted(kcenter.compare_splits(empty_df, 2, [1, 4])) == [
        (1, 0, None),
        (4, 0, None),
    ]


@pytest.mark.parametrize(("k", "parts"), [(0, 1), (1, 0), (1.5, 1)])
def test_rejects_invalid_parameters(points, k, parts):
    with pytest.raises(ValueError, match="must be"):
        kcenter.kcenter_centers(points, k, parts)
