"""Tests for k-center with an outlier budget, against brute force and on synthetic clusters."""

import numpy as np
import pytest

from pointscope.operators.budget import kcenter_with_budget
from tests import brute_force
from tests.samples import PointSet, collect_sorted


@pytest.mark.parametrize(("k", "budget"), [(1, 0), (1, 3), (2, 1), (3, 0), (3, 3)])
def test_radius_is_at_most_twice_optimal(spark, k, budget):
    rng = np.random.default_rng(10 * k + budget)
    point_set = PointSet.of([*rng.integers(-6, 7, (9, 2)), (0, 0), (0, 0), (1e9, -1e9)])
    rows = kcenter_with_budget(point_set.frame(spark), k, budget).collect()
    center_idx = [row.point_id - 1 for row in rows if row.role == "center"]
    assert (
        len(np.unique(point_set.xy[center_idx], axis=0)) == k
        and len(rows) <= k + budget
    )
    assert {row.radius for row in rows} == {
        brute_force.trimmed_radius(point_set, center_idx, budget)
    }
    assert rows[0].radius <= 2 * brute_force.optimal_radius(point_set, k, budget)


@pytest.mark.parametrize("n_strays", [10, 2_500, 20_000])
def test_outliers_are_discarded_instead_of_selected_as_centers(
    spark, other_layout, n_strays
):
    rng = np.random.default_rng(4)
    blobs = [rng.uniform(-5, 5, (200, 2)) + (300 * n, 0) for n in range(3)]
    point_set = PointSet.of(
        np.concatenate([rng.uniform(2e3, 9e4, (n_strays, 2)), *blobs])
    )
    rows = sorted(kcenter_with_budget(point_set.frame(spark), 3, n_strays).collect())
    centers = point_set[
        np.isin(point_set.ids, [row.point_id for row in rows if row.role == "center"])
    ]
    discarded_ids = sorted(row.point_id for row in rows if row.role == "discarded")
    assert discarded_ids == list(range(1, n_strays + 1))
    assert len(centers) == 3
    assert {row.radius for row in rows} == {
        point_set[n_strays:].distances_to(centers).min(1).max()
    }
    assert rows[0].radius < 10
    if n_strays == 2_500:
        other_layout_df = kcenter_with_budget(
            point_set.frame(other_layout), 3, n_strays
        )
        assert sorted(other_layout_df.collect()) == rows


@pytest.mark.parametrize("n_points", [0, 2])
def test_nothing_is_discarded_when_k_exceeds_point_count(spark, n_points):
    points = PointSet.of([(0, 0), (5, 5)][:n_points]).frame(spark)
    roles = collect_sorted(kcenter_with_budget(points, 3, 10), "role")
    assert roles == [("center",)] * n_points
