"""Tests for grid operators and grid-based density measures."""

from collections import Counter
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.errors import PySparkException

from pointscope.operators import density, grid
from tests import brute_force
from tests.samples import (
    FIFTEEN_POINTS,
    PointSet,
    collect_by_key,
    frame,
    collect_sorted,
)


def test_cell_classification_and_ranking_match_worked_example(spark):
    points = PointSet.of(FIFTEEN_POINTS).frame(spark)
    assert collect_sorted(grid.classify_cells(points, 1, 3)) == [
        (1, 2, 1, 3, 7, "uncertain"),
        (1, 11, 1, 1, 5, "uncertain"),
        (2, 2, 1, 3, 7, "uncertain"),
        (2, 3, 1, 3, 7, "uncertain"),
        (3, 14, 2, 2, 3, "sure"),
        (4, 3, 4, 4, 7, "inlier"),
        (4, 9, 1, 2, 3, "sure"),
        (4, 10, 1, 2, 3, "sure"),
        (9, 13, 1, 1, 3, "sure"),
        (11, 11, 1, 2, 3, "sure"),
        (12, 12, 1, 2, 3, "sure"),
    ]
    sparsest = [(row.i, row.j) for row in grid.sparsest_cells(points, 1, 5).collect()]
    assert sparsest == [(1, 2), (1, 11), (2, 2), (2, 3), (4, 9)]


def test_cell_indices_round_down(spark):
    points = PointSet.of([(-0.1, -0.0), (0.1, -3.6)]).frame(spark)
    assert collect_sorted(grid.assign_cells(points, 10), "i", "j") == [(-1, 0), (0, -2)]


def test_cell_index_overflow_raises_instead_of_merging_cells(spark):
    assert (
        grid.cell_counts(
            PointSet.of([(1e-3, 0), (2e-3, 0)]).frame(spark), 1e-12
        ).count()
        == 2
    )
    with pytest.raises(PySparkException, match="too small"):
        grid.cell_counts(PointSet.of([(1e9, 0)]).frame(spark), 1e-12).collect()


@pytest.mark.parametrize("d", [0.5, 10, 70])
def test_block_totals_determine_status_and_bound_neighbor_counts(
    points, bag, salting, d
):
    n3, n7 = brute_force.block_totals(bag, d)
    status = collect_by_key(grid.approx_outliers(points, d, 5), "status")
    assert status == bag.keyed(np.where(n7 <= 5, "sure", "uncertain"), n3 <= 5)
    assert ((n3 <= bag.neighbors(d)) & (bag.neighbors(d) <= n7)).all()


@pytest.mark.parametrize("d", [0, -1, float("nan"), float("inf"), None, True])
def test_rejects_invalid_radius(points, d):
    with pytest.raises(ValueError, match="d must be"):
        grid.cell_counts(points, d)


def test_thinning_preserves_total_weight_and_outliers(points, bag):
    weights = collect_by_key(density.thin_cells(points, 10, 5), "weight")
    assert sum(weights.values()) == pytest.approx(len(bag))
    assert len(weights) < len(bag) - 300
    assert all(weights[point_id] == 1 for point_id in bag.ids[bag.neighbors(10) <= 5])


def test_pyramid_levels_halve_the_resolution(points, bag):
    base = brute_force.cells(bag, 10)
    expected = Counter(
        (level, *cell) for level in range(10) for cell in (base >> level).tolist()
    )
    pyramid = collect_sorted(density.grid_pyramid(points, 10, 10))
    assert {row[:3]: row[3] for row in pyramid} == expected


def test_density_peaks_break_ties_by_lowest_cell(spark):
    points = PointSet.of([(1, 1)] * 7 + [(8, 1)] * 7 + [(100, 1)] * 5).frame(spark)
    assert collect_sorted(density.density_peaks(points, 10, 5)) == [(0, 0, 7, 7)]


def test_density_shift_assigns_boundary_timestamp_to_later_period(spark):
    boundary = datetime(2025, 3, 10, tzinfo=timezone.utc)
    rows = [(0.0, 0.0, boundary)] * 2 + [
        (50.0, 0.0, boundary - timedelta(microseconds=1))
    ] * 2
    points = frame(
        spark, "x DOUBLE, y DOUBLE, observed_at TIMESTAMP", [*rows, (0.0, 0.0, None)]
    )
    shifts = collect_sorted(density.density_shift(points, 10, 1, boundary))
    assert shifts == [(0, 0, 0, 2, "appeared"), (14, 0, 2, 0, "vanished")]


def test_approx_neighbor_counts_are_within_exact_bounds(points, bag, salting):
    counts = collect_by_key(
        density.approx_neighbor_counts(points, 100, 10), "neighbors"
    )
    estimates = np.array([counts[point_id] for point_id in bag.ids])
    assert ((bag.neighbors(90) <= estimates) & (estimates <= bag.neighbors(110))).all()


def test_approx_grid_sizes_are_within_tolerance(spark):
    point_set = PointSet.of(np.random.default_rng(0).normal(0, 100, (40_000, 2)))
    estimates = density.approx_grid_sizes(point_set.frame(spark), [1, 30, 300])
    for d, n_points, n_cells in collect_sorted(estimates):
        exact = len(np.unique(brute_force.cells(point_set, d), axis=0))
        assert n_points == len(point_set) and abs(n_cells - exact) <= 0.03 * exact
    assert collect_sorted(
        density.approx_grid_sizes(PointSet.of([]).frame(spark), [1])
    ) == [(1, 0, 0)]


def test_incremental_update_reclassifies_only_within_three_cells_of_new_points(
    spark, bag
):
    old, new = bag[3:], bag[:3]
    count_dfs = (grid.cell_counts(batch.frame(spark), 10) for batch in (old, new))
    delta = grid.compute_count_deltas(*count_dfs, 5).first()
    expected = np.subtract(
        brute_force.grid_counts(bag, 10, 5), brute_force.grid_counts(old, 10, 5)
    )
    assert (delta.n_points, delta.n_sure, delta.n_uncertain) == (3, *expected)
    cells = np.unique(brute_force.cells(bag, 10), axis=0)
    cell_distances = (
        np.abs(cells[:, None] - brute_force.cells(new, 10)).max(axis=2).min(axis=1)
    )
    assert delta.n_cells == (cell_distances <= 3).sum() < len(cells) / 4
