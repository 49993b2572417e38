"""Tests for capacity-constrained assignment against brute force and per-point min-cost flow."""

import math
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pointscope.kernels.transport import solve_min_cost_flow, solve_flow_from_prices
from pointscope.operators.capacity import assign_with_capacity
from pointscope.queries.jobs import capacity_assignment_job
from pointscope.sources.tables import load_centers, load_points
from tests.samples import PointSet, make_edge_case_points, collect_sorted

CENTERS = PointSet.of(
    [(40, -15), (40, -15), (0, 0), (-100, -100), (120, 90), (500, 500), (-60, 400)]
)


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.integers(0, 10**6), st.integers(1, 4), st.integers(0, 1), st.sampled_from([1, 9])
)
def test_flow_cost_matches_brute_force_minimum(seed, k, extra_capacity, price_steps):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(1, 3, rng.integers(1, 4))
    costs = rng.integers(0, 6, (len(sizes), k)) / 3
    capacity = -(-sizes.sum() // k) + extra_capacity
    initial_prices = rng.integers(0, price_steps, k) / 3
    flows, prices = solve_flow_from_prices(costs, sizes, capacity, initial_prices)
    assert (
        flows.min() >= 0
        and (flows.sum(1) == sizes).all()
        and flows.sum(0).max() <= capacity
    )

    group_idx = np.repeat(np.arange(len(sizes)), sizes)
    assignments = product(range(k), repeat=len(group_idx))
    min_cost = min(
        costs[group_idx, c].sum()
        for c in assignments
        if np.bincount(c).max() <= capacity
    )
    assert (flows * costs).sum() == pytest.approx(min_cost)
    assert sizes @ (costs + prices).min(1) - capacity * prices.sum() == pytest.approx(
        min_cost
    )


@pytest.mark.parametrize(
    ("k", "slack", "steps"), [(60, 1, 4), (60, 1.3, 4), (200, 1.1, 10**6)]
)
def test_dual_prices_certify_optimal_flow_with_many_centers(k, slack, steps):
    rng = np.random.default_rng(k)
    offsets = rng.integers(0, steps, (3 * k, 1, 2)) - rng.integers(0, 3 * steps, (k, 2))
    costs = np.linalg.norm(offsets, axis=2)
    sizes = k * rng.integers(1, 50, 3 * k)
    sizes[0] = sizes.sum() // (2 * k) * k
    capacity = math.ceil(slack * sizes.sum() / k)
    for initial_prices in (np.zeros(k), steps * rng.random(k)):
        flows, prices = solve_flow_from_prices(costs, sizes, capacity, initial_prices)
        assert (
            flows.min() >= 0
            and (flows.sum(1) == sizes).all()
            and flows.sum(0).max() <= capacity
        )
        lower_bound = sizes @ (costs + prices).min(1) - capacity * prices.sum()
        assert prices.min() >= 0 and (flows * costs).sum() == pytest.approx(
            lower_bound, rel=1e-9
        )


def _assert_near_optimal(assigned, point_set, centers, slack, tolerance):
    ids, ranks, dists = zip(*collect_sorted(assigned))
    distances = point_set.distances_to(centers)
    center_idx = np.searchsorted(centers.ids, ranks)
    capacity = math.ceil(slack * len(point_set) / len(centers))
    assert (
        list(ids) == point_set.ids.tolist()
        and np.bincount(center_idx).max() <= capacity
    )
    assert list(dists) == distances[np.arange(len(point_set)), center_idx].tolist()
    flows, _ = solve_min_cost_flow(distances, np.ones(len(point_set), int), capacity)
    assert sum(dists) <= (flows * distances).sum() * (1 + tolerance + 1e-9)


@pytest.mark.parametrize(("slack", "tolerance"), [(1.25, 0.005), (1, 0), (7, 0.005)])
def test_coincident_points_are_split_across_centers_at_near_optimal_cost(
    spark, slack, tolerance
):
    point_set = make_edge_case_points(extremes=False)
    assigned = assign_with_capacity(
        point_set.frame(spark), CENTERS.centers(spark), slack, tolerance
    )
    _assert_near_optimal(assigned, point_set, CENTERS, slack, tolerance)


def test_assignment_is_near_optimal_across_multiple_distance_blocks(spark, monkeypatch):
    monkeypatch.setattr("pointscope.operators.capacity.BLOCK_DISTANCES", 1000)
    point_set = make_edge_case_points(extremes=False)
    centers = PointSet.of(list(product(range(-200, 200, 50), repeat=2)))
    assigned = assign_with_capacity(point_set.frame(spark), centers.centers(spark))
    _assert_near_optimal(assigned, point_set, centers, 1.25, 0.005)


def test_raises_when_driver_aggregates_exceed_limit(spark, points, monkeypatch):
    monkeypatch.setattr("pointscope.operators.capacity.MAX_SUMS", 10)
    with pytest.raises(ValueError, match="larger tolerance"):
        assign_with_capacity(points, CENTERS.centers(spark))


def test_empty_points_or_centers_return_no_rows(spark, points):
    centers = CENTERS.centers(spark)
    for inputs in [(points.limit(0), centers), (points, centers.limit(0))]:
        assigned = assign_with_capacity(*inputs)
        assert assigned.isEmpty() and [dtype for _, dtype in assigned.dtypes][1:] == [
            "int",
            "double",
        ]


def test_query_cost_is_within_tolerance(spark, data_dir):
    def to_point_set(df):
        rows = collect_sorted(df)
        return PointSet(
            np.array([row[0] for row in rows]), np.array([row[1:] for row in rows])
        )

    point_set = to_point_set(load_points(spark, data_dir))
    centers = to_point_set(load_centers(spark, data_dir, "square"))
    _assert_near_optimal(
        capacity_assignment_job(spark, data_dir), point_set, centers, 1.25, 0.005
    )
