"""Tests for the per-task cell grid against brute-force pairwise distances."""

import numpy as np
import pytest

from pointscope.functions.geometry import clique_reach, clique_side
from pointscope.kernels import cells
from tests.samples import PointSet


def _make_grid(point_set, plane, d):
    i, j = np.floor(point_set.xy / clique_side(d)).astype(np.int64).T
    return cells.CellGrid(plane, i, j, clique_reach(d))


@pytest.mark.parametrize("d", [1e-6, 5.0, 40.0])
def test_neighbor_counts_and_links_match_brute_force_per_plane(bag, monkeypatch, d):
    monkeypatch.setattr(cells, "PAIR_BLOCK", 50)
    plane = np.random.default_rng(0).integers(0, 3, len(bag))
    grid = _make_grid(bag, plane, d)
    is_neighbor = bag.distances <= d
    counts = grid.count_neighbors(*bag.xy.T, np.ones(len(bag), int), d, 6)
    assert (
        counts.clip(max=7)
        == (is_neighbor & (plane[:, None] == plane)).sum(1).clip(max=7)
    ).all()
    for next_plane in (False, True):
        a, b = (
            grid.cell[rows]
            for rows in np.nonzero(is_neighbor & (plane[:, None] + next_plane == plane))
        )
        actual = grid.linked(*bag.xy.T, *grid.pairs(next_plane=next_plane), d)
        assert sorted(zip(*actual)) == sorted(set(zip(a[a < b], b[a < b])))


@pytest.mark.parametrize(("last_y", "n_links"), [(0.0, 1), (0.1, 0)])
def test_link_detection_checks_last_point_in_dense_cell(last_y, n_links):
    point_set = PointSet.of([*((0, n / 100) for n in range(200)), (6, last_y), (16, 0)])
    grid = _make_grid(point_set, np.zeros(len(point_set), int), 10.0)
    assert len(grid.linked(*point_set.xy.T, *grid.pairs(), 10.0)[0]) == n_links
