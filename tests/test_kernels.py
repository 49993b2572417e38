"""Property-based tests for task-local kernels, using generated inputs with many ties."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pointscope.kernels import kdtree
from pointscope.kernels.batches import split_groups
from pointscope.kernels.covering import min_enclosing_circle_center
from pointscope.kernels.graphs import connected_components, peel_low_degree_nodes
from pointscope.kernels.traversal import farthest_first_traversal
from tests import brute_force
from tests.samples import PointSet

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=150
)

coordinate = st.one_of(st.integers(-6, 6), st.floats(-1e9, 1e9))
lattice_coordinate = st.integers(-6, 6)


def point_sets(elements=coordinate, max_size=60):
    return st.lists(st.tuples(elements, elements), min_size=1, max_size=max_size).map(
        PointSet.of
    )


@deterministic_settings
@given(point_sets(), point_sets(), st.integers(1, 7), st.integers(1, 9))
def test_kdtree_finds_nearest_and_breaks_ties_by_lowest_index(
    targets, probes, k, leaf_size
):
    tree = kdtree.KDTree(*targets.xy.T, leaf_size)
    probe_indices, neighbor_indices, neighbor_distances = tree.nearest(*probes.xy.T, k)
    distances = probes.distances_to(targets)
    assert (
        neighbor_indices.tolist()
        == np.argsort(distances, kind="stable")[:, :k].ravel().tolist()
    )
    assert (
        neighbor_distances.tolist()
        == distances[probe_indices, neighbor_indices].tolist()
    )


def test_kdtree_splits_search_when_bounding_boxes_cannot_be_pruned(monkeypatch):
    monkeypatch.setattr(kdtree, "FRONTIER", 16)
    angle = np.linspace(0, 2 * np.pi, 500)
    ring = PointSet.of(np.column_stack([np.cos(angle), np.sin(angle)]))
    probes = PointSet.of(np.random.default_rng(1).normal(0, 1e-9, (40, 2)))
    _, neighbor_indices, _ = kdtree.KDTree(*ring.xy.T, 4).nearest(*probes.xy.T, 3)
    expected = np.argsort(probes.distances_to(ring), kind="stable")[:, :3]
    assert neighbor_indices.tolist() == expected.ravel().tolist()


def test_kdtree_partitions_collinear_points_evenly():
    x = np.r_[np.zeros(1000), -1e6, 1e6]
    y = np.r_[np.arange(1000.0), 0, 0]
    assert np.bincount(kdtree.KDTree(x, y, 100).locate(x, y)).max() < 140


@deterministic_settings
@given(st.lists(st.tuples(st.sampled_from("ab"), st.integers(0, 3))), st.integers(1, 5))
def test_split_groups_preserves_groups_across_batch_boundaries(keys, batch_size):
    table = pa.Table.from_pylist([{"name": name, "n": n} for name, n in sorted(keys)])
    groups = split_groups(table.to_batches(batch_size), ["name", "n"])
    assert [group.num_rows for group in groups] == [
        keys.count(key) for key in sorted(set(keys))
    ]


@deterministic_settings
@given(point_sets(max_size=9), st.integers(1, 3))
def test_traversal_radius_is_at_most_twice_optimal(point_set, k):
    table = pa.table(
        {"point_id": point_set.ids, "x": point_set.xy[:, 0], "y": point_set.xy[:, 1]}
    )
    centers = farthest_first_traversal(table[::-1], k).to_pydict()
    center_indices, radii = brute_force.traversal(point_set, k)
    assert (centers["point_id"], centers["radius"]) == (
        point_set.ids[center_indices].tolist(),
        radii,
    )
    assert sum(centers["weight"]) == len(point_set)
    assert radii[-1] <= 2.000001 * brute_force.optimal_radius(point_set, k)


@deterministic_settings
@given(point_sets(max_size=20))
def test_min_enclosing_circle_center_is_locally_optimal(point_set):
    center = np.array(min_enclosing_circle_center(*point_set.xy.T))
    radius = point_set.distances_to(PointSet.of(center)).max()
    perturbed = PointSet.of(
        center + np.random.default_rng(0).normal(0, radius / 100, (200, 2))
    )
    assert radius <= point_set.distances_to(perturbed).max(0).min() * (1 + 1e-6) + 1e-6


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1))
def test_components_are_labeled_by_lowest_node_id(edges):
    src, dst = np.array(edges).T
    adjacency = np.eye(31, dtype=bool)
    adjacency[src, dst] = adjacency[dst, src] = True
    nodes, roots = connected_components(src, dst)
    assert roots.tolist() == brute_force.components(adjacency)[nodes].tolist()


@deterministic_settings
@given(point_sets(lattice_coordinate), st.integers(0, 6))
def test_peel_low_degree_nodes_matches_brute_force(point_set, m):
    src, dst = np.nonzero(point_set.distances <= 2)
    empty = np.empty(0, int)
    removed = peel_low_degree_nodes(
        point_set.ids[src],
        point_set.neighbors(2)[src],
        point_set.ids[dst],
        m,
        empty,
        empty,
    )
    assert list(zip(*removed)) == brute_force.peel_outliers(point_set, 2, m)
