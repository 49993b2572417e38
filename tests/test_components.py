"""Tests for connected components on tiles over the per-task link limit, against brute force."""

import numpy as np

from pointscope.operators import components
from tests import brute_force
from tests.samples import collect_by_key, frame

LINKS_SCHEMA = ", ".join(f"{name} BIGINT" for name in components.LINK_COLUMNS)


def test_tasks_stay_within_link_limit_on_skewed_tiles(spark, salting, monkeypatch):
    merge_tile = components._merge_tile
    max_links = 120
    n_nodes = 400

    def merge_with_size_check(links):
        assert len(links) <= max_links
        return merge_tile(links)

    monkeypatch.setattr(components, "TILE_LINKS", max_links)
    monkeypatch.setattr(components, "_merge_tile", merge_with_size_check)
    chain = [(n, n + 1) for n in range(150)]
    star = [(250, n) for n in range(160, 250)]
    random_edges = np.random.default_rng(0).integers(260, n_nodes, (70, 2)).tolist()
    edges = [*chain, *star, *star, *random_edges, (155, 155), (3, 399)]
    ids = np.random.default_rng(1).permutation(n_nodes) - 100
    cell = np.where(np.arange(n_nodes) < 380, 0, 1000)
    links = frame(
        spark,
        LINKS_SCHEMA,
        [(cell[a], 0, ids[a], cell[b], 0, ids[b]) for a, b in edges],
    )

    adjacency = np.eye(n_nodes, dtype=bool)
    adjacency[*zip(*edges)] = True
    labels = brute_force.components(adjacency | adjacency.T)
    roots = {node: ids[labels == label].min() for node, label in zip(ids, labels)}
    expected = {node: root for node, root in roots.items() if node != root}
    assert (
        collect_by_key(components.find_connected_components(links), "_root", "_member")
        == expected
    )
