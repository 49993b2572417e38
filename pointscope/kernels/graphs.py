"""Graph algorithms on the edge list of a single tile."""

from __future__ import annotations

import numpy as np


def connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of the edges ``(src, dst)`` and the lowest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return nodes, nodes[root]


def component_roots_by_name(
    names: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Map each index of ``names`` to the index of the lowest name in its connected component."""
    order = np.argsort(names)
    rank = np.argsort(order)
    root_idx = np.arange(len(names))
    node, root = connected_components(rank[src], rank[dst])
    root_idx[order[node]] = order[root]
    return root_idx


def peel_low_degree_nodes(
    node: np.ndarray,
    degree: np.ndarray,
    neighbor: np.ndarray,
    m: int,
    external_node: np.ndarray,
    external_round: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remove nodes of degree at most ``m`` in synchronous rounds until none remain (k-core peeling).

    Each edge gives a ``node``, its initial ``degree`` and a ``neighbor`` that counts toward it.
    Neighbors absent from ``node`` are removed only as scheduled by ``external_node`` and
    ``external_round``. Returns the removed nodes, their removal rounds, and their degrees at the
    start of those rounds.
    """
    nodes, first_edge, node_idx = np.unique(
        node, return_index=True, return_inverse=True
    )
    degree = degree[first_edge]
    neighbor_order = np.argsort(neighbor)
    neighbor = neighbor[neighbor_order]
    node_idx = node_idx[neighbor_order]
    removal_round = np.zeros(len(nodes), np.int32)
    current_round = 1
    to_remove = np.flatnonzero(degree <= m)
    while len(to_remove) or (external_round >= current_round).any():
        if not len(to_remove):
            current_round = external_round[external_round >= current_round].min()
        removal_round[to_remove] = current_round
        removed_nodes = np.concatenate(
            [nodes[to_remove], external_node[external_round == current_round]]
        )
        start = np.searchsorted(neighbor, removed_nodes)
        stop = np.searchsorted(neighbor, removed_nodes, "right")
        n_edges = stop - start
        affected = node_idx[
            np.repeat(stop - n_edges.cumsum(), n_edges) + np.arange(n_edges.sum())
        ]
        affected, decrement = np.unique(
            affected[removal_round[affected] == 0], return_counts=True
        )
        degree[affected] -= decrement
        current_round = current_round + 1
        to_remove = affected[degree[affected] <= m]
    is_removed = removal_round > 0
    return nodes[is_removed], removal_round[is_removed], degree[is_removed]
