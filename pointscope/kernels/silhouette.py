"""Silhouette scores and mean distances for clusters summarized as ``x, y, weight`` rows."""

from __future__ import annotations

import heapq
from collections.abc import Iterable
from functools import reduce

import numpy as np

from pointscope.kernels.geometry import iter_blocks, length


def build_proxies(cells: np.ndarray, n_proxies: int) -> np.ndarray:
    """Summarize weighted positions as at most ``n_proxies`` weighted centroids.

    Repeatedly bisects the group with the largest total distance to its centroid, so heavily
    duplicated points and distant outliers end up in their own groups.
    """
    if len(cells) <= n_proxies:
        return cells
    xy, weight = cells[:, :2], cells[:, 2]

    def make_heap_entry(rows: np.ndarray) -> tuple:
        total_weight = weight[rows].sum()
        mean = weight[rows] @ xy[rows] / total_weight
        extent = np.ptp(xy[rows], axis=0)
        total_dist = (
            weight[rows] @ length(*(xy[rows] - mean).T) if extent.any() else 0.0
        )
        return -total_dist, rows[0], rows, extent.argmax(), (*mean, total_weight)

    heap = [make_heap_entry(np.arange(len(cells)))]
    while len(heap) < n_proxies and heap[0][0] < 0:
        *_, rows, axis, centroid = heapq.heappop(heap)
        coords = xy[rows, axis]
        is_above = coords > np.clip(
            centroid[axis], coords.min(), np.nextafter(coords.max(), -np.inf)
        )
        heapq.heappush(heap, make_heap_entry(rows[is_above]))
        heapq.heappush(heap, make_heap_entry(rows[~is_above]))
    return np.array([centroid for *_, centroid in heap])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return length(a[:, :1] - b[:, 0], a[:, 1:2] - b[:, 1])


def is_nearest_cluster_candidate(
    proxies: np.ndarray, cluster_stats: np.ndarray
) -> np.ndarray:
    """Flag the clusters (rows of ``mean_x, mean_y, spread``) that may be nearest to some proxy.

    The mean distance to a cluster is at least the distance to its centroid, and exceeds that by at
    most the cluster's spread.
    """
    lower_bound = _distances(proxies, cluster_stats)
    return (
        lower_bound
        <= (lower_bound + cluster_stats[:, 2]).min(1, initial=np.inf, keepdims=True)
    ).any(0)


def _sum_distances(proxies: np.ndarray, other: np.ndarray) -> np.ndarray:
    weighted_dists = (
        _distances(proxies[block], other) * other[:, 2]
        for block in iter_blocks(len(proxies), 16)
    )
    return np.concatenate([block.sum(1) for block in weighted_dists])


def mean_silhouette(proxies: np.ndarray, other_clusters: Iterable[np.ndarray]) -> float:
    """Return the weighted mean silhouette of a cluster's proxies against one or more clusters."""
    n_points = proxies[:, 2].sum()
    if n_points == 1:
        return 0.0
    intra_dist = _sum_distances(proxies, proxies) / (n_points - 1)
    mean_dists = (
        _sum_distances(proxies, other) / other[:, 2].sum() for other in other_clusters
    )
    inter_dist = reduce(np.minimum, mean_dists)
    max_dist = np.maximum(intra_dist, inter_dist)
    return float(
        proxies[:, 2]
        @ ((inter_dist - intra_dist) / np.where(max_dist > 0, max_dist, 1))
        / n_points
    )
