"""Brute-force reference implementations that use full distance matrices."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from tests.samples import PointSet


def cells(points: PointSet, d: float) -> np.ndarray:
    """Return each point's grid cell."""
    return np.floor(points.xy / (d / (2 * np.sqrt(2)))).astype(np.int64)


def block_totals(
    points: PointSet, d: float, reference: PointSet | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``n3`` and ``n7``, the counts in the 3x3 and 7x7 cell blocks around each point."""
    cell_dist = np.abs(
        cells(points, d)[:, None] - cells(points if reference is None else reference, d)
    ).max(2)
    return (cell_dist <= 1).sum(1), (cell_dist <= 3).sum(1)


def grid_counts(points: PointSet, d: float, m: int) -> tuple[int, int]:
    """Count the sure outliers and the uncertain points."""
    n3, n7 = block_totals(points, d)
    return int((n7 <= m).sum()), int(((n3 <= m) & (n7 > m)).sum())


def traversal(
    points: PointSet, k: int, min_dist: np.ndarray | None = None
) -> tuple[list[int], list[float]]:
    """Return the farthest-first center indices and the covering radius after each selection."""
    min_dist = np.full(len(points), np.inf) if min_dist is None else min_dist
    center_indices, radii = [], []
    while len(center_indices) < k and min_dist.max(initial=0) > 0:
        center_indices.append(int(min_dist.argmax()))
        min_dist = np.minimum(min_dist, points.distances[center_indices[-1]])
        radii.append(float(min_dist.max()))
    return center_indices, radii


def two_round_centers(points: PointSet, k: int, n_partitions: int) -> PointSet:
    """Select centers within each partition, then select the final centers from their union."""
    groups = (
        np.flatnonzero(points.ids % n_partitions == partition)
        for partition in range(n_partitions)
    )
    coreset = points[
        np.sort(np.concatenate([g[traversal(points[g], k)[0]] for g in groups]))
    ]
    return coreset[traversal(coreset, k)[0]]


def components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a reflexive adjacency matrix with its component's lowest index."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, len(labels)).min(
            1, initial=len(labels)
        )
        if (min_labels == labels).all():
            return labels
        labels = min_labels


def stable_clusters(
    points: PointSet, m: int, min_size: int, radii: list[float]
) -> list[tuple]:
    """Return the most stable clusters as (ids, radius, stability), top-down over halving radii."""
    core_dist = np.sort(points.distances)[:, m]

    def split_cluster(members: np.ndarray, radius: float) -> list[np.ndarray]:
        members = members[core_dist[members] <= radius]
        cell = np.floor(points.xy[members] / radius)
        labels = components(np.abs(cell[:, None] - cell).max(2) <= 1)
        children = (members[labels == label] for label in np.unique(labels))
        return [child for child in children if len(child) >= min_size]

    def select_clusters(members: np.ndarray, start_level: int) -> list[tuple]:
        children, level, stability = [members], start_level, 0.0
        while len(children) == 1:
            stability += len(children[0]) / (2 * radii[level])
            level += 1
            children = (
                split_cluster(children[0], radii[level]) if level < len(radii) else []
            )
        descendants = [
            cluster for child in children for cluster in select_clusters(child, level)
        ]
        if stability >= sum(cluster[2] for cluster in descendants):
            return [(points.ids[members], radii[start_level], stability)]
        return descendants

    return select_clusters(np.arange(len(points)), 0)


def peel_outliers(points: PointSet, d: float, m: int) -> list[tuple[int, int, int]]:
    """Remove outliers iteratively and return (id, round, neighbor count) for each."""
    removed, step = [], 1
    while (is_outlier := (counts := points.neighbors(d)) <= m).any():
        removed += [
            (point_id, step, count)
            for point_id, count in points.keyed(counts, is_outlier).items()
        ]
        points, step = points[~is_outlier], step + 1
    return sorted(removed)


def area_under_roc(scores: np.ndarray, is_positive: np.ndarray) -> float:
    """Return ROC AUC: the probability that a positive outscores a negative, ties counting half."""
    return float(
        (np.sign(scores[is_positive, None] - scores[~is_positive]).mean() + 1) / 2
    )


def greedy_cover(coverage: np.ndarray) -> np.ndarray:
    """Run greedy set cover on a site-by-point matrix and return each site's marginal gain."""
    gains = np.zeros(len(coverage), int)
    while coverage.any():
        best = coverage.sum(1).argmax()
        gains[best], coverage = coverage[best].sum(), coverage[:, ~coverage[best]]
    return gains


def silhouettes(points: PointSet, centers: PointSet) -> dict[int, tuple[int, float]]:
    """Return (size, mean silhouette) keyed by center id. Requires at least two clusters."""
    used_centers, labels, sizes = np.unique(
        points.distances_to(centers).argmin(1), return_inverse=True, return_counts=True
    )
    is_member = labels[:, None] == np.arange(len(used_centers))
    dist_sums = np.column_stack(
        [points.distances_to(points[members]).sum(1) for members in is_member.T]
    )
    intra_dist = dist_sums[is_member] / np.maximum(sizes[labels] - 1, 1)
    inter_dist = np.where(is_member, np.inf, dist_sums / sizes).min(1)
    scores = (
        (sizes[labels] > 1)
        * (inter_dist - intra_dist)
        / np.maximum(intra_dist, inter_dist)
    )
    return dict(
        zip(
            centers.ids[used_centers].tolist(),
            zip(sizes, np.bincount(labels, scores) / sizes),
        )
    )


def track_clusters(
    points: PointSet, day: np.ndarray, d: float, m: int
) -> tuple[list[tuple], list[tuple]]:
    """Return clusters as (id, day, size, in-degree, out-degree, track), and the linked id pairs."""
    is_core = ((points.distances <= d) & (day[:, None] == day)).sum(1) > m
    cores, day = points[is_core], day[is_core]
    is_near = cores.distances <= d
    day_diff = day - day[:, None]
    cluster_ids = cores.ids[components(is_near & (day_diff == 0))]
    track_ids = cores.ids[components(is_near & (abs(day_diff) <= 1))]
    links = sorted(
        set(map(tuple, cluster_ids[np.argwhere(is_near & (day_diff == 1))].tolist()))
    )
    sources, targets = ([link[side] for link in links] for side in (0, 1))
    clusters = zip(*np.unique(cluster_ids, return_index=True, return_counts=True))
    rows = [
        (c, day[i], n, targets.count(c), sources.count(c), track_ids[i])
        for c, i, n in clusters
    ]
    return rows, links


def trimmed_radius(
    points: PointSet, center_indices: list[int], n_outliers: int
) -> float:
    """Return the centers' covering radius, excluding the ``n_outliers`` farthest points."""
    return np.sort(points.distances[center_indices].min(0))[::-1][n_outliers:].max(
        initial=0
    )


def optimal_radius(points: PointSet, k: int, n_outliers: int = 0) -> float:
    """Return the minimum trimmed radius over all choices of ``k`` points as centers."""
    choices = combinations(range(len(points)), min(k, len(points)))
    return min(trimmed_radius(points, list(choice), n_outliers) for choice in choices)
