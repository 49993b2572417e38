"""A balanced k-d tree with vectorized, level-by-level construction and search."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from pointscope.kernels.batches import rank_within_group
from pointscope.kernels.geometry import iter_blocks, find_nearest_centers, length

# (probe, node) pairs per batch. Bounds memory; larger searches are split, never truncated.
FRONTIER = 1 << 13

# Up to this many points, a brute-force scan is faster than a tree search.
MAX_SCANNED_POINTS = 256


def choose_leaf_size(k: int) -> int:
    """Return a leaf size at which a probe's own leaf gives a tight initial k-NN distance bound."""
    return 8 + 2 * k


def _split_key(along_x: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Build a complex key, which sorts lexicographically, so collinear points also split evenly."""
    key = np.where(along_x, x, y).astype(complex)
    key.imag = np.where(along_x, y, x)
    return key


class KDTree:
    """Balanced k-d tree with all leaves at the same depth.

    Node ``n`` of a level has children ``2n`` and ``2n + 1`` on the next level.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, leaf_size: int):
        """Index a non-empty set of points, in leaves of one to two times ``leaf_size``."""
        self.size = len(x)
        depth = max(0, (self.size // leaf_size).bit_length() - 1)
        # Pad by repeating the first points so that all leaves have the same width.
        entry = np.arange(-(-self.size >> depth) << depth)[None, :]
        x, y = x[entry % self.size], y[entry % self.size]
        self.splits = []
        for _ in range(depth):
            half = entry.shape[1] // 2
            along_x = np.ptp(x, axis=1) >= np.ptp(y, axis=1)
            order = np.argpartition(_split_key(along_x[:, None], x, y), half, axis=1)
            entry, x, y = (
                np.take_along_axis(a, order, 1).reshape(-1, half) for a in (entry, x, y)
            )
            self.splits.append((along_x, _split_key(along_x, x[1::2, 0], y[1::2, 0])))
        self.n_leaves = len(entry)
        is_valid = entry < self.size
        self.set_leaf_boxes(x.min(1), x.max(1), y.min(1), y.max(1), is_valid.sum(1))
        self.entry = entry
        self.x = np.where(is_valid, x, np.inf)
        self.y = y

    def set_leaf_boxes(self, *leaf_stats: np.ndarray) -> None:
        """Set the leaves' ``min_x, max_x, min_y, max_y, count`` and aggregate them up the tree."""
        reducers = (np.minimum, np.maximum, np.minimum, np.maximum, np.add)
        self.boxes = [leaf_stats]
        for _ in self.splits:
            self.boxes.insert(
                0, [f(a[::2], a[1::2]) for f, a in zip(reducers, self.boxes[0])]
            )

    def drop_points(self) -> None:
        """Drop the point data. Routing probes to leaves needs only splits and bounding boxes."""
        self.entry = self.x = self.y = None

    def locate(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return the leaf whose region contains each position."""
        node = np.zeros(len(x), np.intp)
        for along_x, threshold in self.splits:
            node = 2 * node + (_split_key(along_x[node], x, y) >= threshold[node])
        return node

    def leaves_in_reach(
        self, x: np.ndarray, y: np.ndarray, max_dist: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate (probe, leaf) pairs for a ``k``-nearest-neighbor search, in probe order.

        ``max_dist`` limits each probe's search distance, and is tightened in place where possible.
        """
        stack = [(0, np.arange(len(x)), np.zeros(len(x), np.intp))]
        while stack:
            level, probe, node = stack.pop()
            if not len(probe):
                continue
            if len(probe) > FRONTIER and probe[0] != probe[-1]:
                mid = np.searchsorted(probe, (probe[0] + probe[-1]) // 2, side="right")
                stack += [
                    (level, probe[mid:], node[mid:]),
                    (level, probe[:mid], node[:mid]),
                ]
                continue
            min_x, max_x, min_y, max_y, count = self.boxes[level]
            px, py = x[probe], y[probe]
            deltas = (
                min_x[node] - px,
                px - max_x[node],
                min_y[node] - py,
                py - max_y[node],
            )
            if len(probe) > 8 * (
                probe[-1] - probe[0] + 1
            ):  # Many nodes per probe: bounds are loose
                upper_bound = length(np.minimum(*deltas[:2]), np.minimum(*deltas[2:]))
                np.minimum.at(
                    max_dist, probe, np.where(count[node] >= k, upper_bound, np.inf)
                )
            lower_bound = length(
                np.maximum(*deltas[:2]).clip(0), np.maximum(*deltas[2:]).clip(0)
            )
            keep = np.flatnonzero(lower_bound <= max_dist[probe])
            probe, node = probe[keep], node[keep]
            if level == len(self.splits):
                yield probe, node
            else:
                children = np.repeat(2 * node, 2)
                children[1::2] += 1
                stack.append((level + 1, np.repeat(probe, 2), children))

    def nearest(
        self,
        x: np.ndarray,
        y: np.ndarray,
        k: int,
        max_dist: np.ndarray | float = np.inf,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find up to ``k`` nearest neighbors within ``max_dist`` of each probe.

        Returns (probe, point, dist) arrays sorted by probe, distance and point index, so ties go
        to the lowest index.
        """
        max_dist = np.minimum(np.full(len(x), np.finfo(float).max), max_dist)
        width = self.entry.shape[1]
        if width >= k:
            for block in iter_blocks(len(x), FRONTIER):
                dist = self._leaf_distances(
                    x[block], y[block], self.locate(x[block], y[block])
                )
                max_dist[block] = np.minimum(
                    max_dist[block], np.partition(dist, k - 1)[:, k - 1]
                )
        results = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
        for probe, leaf in self.leaves_in_reach(x, y, max_dist, k):
            dist = self._leaf_distances(x[probe], y[probe], leaf)
            hit = np.flatnonzero(dist <= max_dist[probe, None])
            probe = probe[hit // width]
            point = self.entry[leaf].ravel()[hit]
            dist = dist.ravel()[hit]
            # One integer key sorts by probe, distance and point several times faster than lexsort.
            rank, n_hits = rank_within_group(probe), len(hit)
            keys = (
                np.arange(n_hits) - rank,
                np.unique(dist, return_inverse=True)[1],
                point,
            )
            top_k = np.argsort(np.ravel_multi_index(keys, (n_hits, n_hits, self.size)))[
                rank < k
            ]
            results.append((probe[top_k], point[top_k], dist[top_k]))
        return tuple(np.concatenate(column) for column in zip(*results))

    def _leaf_distances(
        self, x: np.ndarray, y: np.ndarray, leaf: np.ndarray
    ) -> np.ndarray:
        return length(x[:, None] - self.x[leaf], y[:, None] - self.y[leaf])


def make_nearest_center_finder(center_x: np.ndarray, center_y: np.ndarray) -> Callable:
    """Return a ``find_nearest_centers`` equivalent for fixed centers, indexed if there are many."""
    if len(center_x) <= MAX_SCANNED_POINTS:
        return lambda x, y: find_nearest_centers(x, y, center_x, center_y)
    # Deduplicate coincident centers: they tie for every probe, and only the first can be returned.
    unique_idx = np.sort(np.unique(center_x + 1j * center_y, return_index=True)[1])
    tree = KDTree(center_x[unique_idx], center_y[unique_idx], choose_leaf_size(1))

    def find_nearest(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, index, dist = tree.nearest(x, y, 1)
        return unique_idx[index], dist

    return find_nearest
