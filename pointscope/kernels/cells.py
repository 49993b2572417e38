"""Grid index for finding neighboring cells and points within a single task's data."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from pointscope.kernels.geometry import length
from pointscope.kernels.kdtree import KDTree, choose_leaf_size

# Pairs per distance computation batch. Bounds memory; longer lists are split, never truncated.
PAIR_BLOCK = 1 << 16

# Cell pairs are tested on growing ranges of the first cell's rows, then fall back to a k-d tree.
TRIED_POSITIONS = (0, 1, 8, 64)


def _compress_indices(index: np.ndarray, reach: int) -> np.ndarray:
    """Compress indices, preserving differences up to ``reach`` and keeping larger ones above it."""
    values, inverse = np.unique(index, return_inverse=True)
    return np.diff(values, prepend=values[:1]).clip(max=reach + 1).cumsum()[inverse]


def _expand_ranges(
    start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``[start, stop)`` ranges into (range id, index) arrays."""
    range_ids = np.repeat(np.arange(len(start)), stop - start)
    return (
        range_ids,
        np.arange(len(range_ids)) + (stop - np.cumsum(stop - start))[range_ids],
    )


class CellGrid:
    """Spatial index of rows by numbered grid cell. Each plane is an independent grid.

    ``cell`` maps each row to its cell, and ``first`` maps each cell to its first row.
    """

    def __init__(self, plane: np.ndarray, i: np.ndarray, j: np.ndarray, reach: int):
        """Build the index for lookups up to ``reach`` cells away; planes are numbered from 0."""
        axes = plane, _compress_indices(i, reach), _compress_indices(j, reach)
        self._reach = reach
        self._shape = [axis.max(initial=0) + reach + 1 for axis in axes]
        key = np.ravel_multi_index(axes, self._shape)
        self._order = np.argsort(key, kind="stable")
        is_cell_start = np.diff(key[self._order], prepend=-1) > 0
        self._start = np.append(np.flatnonzero(is_cell_start), len(key))
        self.first = self._order[is_cell_start]
        self.cell = np.empty(len(key), np.intp)
        self.cell[self._order] = is_cell_start.cumsum() - 1
        self._keys = key[self.first]

    def totals(self, weights: np.ndarray, reach: int = 0) -> np.ndarray:
        """For each cell, sum the weights of the rows at most ``reach`` cells away."""
        prefix_sums = np.append(0, weights[self._order].cumsum())[self._start]
        return sum(
            prefix_sums[high] - prefix_sums[low] for low, high in self._strips(reach)
        )

    def pairs(self, next_plane: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair of neighboring cells once.

        With ``next_plane``, pair each cell with its neighbors on the next plane instead.
        """
        next_cell = np.arange(len(self._keys)) + 1
        strips = self._strips(self._reach, int(next_plane))
        strip_pairs = [
            _expand_ranges(np.maximum(low, next_cell), np.maximum(high, next_cell))
            for low, high in strips
        ]
        return tuple(np.concatenate(side) for side in zip(*strip_pairs))

    def within(
        self, x: np.ndarray, y: np.ndarray, probes: np.ndarray, d: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (probe, row, dist) for the rows within ``d`` of each row in ``probes``."""
        probe_cells = self.cell[probes]
        for low, high in self._strips(self._reach):
            for probe_idx, row, dist in self._measure(
                x, y, probes, low[probe_cells], high[probe_cells], d
            ):
                yield probes[probe_idx], row, dist

    def count_neighbors(
        self, x: np.ndarray, y: np.ndarray, copies: np.ndarray, d: float, m: int
    ) -> np.ndarray:
        """Count the points within ``d`` of each row, assuming that every cell is a clique.

        Counts up to ``m`` are exact; larger ones are only guaranteed to exceed ``m``.
        """
        counts = self.totals(copies)[self.cell]
        candidates = self._order[counts[self._order] <= m]
        counts[candidates] = 0
        for probe, row, _ in self.within(x, y, candidates, d):
            np.add.at(counts, probe, copies[row])
        return counts

    def linked(
        self, x: np.ndarray, y: np.ndarray, a: np.ndarray, b: np.ndarray, d: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell pairs ``(a, b)`` where a row of ``a`` is within ``d`` of one of ``b``."""

        def bbox_distance(axis: np.ndarray) -> np.ndarray:
            ordered = axis[self._order]
            starts = self._start[:-1]
            low = np.minimum.reduceat(ordered, starts)
            high = np.maximum.reduceat(ordered, starts)
            return np.maximum(low[a] - high[b], low[b] - high[a]).clip(0)

        is_linked = np.zeros(len(a), bool)
        unresolved = np.flatnonzero(length(bbox_distance(x), bbox_distance(y)) <= d)
        for start_offset, stop_offset in pairwise(TRIED_POSITIONS):
            start = self._start[a[unresolved]]
            stop = self._start[a[unresolved] + 1]
            pair, sorted_idx = _expand_ranges(
                start + start_offset, np.minimum(start + stop_offset, stop)
            )
            pair = unresolved[pair]
            for probe_idx, _, _ in self._measure(
                x, y, self._order[sorted_idx], b[pair], b[pair] + 1, d
            ):
                is_linked[pair[probe_idx]] = True
            unresolved = unresolved[
                ~is_linked[unresolved] & (start + stop_offset < stop)
            ]
        for pair in unresolved:
            rows_a, rows_b = (
                self._order[slice(*self._start[c : c + 2])] for c in (a[pair], b[pair])
            )
            tree = KDTree(x[rows_a], y[rows_a], choose_leaf_size(1))
            is_linked[pair] = len(tree.nearest(x[rows_b], y[rows_b], 1, d)[0]) > 0
        return a[is_linked], b[is_linked]

    def _strips(
        self, reach: int, plane_offset: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield every cell's neighborhood as ranges of cells, one range per ``i`` offset."""
        _, width, height = self._shape
        for i_offset in range(-reach, reach + 1):
            center_keys = self._keys + (plane_offset * width + i_offset) * height
            yield tuple(
                np.searchsorted(self._keys, center_keys + j_offset)
                for j_offset in (-reach, reach + 1)
            )

    def _measure(
        self,
        x: np.ndarray,
        y: np.ndarray,
        probes: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        d: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (index in ``probes``, row, dist) for rows within ``d`` in each probe's cell range."""
        start, stop = self._start[low], self._start[high]
        boundaries = np.flatnonzero(np.diff(np.cumsum(stop - start) // PAIR_BLOCK)) + 1
        for begin, end in pairwise([0, *boundaries, len(probes)]):
            probe_idx, sorted_idx = _expand_ranges(start[begin:end], stop[begin:end])
            probe_idx = probe_idx + begin
            row = self._order[sorted_idx]
            probe = probes[probe_idx]
            dist = length(x[probe] - x[row], y[probe] - y[row])
            matches = np.flatnonzero(dist <= d)
            yield probe_idx[matches], row[matches], dist[matches]
