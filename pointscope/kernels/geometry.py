"""NumPy distance functions whose results are bitwise identical to ``functions.geometry``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Process long arrays in blocks so that temporaries stay in the CPU cache.
BLOCK_SIZE = 1 << 13


def iter_blocks(n: int, size: int = BLOCK_SIZE) -> Iterator[slice]:
    """Yield consecutive slices that cover ``n`` entries."""
    return (slice(start, start + size) for start in range(0, n, size))


def length(dx: np.ndarray, dy: np.ndarray) -> np.ndarray:
    """Return the Euclidean length. Avoids ``np.hypot``, which rounds unlike the Spark formula."""
    total = dx * dx
    total += dy * dy
    return np.sqrt(total, out=total)


def update_nearest_center(
    min_dist: np.ndarray,
    labels: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    center: tuple,
) -> None:
    """Update ``min_dist`` and ``labels`` in place where the center ``(index, x, y)`` is closer."""
    index, center_x, center_y = center
    for block in iter_blocks(len(x)):
        dist = length(x[block] - center_x, y[block] - center_y)
        closer = np.flatnonzero(dist < min_dist[block])
        min_dist[block][closer] = dist[closer]
        labels[block][closer] = index


def find_nearest_centers(
    x: np.ndarray, y: np.ndarray, center_x: np.ndarray, center_y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest center index and distance. Ties go to the lowest index."""
    labels = np.zeros(len(x), np.intp)
    min_dist = np.full(len(x), np.inf)
    for center in zip(range(len(center_x)), center_x, center_y):
        update_nearest_center(min_dist, labels, x, y, center)
    return labels, min_dist


def hilbert_indices(i: np.ndarray, j: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve indices of non-negative cells as two rows: high bits, low bits."""
    indices = np.zeros((2, len(i)), np.int64)
    for bit in reversed(range(bits)):
        right, up = i >> bit & 1, j >> bit & 1
        half = int(bit < bits // 2)
        indices[half] = indices[half] << 2 | (3 * right) ^ up
        # The curve is reflected about a diagonal in the two lower quadrants.
        reflection_mask = (i ^ j ^ -right) & (up - 1)
        i, j = i ^ reflection_mask, j ^ reflection_mask
    return indices
