"""Extreme points and the minimum enclosing circle of a cluster."""

from __future__ import annotations

import numpy as np


def find_extreme_points(
    x: np.ndarray, y: np.ndarray, n_directions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and projection of the extreme point in each evenly spaced direction."""
    angle = np.arange(n_directions // 2)[:, None] * (2 * np.pi / n_directions)
    projection = np.cos(angle) * x + np.sin(angle) * y
    extreme_idx = np.concatenate([projection.argmax(1), projection.argmin(1)])
    return extreme_idx, np.concatenate([projection.max(1), -projection.min(1)])


def min_enclosing_circle_center(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Return the center of the minimum enclosing circle, by randomized incremental construction."""
    origin = complex(x[0], y[0])
    points = (
        np.random.default_rng(0).permutation(np.unique(x + 1j * y - origin)).tolist()
    )

    def find_min_circle(count: int, boundary: list[complex]) -> tuple[complex, float]:
        """Return the smallest circle through ``boundary`` enclosing the first ``count`` points."""
        if len(boundary) == 3:
            b = boundary[1] - boundary[0]
            c = boundary[2] - boundary[0]
            offset = (abs(b) ** 2 * c - abs(c) ** 2 * b) / (
                2j * (b.conjugate() * c).imag
            )
            return boundary[0] + offset, abs(offset)
        center = sum(boundary) / max(len(boundary), 1)
        radius = abs(boundary[0] - center) if boundary else -1.0
        for index, point in enumerate(points[:count]):
            if abs(point - center) > radius * (1 + 1e-9):
                center, radius = find_min_circle(index, [*boundary, point])
        return center, radius

    center = origin + find_min_circle(len(points), [])[0]
    return center.real, center.imag
