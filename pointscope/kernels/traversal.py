"""Farthest-first traversal of a slice of points: ``point_id, x, y`` and optionally ``_gap``.

Each point tracks its distance to the nearest center selected so far. This starts at infinity, or
at ``_gap`` when initial centers are given.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pointscope.kernels.batches import (
    get_coordinates,
    rank_within_group,
    append_columns,
)
from pointscope.kernels.geometry import (
    iter_blocks,
    update_nearest_center,
    find_nearest_centers,
    length,
)

# Points farther than this fraction of the covering radius from their nearest center are
# candidates, because they may be selected if earlier centers change.
CANDIDATE_GAP_RATIO = 0.8


def _sort_by_point_id(points: pa.Table) -> pa.Table:
    return points.take(pc.array_sort_indices(points["point_id"].combine_chunks()))


def _initial_distances(points: pa.Table) -> np.ndarray:
    if "_gap" in points.column_names:
        return points["_gap"].to_numpy().copy()
    return np.full(points.num_rows, np.inf)


def farthest_first_traversal(
    points: pa.Table, k: float, shrink_factor: float = np.inf
) -> pa.Table:
    """Select up to ``k`` centers, stopping once the first radius has shrunk by ``shrink_factor``.

    Adds ``center_rank``, ``dist`` (the distance to the nearest center at selection), ``radius``
    (the covering radius right after selection) and ``weight`` (the final number of points nearest
    to the center).
    """
    points = _sort_by_point_id(points)
    (x, y), min_dist = get_coordinates(points), _initial_distances(points)
    labels = np.full(len(min_dist), -1)
    selected, radii, target_radius = [], [], 0.0
    while len(min_dist):
        farthest = min_dist.argmax()
        radii.append(min_dist[farthest])
        if len(selected) == 1:
            target_radius = radii[1] / shrink_factor
        if len(selected) >= k or radii[-1] <= target_radius:
            break
        update_nearest_center(
            min_dist, labels, x, y, (len(selected), x[farthest], y[farthest])
        )
        selected.append(farthest)
    return append_columns(
        points.take(np.array(selected, np.intp)),
        center_rank=np.arange(1, len(selected) + 1, dtype=np.int32),
        dist=np.array(radii[:-1], float),
        radius=np.array(radii[1:], float),
        weight=np.bincount(labels + 1, minlength=len(selected) + 1)[1:],
    )


def weigh(points: pa.Table, centers: pa.Table) -> pa.Table:
    """Recompute the ``weight`` of centers from ``farthest_first_traversal`` over ``points``."""
    centers = centers.sort_by("center_rank").drop_columns("weight")
    labels, _ = find_nearest_centers(
        *get_coordinates(points), *get_coordinates(centers)
    )
    return append_columns(
        centers, weight=np.bincount(labels, minlength=centers.num_rows)
    )


def _build_candidates(
    points: pa.Table, row: np.ndarray, slot: np.ndarray, score: np.ndarray
) -> pa.Table:
    return append_columns(points.take(row), _slot=slot.astype(np.int32), _merit=score)


def select_seed_candidates(
    points: pa.Table, cells_per_side: int, per_slot: int
) -> pa.Table:
    """Select evenly spread points to seed the candidate pool, adding ``_slot`` and ``_merit``.

    Each cell of a coarse grid is a slot. The traversal's starting point ranks first in its slot,
    so it is always included.
    """
    points = _sort_by_point_id(points)
    (x, y), min_dist = get_coordinates(points), _initial_distances(points)
    extent = max(np.ptp(x), np.ptp(y), 1e-100)
    cell_size = 2.0 ** np.ceil(
        np.log2(extent / cells_per_side)
    )  # Similar slices share one grid
    slot = (
        x // cell_size % cells_per_side
    ) * cells_per_side + y // cell_size % cells_per_side
    order = np.lexsort((-min_dist, slot.astype(np.uint16)))
    row = order[rank_within_group(slot[order]) < per_slot]
    return _build_candidates(points, row, slot[row], min_dist[row])


def challenge(points: pa.Table, proposal: pa.Table, per_slot: int) -> pa.Table:
    """Replay the proposed centers and return the farthest points after each step as candidates.

    ``_slot`` is the step and ``_merit`` is the distance to the nearest center. A point whose
    distance reaches the proposed radius is only omitted in favor of a higher-ranked one.
    """
    points = _sort_by_point_id(points)
    proposal = proposal.sort_by("center_rank")
    (x, y), min_dist, row = (
        get_coordinates(points),
        _initial_distances(points),
        np.arange(points.num_rows),
    )
    thresholds = proposal["radius"].to_numpy() * CANDIDATE_GAP_RATIO
    candidates = [(row[:0], row[:0], min_dist[:0])]
    for step, (cx, cy, threshold) in enumerate(
        zip(*get_coordinates(proposal), thresholds)
    ):
        for block in iter_blocks(len(min_dist)):
            np.minimum(
                min_dist[block],
                length(x[block] - cx, y[block] - cy),
                out=min_dist[block],
            )
        top_idx = np.flatnonzero(min_dist > threshold)
        if len(top_idx) > per_slot:
            top_idx = top_idx[
                min_dist[top_idx]
                >= np.partition(min_dist[top_idx], -per_slot)[-per_slot]
            ]
            top_idx = top_idx[np.argsort(-min_dist[top_idx], kind="stable")[:per_slot]]
        candidates.append(
            (row[top_idx], np.full(len(top_idx), step), min_dist[top_idx])
        )
        if (
            step % 8 == 7
        ):  # Distances only decrease, so prune points below the final threshold
            is_active = min_dist > thresholds[-1]
            x = x[is_active]
            y = y[is_active]
            min_dist = min_dist[is_active]
            row = row[is_active]
    return _build_candidates(
        points, *(np.concatenate(column) for column in zip(*candidates))
    )
