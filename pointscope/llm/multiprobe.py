"""Multi-probe LSH based on p-stable projections (Datar et al., 2004).

Each hash table quantizes several Gaussian projections into equal-width slots, and a bucket is a
combination of slots. A near neighbor outside the query's bucket is likely to be one slot away in a
few projections, namely those where the query is close to a slot boundary. These perturbed buckets
are probed in order of estimated success probability (Lv et al., 2007), so far fewer tables are
needed for the same recall.
"""

from __future__ import annotations

import heapq
import math
from typing import NamedTuple

import numpy as np

from pointscope.llm.arrays import mix64

MAX_PROBES = 2048

# Search grid for ``tune_lsh``: projections per table, and slot widths as multiples of the typical
# neighbor distance.
N_PROJECTIONS = (2, 4, 6, 8, 10, 12, 16, 20, 24, 30)
WIDTHS = (1.0, 1.5, 2.0, 3.0, 4.5, 7.0)

# Costs relative to one distance computation: probing a bucket, skipping a candidate already found
# in an earlier table, and shuffling a vector to one more table.
PROBE_WORK = 0.5
REPEAT_WORK = 0.2
SHUFFLE_WORK = 10.0


def generate_perturbations(n_projections: int, n_probes: int) -> np.ndarray:
    """Return the most likely sets of slot boundaries to cross as bitmasks, most likely first.

    Bit ``j`` represents the ``j``-th closest boundary to the query. A set is more likely the lower
    its sum of squared boundary distances, and the expected value of each depends only on ``j``.
    """
    n_boundaries = 2 * n_projections
    ranks = np.arange(1, n_projections + 1)
    expected_sq = ranks * (ranks + 1) / (4 * (n_projections + 1) * (n_projections + 2))
    costs = [*expected_sq, *(1 - ranks / (n_projections + 1) + expected_sq)[::-1]]
    perturbations, heap = [0], [(costs[0], 1)]
    while heap and len(perturbations) < n_probes:
        score, mask = heapq.heappop(heap)
        top_bit = mask.bit_length() - 1
        # The j-th closest and j-th farthest boundaries belong to the same slot, so at most one of
        # them can be crossed.
        is_valid = not mask >> (n_boundaries - 1 - top_bit) & 1
        if is_valid:
            perturbations.append(mask)
        if top_bit + 1 < n_boundaries:
            heapq.heappush(
                heap, (score - costs[top_bit] + costs[top_bit + 1], mask ^ 3 << top_bit)
            )
            if is_valid:
                heapq.heappush(heap, (score + costs[top_bit + 1], mask | 2 << top_bit))
    return np.array(perturbations, np.uint64)


class MultiProbeLSH(NamedTuple):
    """LSH table parameters and the probing sequence that a query follows in each table."""

    # Shape (dimension, table, projection), already divided by the slot width.
    directions: np.ndarray
    # Shape (table, projection).
    shifts: np.ndarray
    probes: np.ndarray

    def first(self, n_tables: int, n_probes: int | None = None) -> MultiProbeLSH:
        """Truncate to the first ``n_tables`` tables and, optionally, ``n_probes`` probes."""
        directions, shifts, probes = self
        return MultiProbeLSH(
            directions[:, :n_tables], shifts[:n_tables], probes[:n_probes]
        )

    def _project(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's slots and its slot boundary indices, sorted nearest first.

        Lower boundaries are indexed before upper boundaries.
        """
        with np.errstate(all="ignore"):
            projected = np.nan_to_num(
                np.einsum("nd,dtp->ntp", vectors, self.directions) + self.shifts
            )
        projected = projected.clip(-(2.0**61), 2.0**61)
        slots = np.floor(projected)
        distances = np.concatenate([projected - slots, slots + 1 - projected], axis=2)
        return slots.astype(np.int64), np.argsort(distances, axis=2)

    def buckets(self, vectors: np.ndarray, n_probes: int = 1) -> np.ndarray:
        """Return bucket ids of shape (vector, table, probe). Probe 0 is the vector's own bucket."""
        slots, boundaries = self._project(vectors)
        factors = mix64(np.arange(self.shifts.size, dtype=np.uint64) + 1).reshape(
            self.shifts.shape
        )
        base_hash = (slots.view(np.uint64) * factors).sum(axis=2, keepdims=True)
        deltas = np.take_along_axis(
            np.hstack([-factors, factors])[None], boundaries, axis=2
        )
        crossed = (
            self.probes[:n_probes]
            >> np.arange(boundaries.shape[2], dtype=np.uint64)[:, None]
            & 1
        )
        return mix64(base_hash + deltas @ crossed).view(np.int64)

    def probes_needed(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Count the probes each query needs to reach its paired vector in each table.

        The count is inf if the vector's bucket is never probed.
        """
        (query_slots, boundaries), (slots, _) = self._project(queries), self._project(
            vectors
        )
        crossed = np.take_along_axis(
            np.concatenate([slots < query_slots, slots > query_slots], 2),
            boundaries,
            axis=2,
        )
        masks = (
            (crossed << np.arange(boundaries.shape[2])).sum(axis=2).astype(np.uint64)
        )
        order = np.argsort(self.probes)
        probe_idx = order[np.searchsorted(self.probes, masks, "right", order) - 1]
        is_probed = (self.probes[probe_idx] == masks) & (
            np.abs(slots - query_slots) <= 1
        ).all(axis=2)
        return np.where(is_probed, probe_idx + 1, np.inf)


def recall_with_margin(recall: float, n_neighbors: float) -> float:
    """Return the expected recall needed to reliably achieve ``recall`` over ``n_neighbors``.

    The margin is 3.5 standard deviations, assuming twice the variance of independent trials.
    """
    targets = np.linspace(recall, 1, 1000)
    return float(
        targets[
            targets - 3.5 * np.sqrt(2 * targets * (1 - targets) / n_neighbors) >= recall
        ][0]
    )


def tune_lsh(
    queries: np.ndarray,
    neighbors: np.ndarray,
    n_vectors: int,
    n_queries: int,
    max_tables: int,
    recall: float,
    seed: int,
) -> MultiProbeLSH:
    """Return the LSH configuration with the lowest expected cost that achieves ``recall``.

    ``queries`` and ``neighbors`` are row-aligned pairs of a sample query and one of its true
    neighbors. Candidate counts are estimated by pairing the same vectors at random. Raises
    ``ValueError`` if no configuration achieves the recall.
    """
    rng = np.random.default_rng(seed)
    directions = rng.standard_normal((queries.shape[1], max_tables, max(N_PROJECTIONS)))
    shifts = rng.random(directions.shape[1:])
    if not len(queries):
        return MultiProbeLSH(
            directions[:, :1], shifts[:1], generate_perturbations(max(N_PROJECTIONS), 1)
        )
    with np.errstate(over="ignore"):
        distances = np.sort(np.linalg.norm(queries - neighbors, axis=1))
    cutoff_idx = math.ceil(recall * len(queries)) - 1
    typical_distance = (
        np.quantile(distances[distances > 0], 0.75, method="lower")
        if distances.any()
        else 1
    )
    # Scale the largest width to the farthest neighbor that must be found, even if it is an outlier.
    widths = {width * typical_distance for width in WIDTHS} | {
        WIDTHS[-1] * max(typical_distance, distances[cutoff_idx])
    }

    random_vectors = rng.permutation(neighbors)
    best_lsh = None
    best_cost = np.inf
    for n_projections in N_PROJECTIONS:
        probes = generate_perturbations(n_projections, MAX_PROBES)
        for width in sorted(filter(math.isfinite, widths)):
            lsh = MultiProbeLSH(
                directions[:, :, :n_projections] / width,
                shifts[:, :n_projections],
                probes,
            )
            probes_to_neighbor = np.minimum.accumulate(
                lsh.probes_needed(queries, neighbors), axis=1
            )
            probes_to_random = lsh.probes_needed(queries, random_vectors)
            for n_tables, n_probes in enumerate(
                np.sort(probes_to_neighbor, axis=0)[cutoff_idx], 1
            ):
                if n_probes == np.inf:
                    continue
                n_collisions = (probes_to_random[:, :n_tables] <= n_probes).sum(axis=1)
                vector_cost = (
                    np.mean(n_collisions > 0)
                    + REPEAT_WORK * np.maximum(n_collisions - 1, 0).mean()
                )
                vector_cost += SHUFFLE_WORK * n_tables / n_queries
                if (
                    cost := vector_cost * n_vectors + PROBE_WORK * n_tables * n_probes
                ) < best_cost:
                    best_lsh = lsh.first(n_tables, int(n_probes))
                    best_cost = cost
    if best_lsh is None:
        raise ValueError(
            f"no hashing with {max_tables} tables reaches a recall of {recall:.3f}"
        )
    return best_lsh
