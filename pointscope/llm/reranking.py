"""Rerank the candidates of a batch of queries within one size-bounded cell of an LSH table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pointscope.kernels.batches import rank_within_group
from pointscope.kernels.geometry import iter_blocks
from pointscope.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)

# Batch sizes: candidate pairs generated per step, and vector components subtracted per step.
STEP_PAIRS, STEP_VALUES = 1 << 18, 1 << 15

# ``n_distances`` is the number of distances computed for a query in this cell. It is reported only
# on the query's first row.
CANDIDATES_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE, n_distances BIGINT"


def lists_to_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, dtype: type = float
) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists), dtype).reshape(-1, width)


class IndexCell:
    """Vectors and their ``buckets`` in this and all earlier tables, sorted by this table's bucket."""

    def __init__(self, entries: pa.Table, dimension: int):
        self.n_tables = len(entries["buckets"][0])
        buckets = lists_to_matrix(entries["buckets"], self.n_tables, np.int64)
        order = np.argsort(buckets[:, -1])
        self.buckets = buckets[order].T.copy()
        self.ids = entries["vec_id"].to_numpy()[order]
        self.vectors = lists_to_matrix(entries["embedding"], dimension)[order]
        self.most_repeats = np.unique(self.ids, return_counts=True)[1].max()

    def _candidates(
        self, query_ids: np.ndarray, probes: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield (query, row) index pairs that collide in this table but in no earlier one."""
        starts = np.searchsorted(self.buckets[-1], probes[:, -1])
        sizes = np.searchsorted(self.buckets[-1], probes[:, -1], "right") - starts
        for batch in bounded_slices(sizes.sum(axis=1), STEP_PAIRS):
            query_idx = batch.start + lengths_to_run_ids(sizes[batch].sum(axis=1))
            row_idx = concat_ranges(starts[batch].ravel(), sizes[batch].ravel())
            new_pairs = np.flatnonzero(query_ids[query_idx] != self.ids[row_idx])
            for table, buckets in enumerate(self.buckets[:-1]):
                # Bucket ids are random, so adding the query index gives each query distinct keys.
                probe_keys = (
                    probes[batch, table] + np.arange(batch.start, batch.stop)[:, None]
                )
                is_seen = pc.is_in(
                    buckets[row_idx[new_pairs]] + query_idx[new_pairs],
                    pa.array(probe_keys.ravel()),
                )
                new_pairs = new_pairs[~np.asarray(is_seen)]
            if len(new_pairs):
                yield query_idx[new_pairs], row_idx[new_pairs]

    def _distances(
        self, queries: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        squared_distances = np.empty(len(row_idx))
        with np.errstate(over="ignore"):
            for block in iter_blocks(len(row_idx), STEP_VALUES // queries.shape[1] + 1):
                diffs = self.vectors[row_idx[block]]
                diffs -= queries[query_idx[block]]
                squared_distances[block] = np.einsum("pd,pd->p", diffs, diffs)
        return np.sqrt(squared_distances)

    def _best(
        self, query_idx: np.ndarray, vec_ids: np.ndarray, distances: np.ndarray, k: int
    ) -> np.ndarray:
        """Return the pair indices of each query's ``k`` nearest distinct ids, nearest first."""
        # Derive a distance cutoff from each query's first candidates to prune most of the rest.
        n_required = k * self.most_repeats
        sizes = np.unique(query_idx, return_counts=True)[1]
        cutoffs = np.full(len(sizes), np.inf)
        large_groups = np.flatnonzero(sizes >= 32 * n_required)
        sample_idx = concat_ranges(
            lengths_to_offsets(sizes)[large_groups],
            np.full(len(large_groups), 32 * n_required),
        )
        cutoffs[large_groups] = np.sort(
            distances[sample_idx].reshape(-1, 32 * n_required)
        )[:, n_required - 1]
        selected = np.flatnonzero(distances <= np.repeat(cutoffs, sizes))

        selected = selected[
            np.lexsort((distances[selected], vec_ids[selected], query_idx[selected]))
        ]
        selected = selected[
            (rank_within_group(query_idx[selected]) == 0)
            | (rank_within_group(vec_ids[selected]) == 0)
        ]
        selected = selected[np.lexsort((distances[selected], query_idx[selected]))]
        return selected[rank_within_group(query_idx[selected]) < k]

    def nearest(
        self, query_ids: np.ndarray, queries: np.ndarray, probes: np.ndarray, k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's top ``k`` candidates as ``CANDIDATES_SCHEMA`` batches.

        ``probes`` is indexed by query, table and probe number.
        """
        for query_idx, row_idx in self._candidates(query_ids, probes):
            distances = self._distances(queries, query_idx, row_idx)
            top_k = self._best(query_idx, self.ids[row_idx], distances, k)
            is_first = rank_within_group(query_idx[top_k]) == 0
            yield pa.record_batch(
                {
                    "query_id": query_ids[query_idx[top_k]],
                    "vec_id": self.ids[row_idx[top_k]],
                    "score": distances[top_k],
                    "n_distances": np.bincount(query_idx)[query_idx[top_k]] * is_first,
                }
            )
