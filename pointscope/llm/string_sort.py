"""Vectorized multikey quicksort (Bentley and Sedgewick, 1997) for substrings of one byte array."""

from __future__ import annotations

import numpy as np

from pointscope.llm.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)

# A sort key packs up to seven of a string's next bytes, followed by the number of bytes packed.
KEY_BYTES = 7
_PREFIX_MASKS = np.array(
    [(1 << 64) - (1 << 64 - 8 * n) for n in range(KEY_BYTES + 1)], np.uint64
)

_BELOW, _EQUAL, _ABOVE = range(3)


def _keys(
    uint64_view: np.ndarray, positions: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    n_bytes = np.minimum(stop - positions, KEY_BYTES)
    return uint64_view[positions].byteswap() & _PREFIX_MASKS[n_bytes] | n_bytes.astype(
        np.uint64
    )


def multikey_quicksort(
    data: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """Return the indices that sort the strings ``data[start:stop]``. The sort is not stable.

    Each iteration partitions every unsorted group three ways around a pivot key. Only the partition
    equal to the pivot advances to its next key, so no common prefix is compared twice.
    """
    uint64_view = sliding_uint64(data)
    rng = np.random.default_rng(0)
    order = np.empty(len(start), np.int64)
    # Track the unsorted strings by group, along with each group's size, output offset and depth.
    pending = np.arange(len(start))
    keys = _keys(uint64_view, start, stop)
    sizes, offsets, depths = np.array([[len(start)], [0], [0]])
    while len(pending):
        a, b, c = keys[
            lengths_to_offsets(sizes)[:-1]
            + (rng.random((3, len(sizes))) * sizes).astype(int)
        ]
        pivot = np.maximum(np.minimum(a, b), np.minimum(np.maximum(a, b), c))
        group = lengths_to_run_ids(sizes)
        side = (keys >= pivot[group]).view(np.int8) + (keys > pivot[group])
        part_sizes = (
            np.bincount(3 * group + side, minlength=3 * len(sizes)).reshape(-1, 3).T
        )
        needs_sort = part_sizes > 1
        needs_sort[_EQUAL] &= pivot & np.uint64(0xFF) == KEY_BYTES
        part_offsets = offsets + part_sizes.cumsum(axis=0) - part_sizes
        part_depths = np.array([depths, depths + KEY_BYTES, depths])

        by_side = np.argsort(side, kind="stable")
        is_pending = np.repeat(needs_sort, part_sizes.ravel())
        order[concat_ranges(part_offsets[~needs_sort], part_sizes[~needs_sort])] = (
            pending[by_side[~is_pending]]
        )
        pending = pending[by_side[is_pending]]
        keys = keys[by_side[is_pending]]
        sizes = part_sizes[needs_sort]
        offsets = part_offsets[needs_sort]
        depths = part_depths[needs_sort]

        n_pending = part_sizes * needs_sort
        equal_slice = slice(n_pending[_BELOW].sum(), n_pending[:_ABOVE].sum())
        positions = start[pending[equal_slice]] + np.repeat(
            part_depths[_EQUAL], n_pending[_EQUAL]
        )
        keys[equal_slice] = _keys(uint64_view, positions, stop[pending[equal_slice]])
    return order


def common_prefix_lengths(
    data: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """Return each string's longest common prefix (LCP) length with the previous one; 0 for the first."""
    uint64_view = sliding_uint64(data)
    lcp = np.zeros(len(start), np.int64)
    max_lcp = np.minimum(stop - start, np.roll(stop - start, 1))
    active = np.arange(1, len(start))
    while len(active):
        diff_bits = (
            uint64_view[start[active] + lcp[active]]
            ^ uint64_view[start[active - 1] + lcp[active]]
        )
        lcp[active] += np.bitwise_count(~diff_bits & diff_bits - np.uint64(1)) // 8
        active = active[(diff_bits == 0) & (lcp[active] < max_lcp[active])]
    return np.minimum(lcp, max_lcp)
