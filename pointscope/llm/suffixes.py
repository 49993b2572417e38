"""Sample text suffixes using minimizers, and find repeated windows among the sampled suffixes.

A *window* is any ``width`` consecutive bytes of a document. Its *anchor* is its minimizer: the
position within it that has the smallest hash. Identical windows have the same anchor, and adjacent
windows usually share one. It is therefore enough to sort the suffixes that start at anchors, each
with the *stretch* of text covered by its windows, and no repeat is missed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from pointscope.llm.arrays import (
    GOLDEN_GAMMA,
    to_byte_buffer,
    sliding_uint64,
    lengths_to_offsets,
)
from pointscope.llm.string_sort import common_prefix_lengths, multikey_quicksort

# Stretch metadata: document key, offset in the document, length, and anchor offset in the stretch.
STRETCH_DTYPE = np.dtype(
    [("key", "<i8"), ("start", "<i4"), ("length", "<i2"), ("anchor", "<i2")]
)

# Positions hashed per chunk, and suffixes yielded per batch.
HASH_CHUNK_SIZE = 1 << 15
SUFFIXES_PER_BATCH = 1 << 18


class Suffixes(NamedTuple):
    """A batch of sampled suffixes. The stretch described by ``info[i]`` starts at ``data[first[i]]``."""

    data: np.ndarray
    first: np.ndarray
    info: np.ndarray

    def take(self, indexer: np.ndarray) -> Suffixes:
        """Select suffixes by index array or boolean mask."""
        return Suffixes(self.data, self.first[indexer], self.info[indexer])

    def leads(self, lead: int) -> np.ndarray:
        """Return the ``lead``-byte prefix of each suffix as a matrix."""
        return sliding_window_view(self.data, lead)[self.first + self.info["anchor"]]

    def sort_keys(self, lead: int) -> np.ndarray:
        """Return each prefix followed by its metadata, so a splitter can separate equal suffixes."""
        return np.hstack(
            [
                self.leads(lead),
                self.info.view(np.uint8).reshape(-1, STRETCH_DTYPE.itemsize),
            ]
        )

    def stretches(self) -> np.ndarray:
        """Return the concatenated bytes of all stretches."""
        max_length = int(self.info["length"].max(initial=1))
        rows = sliding_window_view(self.data, max_length)[self.first]
        return rows[
            np.arange(max_length, dtype=np.int16) < self.info["length"][:, None]
        ]

    def pack(self) -> tuple[bytes, bytes]:
        """Serialize and compress the stretches and their metadata."""
        byte_planes = self.info.view(np.uint8).reshape(-1, STRETCH_DTYPE.itemsize).T
        return zstandard.compress(self.stretches()), zstandard.compress(
            byte_planes.tobytes()
        )


def unpack_suffixes(texts: Sequence[bytes], origins: Sequence[bytes]) -> Suffixes:
    """Deserialize and concatenate multiple outputs of ``Suffixes.pack``."""
    byte_planes = [
        np.frombuffer(zstandard.decompress(part), np.uint8) for part in origins
    ]
    byte_planes = np.hstack(
        [part.reshape(STRETCH_DTYPE.itemsize, -1) for part in byte_planes]
    )
    info = np.ascontiguousarray(byte_planes.T).view(STRETCH_DTYPE).ravel()
    data = b"".join(
        [*map(zstandard.decompress, texts), bytes(int(info["length"].max()))]
    )
    return Suffixes(
        np.frombuffer(data, np.uint8), lengths_to_offsets(info["length"])[:-1], info
    )


def _find_minimizers(data: np.ndarray, n_candidates: int) -> np.ndarray:
    """For each position, return the offset of the leftmost minimum hash in the next ``n_candidates``."""
    uint64_view = sliding_uint64(data)
    anchors = np.zeros(len(data), np.int16)
    position_mask = np.uint64(0xFFFFFFFF)
    positions = np.arange(HASH_CHUNK_SIZE + n_candidates - 1, dtype=np.uint64)
    for start in range(0, len(data) - n_candidates, HASH_CHUNK_SIZE):
        hashes = (
            uint64_view[start : min(start + len(positions), len(data))] * GOLDEN_GAMMA
        )
        minima = hashes & ~position_mask | positions[: len(hashes)]
        span = 1
        while span < n_candidates:
            step = min(span, n_candidates - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        anchors[start : start + len(minima)] = (minima & position_mask) - positions[
            : len(minima)
        ]
    return anchors


def sample_suffixes(
    chunks: pa.RecordBatch, width: int, lead: int
) -> Iterator[Suffixes]:
    """Yield the suffixes that start at the anchors of ``key, start, bytes`` text chunks.

    Each window belongs to exactly one stretch. An anchor is at least ``lead`` bytes from the end of
    its window, so the suffixes of identical windows share a prefix of that length. When ``lead``
    equals ``width``, every window starts its own suffix.
    """
    data, offsets = to_byte_buffer(chunks["bytes"])
    n_windows = np.maximum(np.diff(offsets) - width + 1, 0)
    run_lengths = np.column_stack([n_windows, np.diff(offsets) - n_windows])
    is_window = np.repeat(np.tile([True, False], len(run_lengths)), run_lengths.ravel())
    anchors = _find_minimizers(data, width - lead + 1)
    same_anchor = np.zeros(len(data) + 1, bool)
    same_anchor[1:-1] = (
        is_window[1:] & is_window[:-1] & (anchors[1:] + 1 == anchors[:-1])
    )
    first_windows = np.flatnonzero(is_window & ~same_anchor[:-1])
    last_windows = np.flatnonzero(is_window & ~same_anchor[1:])

    data = np.pad(data, (0, 2 * width))
    for batch_start in range(0, len(first_windows), SUFFIXES_PER_BATCH):
        first, last = (
            windows[batch_start : batch_start + SUFFIXES_PER_BATCH]
            for windows in (first_windows, last_windows)
        )
        chunk_idx = np.searchsorted(offsets, first, "right") - 1
        info = np.empty(len(first), STRETCH_DTYPE)
        info["key"] = chunks["key"].to_numpy()[chunk_idx]
        info["start"] = (
            chunks["start"].to_numpy()[chunk_idx] + first - offsets[chunk_idx]
        )
        info["length"], info["anchor"] = last - first + width, anchors[first]
        yield Suffixes(data, first, info)


class _SortedStrings(NamedTuple):
    """Each string's sort rank (``place``) and the longest common prefix at each rank (``shared``)."""

    place: np.ndarray
    shared: np.ndarray

    def longest_match(self) -> np.ndarray:
        """Return the length of the longest prefix that each string shares with any other."""
        return np.maximum(self.shared, np.roll(self.shared, -1))[self.place]


def _sort_strings(
    data: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> _SortedStrings:
    order = multikey_quicksort(data, start, stop)
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return _SortedStrings(
        ranks, common_prefix_lengths(data, start[order], stop[order]).astype(np.int16)
    )


def find_repeated_windows(suffixes: Suffixes, width: int, lead: int) -> np.ndarray:
    """Return a (stretch, offset) mask of the windows that have an earlier copy in ``suffixes``.

    Two windows are equal if their anchors are at the same offset, their suffixes match up to the
    end of the window, and the text before the anchors matches back to the start of the window.
    Sorting both forward and backward reduces these checks to comparing adjacent strings.
    """
    data, first, info = suffixes
    forward = _sort_strings(data, first + info["anchor"], first + info["length"])
    candidates = np.flatnonzero(forward.longest_match() >= lead)
    candidates = candidates[
        np.lexsort((info["start"][candidates], info["key"][candidates]))
    ]
    anchor = info["anchor"][candidates]
    reversed_stop = len(data) - first[candidates]
    backward = _sort_strings(data[::-1], reversed_stop - anchor - lead, reversed_stop)

    min_offset = width - forward.longest_match()[candidates]
    max_offset = backward.longest_match() - lead
    is_repeat = np.zeros((len(info), width - lead + 1), bool)
    for anchor_offset in range(width - lead + 1):
        eligible = np.flatnonzero(
            (min_offset <= anchor_offset) & (anchor_offset <= max_offset)
        )
        forward_group = np.cumsum(forward.shared < width - anchor_offset)[
            forward.place[candidates[eligible]]
        ]
        backward_group = np.cumsum(backward.shared < lead + anchor_offset)[
            backward.place[eligible]
        ]
        duplicates = eligible[
            pd.Index(forward_group << 32 | backward_group).duplicated()
        ]
        is_repeat[candidates[duplicates], anchor[duplicates] - anchor_offset] = True
    return is_repeat
