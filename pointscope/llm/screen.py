"""Find candidate positions of benchmark windows in a text without storing the benchmark's words.

A ``BenchmarkPrefilter`` combines a Wu-Manber shift table with a Bloom filter of whole windows. Bits
are only ever set, so prefilters built from any partitions of a benchmark can be merged with a
bitwise OR. Its size is bounded: a very large benchmark causes more false positives, but never a
false negative.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from pointscope.llm.arrays import GOLDEN_GAMMA, mix64

# The search is vectorized over lanes of this many words, which advance in lockstep.
LANE_WORDS = 128

BLOCK_WORDS = 3
MAX_TABLE_BITS = 25

# Number of Bloom filter bits set per window.
WINDOW_BITS = 4

# A block's shift table entry has one bit for each distance at which it occurs from a window's end.
_LOWEST_SET_BIT = np.array(
    [8] + [(byte & -byte).bit_length() - 1 for byte in range(1, 256)]
)


def words_per_block(length: int) -> int:
    """Return the Wu-Manber block size for patterns of ``length`` words."""
    return min(BLOCK_WORDS, (length + 1) // 2)


def hash_word_ngrams(
    hashes: np.ndarray, starts: np.ndarray, n_words: int
) -> np.ndarray:
    """Hash the n-gram of ``n_words`` words beginning at each index in ``starts``."""
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(n_words):
        combined = (combined + hashes[starts + offset]) * GOLDEN_GAMMA
    return combined


def find_zero_shift_windows(
    n_windows: int, get_shifts: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the positions of windows with shift 0, without visiting those a larger shift skips."""
    positions = np.arange(0, n_windows, LANE_WORDS)
    lane_ends = np.minimum(positions + LANE_WORDS, n_windows)
    candidates = [positions[:0]]
    while len(positions):
        shifts = get_shifts(positions)
        candidates.append(positions[shifts == 0])
        positions = positions + np.maximum(shifts, 1)
        positions, lane_ends = (
            positions[positions < lane_ends],
            lane_ends[positions < lane_ends],
        )
    return np.concatenate(candidates)


class BenchmarkPrefilter:
    """An initially empty prefilter sized for an ``n_bytes`` benchmark. ``marks`` uses at most 96 MB."""

    def __init__(self, n_bytes: int):
        self.bits = min((4 * n_bytes).bit_length(), MAX_TABLE_BITS)
        # The first third is the shift table, and the rest is the Bloom filter.
        self.marks = np.zeros(3 << self.bits, np.uint8)

    def _last_block(
        self, hashes: np.ndarray, starts: np.ndarray, length: int
    ) -> np.ndarray:
        block_hashes = hash_word_ngrams(
            hashes, starts + length - words_per_block(length), words_per_block(length)
        )
        return mix64(block_hashes + length) >> (64 - self.bits)

    def _window_bits(
        self, hashes: np.ndarray, starts: np.ndarray, length: int
    ) -> Iterator[tuple]:
        key = hash_word_ngrams(hashes, starts, length)
        for _ in range(WINDOW_BITS):
            key = mix64(key + GOLDEN_GAMMA)
            yield (1 << self.bits) + (key >> (63 - self.bits)), (1 << (key & 7)).astype(
                np.uint8
            )

    def add(self, hashes: np.ndarray, starts: np.ndarray, length: int) -> None:
        """Insert the windows of ``length`` words that begin at the word indices ``starts``."""
        for distance in range(min(length - words_per_block(length) + 1, 8)):
            self.marks[self._last_block(hashes, starts - distance, length)] |= (
                1 << distance
            )
        for byte_idx, mask in self._window_bits(hashes, starts, length):
            np.bitwise_or.at(self.marks, byte_idx, mask)

    def passing(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """Return the word indices at which an inserted window of ``length`` words may begin."""
        shifts = np.minimum(_LOWEST_SET_BIT, length - words_per_block(length) + 1)

        def get_shifts(starts: np.ndarray) -> np.ndarray:
            return shifts[self.marks[self._last_block(hashes, starts, length)]]

        candidates = find_zero_shift_windows(len(hashes) - length + 1, get_shifts)
        bloom_hits = [
            self.marks[byte_idx] & mask
            for byte_idx, mask in self._window_bits(hashes, candidates, length)
        ]
        return candidates[np.all(bloom_hits, axis=0)]
