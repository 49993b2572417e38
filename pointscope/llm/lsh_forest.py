"""A MinHash LSH forest (Bawa et al., 2005) over the word shingles of texts.

In each tree, a text's *label* is a sequence of MinHash values, and the sorted labels form a prefix
trie. Texts with Jaccard similarity ``s`` share a prefix of length ``d`` with probability
``s ** d``. A search starts with full labels and shortens the prefix until its estimated recall
reaches the target.

Each label is packed into one integer: a hash of the shortest prefix any search needs, followed by a
few bits of each remaining value. Shortening a prefix is a bit shift, in both SQL and NumPy.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from pointscope.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    rows_to_binary_array,
)
from pointscope.llm.words import NON_SPACE, TokenizedTexts, tokenize_texts

# Chunk size for hashing and set intersection, chosen to fit in the CPU cache.
VALUES_PER_CHUNK = 1 << 18

# Total label bits for the values after the shortest prefix. Collisions can only increase recall.
TAIL_BITS = 16


def _build_shingles(
    words: TokenizedTexts, values: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one zero-padded row of word values per shingle, and the shingle count per text."""
    n_words = words.per_text()
    n_shingles = np.maximum(n_words - size + 1, n_words > 0)
    padded = np.zeros(len(values) + size * len(n_words) + size, values.dtype)
    starts = words.offsets[:-1] + size * np.arange(len(n_words))
    padded[concat_ranges(starts, n_words)] = values
    return (
        sliding_window_view(padded, size)[concat_ranges(starts, n_shingles)],
        n_shingles,
    )


class ForestConfig(NamedTuple):
    """Parameters for building and searching an LSH forest."""

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99999
    n_trees: int = 40
    depth: int = 10
    seed: int = 0

    def chance(self, similarity: np.ndarray | float, depth: int) -> np.ndarray | float:
        """Return the probability that two texts share a prefix of length ``depth`` in any tree."""
        return 1 - (1 - similarity**depth) ** self.n_trees

    def shortest_prefix(self) -> int:
        """Return the prefix length that meets the target recall even for links at the threshold."""
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shingle_words >= 1
        ):
            raise ValueError(
                f"{self} needs a threshold in (0, 1], a recall in (0, 1) and words"
            )
        for depth in range(self.depth, 0, -1):
            if self.chance(self.threshold, depth) >= self.recall:
                return depth
        raise ValueError(f"{self} has too few trees for its threshold and recall")

    def digit_bits(self) -> int:
        """Return the number of label bits dropped each time the prefix is shortened by one."""
        return TAIL_BITS // max(self.depth - self.shortest_prefix(), 1)

    def shingle_hashes(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every shingle, including duplicates, and the count per text."""
        rows, n_shingles = _build_shingles(words, words.hashes(), self.shingle_words)
        return (
            mix64(rows @ np.full(self.shingle_words, GOLDEN_GAMMA).cumprod()),
            n_shingles,
        )

    def labels(self, hashes: np.ndarray, n_shingles: np.ndarray) -> np.ndarray:
        """Compute labels by text and tree from ``shingle_hashes``. No two trees share a prefix."""
        hashes = hashes.astype(np.uint32) | 1
        hash_ids = np.arange(self.depth * self.n_trees, dtype=np.uint64)
        factors = (
            mix64(hash_ids + np.uint64(self.seed << 32) + GOLDEN_GAMMA).astype(
                np.uint32
            )
            | 1
        )
        offsets = lengths_to_offsets(n_shingles)[:-1][n_shingles > 0]
        minima = np.zeros((len(factors), len(n_shingles)), np.uint32)
        step = VALUES_PER_CHUNK // (len(hashes) + 1) + 1
        for start in range(0, len(factors) if len(hashes) else 0, step):
            permuted = factors[start : start + step, None] * hashes
            minima[start : start + step, n_shingles > 0] = np.minimum.reduceat(
                permuted, offsets, 1
            )

        minhashes = minima.reshape(self.depth, self.n_trees, -1)
        min_depth = self.shortest_prefix()
        labels = np.arange(self.n_trees, dtype=np.uint64)[:, None]
        bits = self.digit_bits()
        for minhash in minhashes[:min_depth]:
            labels = mix64(labels * GOLDEN_GAMMA + minhash)
        for minhash in minhashes[min_depth:]:
            labels = labels << bits | mix64(minhash.astype(np.uint64)) & (1 << bits) - 1
        return np.ascontiguousarray(labels.T).view(np.int64)


def count_distinct_shingles(hashes: np.ndarray, n_shingles: np.ndarray) -> np.ndarray:
    """Count the distinct shingles per text, given the output of ``ForestConfig.shingle_hashes``."""
    text_bits = len(n_shingles).bit_length()
    packed = (
        lengths_to_run_ids(n_shingles).view(np.uint64) << 64 - text_bits
        | hashes >> text_bits
    )
    distinct, _ = np.unique(packed, return_counts=True)
    return np.bincount(
        (distinct >> 64 - text_bits).view(np.int64), minlength=len(n_shingles)
    )


class Tries:
    """The sorted labels of all trees. A trie node is a run of labels with a common prefix."""

    def __init__(self, labels: np.ndarray):
        self.sorted, self.place = np.unique(labels, return_inverse=True)

    def meet(
        self, left: np.ndarray, right: np.ndarray, dropped_bits: int
    ) -> np.ndarray:
        """Return a mask of the left-right pairs that share a truncated label in any tree.

        Each node stores a bitset of its right texts, and each left text ORs those of its nodes.
        """
        prefixes = self.sorted >> dropped_bits
        node_ids = np.append(0, np.cumsum(prefixes[1:] != prefixes[:-1]))[self.place]
        bitsets = np.zeros((node_ids.max() + 1, len(right) // 8 + 1), np.uint8)
        byte, bit = np.divmod(np.arange(len(right))[:, None], 8)
        np.bitwise_or.at(
            bitsets, (node_ids[right], byte), (0x80 >> bit).astype(np.uint8)
        )
        matches = np.bitwise_or.reduce(bitsets[node_ids[left]], axis=1)
        return np.unpackbits(matches, axis=1, count=len(right)).view(bool)


class ShingleSets:
    """Exact shingle sets, stored as bitsets over the shingles that occur in multiple texts."""

    def __init__(self, words: TokenizedTexts, size: int):
        codes = words.spelled().dictionary_encode().indices.to_numpy() + 1
        rows, n_shingles = _build_shingles(words, codes, size)
        shingle = rows_to_binary_array(rows).dictionary_encode().indices.to_numpy()
        pairs, _ = np.unique(
            lengths_to_run_ids(n_shingles) << 32 | shingle, return_counts=True
        )
        text, shingle = pairs >> 32, pairs & 0xFFFFFFFF
        self.sizes = np.bincount(text, minlength=len(n_shingles))
        is_shared = np.bincount(shingle) > 1
        text = text[is_shared[shingle]]
        bit = is_shared.cumsum()[shingle[is_shared[shingle]]]
        self.bits = np.zeros((len(n_shingles), is_shared.sum() // 64 + 1), np.uint64)
        flat_idx = text * self.bits.shape[1] + bit // 64
        np.add.at(
            self.bits.reshape(-1),
            flat_idx,
            np.uint64(1) << (bit % 64).astype(np.uint64),
        )

    def similarity(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the Jaccard similarity of each pair."""
        overlap = np.empty(len(a), np.int64)
        step = VALUES_PER_CHUNK // self.bits.shape[1] + 1
        for start in range(0, len(a), step):
            chunk = slice(start, start + step)
            overlap[chunk] = np.bitwise_count(
                self.bits[a[chunk]] & self.bits[b[chunk]]
            ).sum(axis=1)
        return overlap / (self.sizes[a] + self.sizes[b] - overlap)


class Links(NamedTuple):
    """Endpoints and similarity of each verified link, and each text's final search depth."""

    a: np.ndarray
    b: np.ndarray
    similarity: np.ndarray
    depth: np.ndarray


def find_links(
    texts: pa.Array,
    labels: np.ndarray,
    groups: np.ndarray,
    is_left: np.ndarray,
    is_right: np.ndarray,
    forest: ForestConfig,
) -> Links:
    """Find links between two disjoint sets of texts, or within one set, skipping same-group pairs.

    Recall is estimated by inverse probability weighting: a link with probability ``p`` of having
    been found so far counts as ``1 / p`` links. Each text also assumes one extra link exactly at
    the threshold, and its prefix is shortened until the estimate reaches the target recall.
    """
    tries = Tries(labels)
    sets = ShingleSets(tokenize_texts(texts, NON_SPACE), forest.shingle_words)
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(is_right)
    untested = (left[:, None] < right) | ~is_right[left, None]
    untested &= groups[left, None] != groups[right]
    sizes = sets.sizes[left, None], sets.sizes[right]
    untested &= np.minimum(*sizes) / np.maximum(*sizes) >= forest.threshold

    a = np.empty(0, np.int64)
    b = np.empty(0, np.int64)
    similarity = np.empty(0)
    min_depth = forest.shortest_prefix()
    bits = forest.digit_bits()
    stop_depth = np.full(len(texts), min_depth, np.int32)
    for depth in range(forest.depth, min_depth - 1, -1):
        if untested.any():
            i, j = np.nonzero(
                untested & tries.meet(left, right, bits * (forest.depth - depth))
            )
            untested[i, j] = False
            jaccard = sets.similarity(left[i], right[j])
            is_link = jaccard >= forest.threshold
            a = np.append(a, left[i[is_link]])
            b = np.append(b, right[j[is_link]])
            similarity = np.append(similarity, jaccard[is_link])

        endpoints = np.append(a, b)
        weights = np.tile(1 / forest.chance(similarity, depth), 2)
        n_found = np.bincount(endpoints, minlength=len(texts)) + 1
        threshold_weight = 1 / forest.chance(forest.threshold, depth)
        n_expected = np.bincount(endpoints, weights, len(texts)) + threshold_weight
        is_active = n_found < forest.recall * n_expected
        stop_depth[~is_active & (stop_depth < depth)] = depth
        untested &= is_active[left, None] | is_active[right]
    return Links(a, b, similarity, stop_depth)
