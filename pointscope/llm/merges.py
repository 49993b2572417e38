"""Vectorized application of byte pair encoding (BPE) merges (Sennrich et al., 2016) to many words.

The symbols of all words are stored in one flat array, with a parallel array for the rank of the
pair starting at each symbol. In each round, every word merges the occurrences of its lowest-ranked
pair. Only pairs adjacent to a merge are looked up again, by binary search over the sorted pair
keys, and finished words are dropped.

A very long word would need one round per rank. However, a merge can only be preempted by one that
builds a token over the same symbols, and that token must contain a lower-ranked pair. A pair can
therefore be merged as soon as it has the lowest rank within one token length, with the same result.
"""

from __future__ import annotations

import numpy as np

NO_RANK = np.iinfo(np.int32).max


class MergeTable:
    """Lookup table of BPE merges, built from ``left, right, merged`` id rows in rank order.

    ``reach`` is the maximum token length in symbols.
    """

    def __init__(self, merges: np.ndarray, reach: int):
        left, right, merged = merges.reshape(-1, 3).astype(np.int64).T
        ranks = np.arange(len(merged), dtype=np.int32)
        creation_rank = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(creation_rank, merged, ranks)
        if (np.maximum(creation_rank[left], creation_rank[right]) >= ranks).any():
            raise ValueError(
                "every merge must come after the merges that make its two parts"
            )
        order = np.argsort(left << 32 | right, kind="stable")
        # Append a sentinel key so that lookups need no bounds check.
        self.keys = np.append((left << 32 | right)[order], np.iinfo(np.int64).max)
        self.ranks = np.append(ranks[order], np.int32(NO_RANK))
        self.merged = merged.astype(np.int32)
        self.reach = reach

    def _rank(
        self, symbols: np.ndarray, is_first: np.ndarray, idx: np.ndarray
    ) -> np.ndarray:
        """Return the rank of the pair at each index; ``NO_RANK`` if unknown or at a word's end."""
        keys = symbols[idx].astype(np.int64) << 32 | symbols.take(idx + 1, mode="wrap")
        table_idx = np.searchsorted(self.keys, keys)
        is_pair = (self.keys[table_idx] == keys) & ~is_first.take(idx + 1, mode="wrap")
        return np.where(is_pair, self.ranks[table_idx], NO_RANK)

    def _choose(
        self, rank: np.ndarray, is_first: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pair indices to merge this round and a mask of symbols in unfinished words."""
        is_block_start = is_first.copy()
        is_block_start[:: self.reach] = True
        block_starts = np.flatnonzero(is_block_start)
        sizes = np.diff(block_starts, append=len(rank))
        starts_word = is_first[block_starts]
        block_min = np.minimum.reduceat(rank, block_starts)
        local_min = block_min.copy()
        inner = np.flatnonzero(~starts_word)
        local_min[inner] = np.minimum(local_min[inner], block_min[inner - 1])
        local_min[inner - 1] = np.minimum(local_min[inner - 1], block_min[inner])
        idx = np.flatnonzero(
            rank == np.repeat(np.where(local_min < NO_RANK, local_min, -1), sizes)
        )

        # Pairs overlap in a run of identical symbols, so merge every other one from the left.
        run_start = np.maximum.accumulate(
            np.where(np.diff(idx, prepend=-2) > 1, idx, 0)
        )
        idx = idx[
            ((idx - run_start) & 1 == 0) & (rank[run_start - 1] != rank[run_start])
        ]
        has_merges = (
            np.minimum.reduceat(block_min, np.flatnonzero(starts_word)) < NO_RANK
        )
        return idx, np.repeat(has_merges[starts_word.cumsum() - 1], sizes)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of concatenated words; return the tokens and the new word offsets."""
        # Each token is stored at its first symbol's position, with -1 at its other positions.
        tokens, symbols = symbols.astype(np.int32), symbols.astype(np.int32)
        pos, is_first = np.arange(len(symbols)), np.zeros(len(symbols), bool)
        is_first[offsets[offsets < len(symbols)]] = True
        rank = self._rank(symbols, is_first, pos)
        while len(symbols):
            merge_idx, is_active = self._choose(rank, is_first)
            tokens[pos[merge_idx]] = symbols[merge_idx] = self.merged[rank[merge_idx]]
            tokens[pos[merge_idx + 1]], is_active[merge_idx + 1], rank[merge_idx] = (
                -1,
                False,
                -1,
            )
            active_idx = np.flatnonzero(is_active)
            symbols, pos, is_first, rank = (
                a[active_idx] for a in (symbols, pos, is_first, rank)
            )
            is_stale = rank < 0
            is_stale[:-1] |= is_stale[1:]
            stale_idx = np.flatnonzero(is_stale)
            rank[stale_idx] = self._rank(symbols, is_first, stale_idx)
        starts = np.flatnonzero(tokens >= 0)
        return tokens[starts], np.searchsorted(starts, offsets)
