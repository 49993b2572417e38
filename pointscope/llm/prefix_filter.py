"""Prefix filtering to prune candidate pairs of heavily overlapping texts (Xiao et al., 2008).

Shingles are ordered globally by ascending frequency. If two texts meet the similarity threshold,
their first shared shingle must fall in a short prefix of both, since the rest of their overlap
follows it. Texts generated from the same template start with their own unique shingles, so they
never need to be compared. The filter is correct for any ordering, which only affects how much it
prunes, so frequencies are approximated with a fixed-size table of hashed counters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pointscope.kernels.batches import to_list_array, rank_within_group
from pointscope.llm.arrays import lengths_to_run_ids
from pointscope.llm.documents import annotate, split_batches
from pointscope.llm.lsh_forest import ForestConfig
from pointscope.llm.memory import map_batches
from pointscope.llm.words import NON_SPACE, tokenize_texts
from pointscope.plans.frames import aggregate

COUNTER_BITS = 20

# Prevents floating-point rounding from excluding a pair that is exactly at the threshold.
FLOAT_SAFETY_FACTOR = 1 + 1e-9


def _hash_shingles(
    texts: pa.Array, config: ForestConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and counter index of every shingle."""
    hashes, n_shingles = config.shingle_hashes(tokenize_texts(texts, NON_SPACE))
    return (
        lengths_to_run_ids(n_shingles),
        hashes.view(np.int64),
        (hashes >> 64 - COUNTER_BITS).view(np.int64),
    )


def _count_shingles(texts_df: DataFrame, config: ForestConfig) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in split_batches(batches):
            np.add.at(counts, _hash_shingles(batch["text"], config)[2], 1)
        yield pa.record_batch(
            {"counter": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_df = map_batches(
        texts_df.select("text"), count_partition, "counter BIGINT, n BIGINT"
    )
    totals = aggregate(partial_df, ["counter"], n="sum(n)").toArrow()
    counts = np.zeros(1 << COUNTER_BITS, np.float32)
    counts[totals["counter"].to_numpy()] = totals["n"].to_numpy()
    return counts


def with_rare_shingles(texts_df: DataFrame, config: ForestConfig) -> DataFrame:
    """Add ``rare``, the hashes of each text's prefix shingles, and their size bounds ``reaches``.

    A prefix shingle is one that could be the first shingle shared with a matching text. For each of
    them, ``reaches`` holds the maximum number of distinct shingles that such a match can have.
    """
    broadcast_counts = texts_df.sparkSession.sparkContext.broadcast(
        _count_shingles(texts_df, config)
    )

    def compute_prefixes(batch: pa.Array) -> list[pa.Array]:
        text_idx, hashes, counter_idx = _hash_shingles(batch, config)
        hashes = hashes[
            np.lexsort((hashes, broadcast_counts.value[counter_idx], text_idx))
        ]
        is_first_occurrence = (rank_within_group(text_idx) == 0) | (
            rank_within_group(hashes) == 0
        )
        text_idx, hashes = text_idx[is_first_occurrence], hashes[is_first_occurrence]
        set_size = np.bincount(text_idx)[text_idx]
        max_overlap = set_size - rank_within_group(text_idx)
        max_match_size = (
            FLOAT_SAFETY_FACTOR * max_overlap * (1 + 1 / config.threshold) - set_size
        )
        in_prefix = max_match_size >= config.threshold * set_size
        columns = hashes[in_prefix], max_match_size[in_prefix].astype(np.int64)
        return [
            to_list_array(text_idx[in_prefix], pa.array(column), len(batch))
            for column in columns
        ]

    return annotate(
        texts_df, "rare ARRAY<BIGINT>, reaches ARRAY<BIGINT>", compute_prefixes
    )
