"""Vectorized word tokenization on UTF-8 bytes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pointscope.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    to_byte_buffer,
    sliding_uint64,
    mix64,
    lengths_to_run_ids,
    concat_ranges,
)

# Lookup tables that map each byte to a class. A word is a run of bytes of the same nonzero class.
ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte > 0x7F for byte in range(256))
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
WORDS_AND_MARKS = bytes(a + b for a, b in zip(ALPHANUMERIC, NON_SPACE))

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, stored in order as byte ranges into one buffer."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    # The words of text i have indices in [offsets[i], offsets[i + 1]).
    offsets: np.ndarray

    def per_text(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def text_index(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return lengths_to_run_ids(self.per_text())

    def spelled(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the bytes of the words at ``indices``, or of all words by default."""
        indices = np.arange(len(self.starts)) if indices is None else indices
        boundaries = np.append(
            np.column_stack([self.starts, self.stops]), len(self.data)
        )
        return to_binary_array(self.data, boundaries).take(2 * indices)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        windows = sliding_uint64(self.data)
        lengths = self.stops - self.starts
        hash_sums = mix64(
            windows[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_chunks)
        offset = 8 * concat_ranges(np.ones_like(long_words), n_extra_chunks)
        chunks = (
            windows[self.starts[word_idx] + offset]
            & _PREFIX_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        )
        np.add.at(
            hash_sums, word_idx, mix64(chunks + offset.view(np.uint64) * GOLDEN_GAMMA)
        )
        return hash_sums + lengths.view(np.uint64) * GOLDEN_GAMMA


def tokenize_texts(
    texts: pa.Array, class_table: bytes, keep_case: bool = False
) -> TokenizedTexts:
    """Split texts into words using a byte class table, lowercasing A-Z unless ``keep_case``."""
    data, offsets = to_byte_buffer(texts)
    content = data.tobytes() if keep_case else data.tobytes().lower()
    classes = np.frombuffer(content.translate(class_table), np.uint8)
    is_boundary = np.empty(len(classes) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(classes[boundaries[:-1]] != 0)
    starts = boundaries[word_runs]
    stops = boundaries[word_runs + 1]
    return TokenizedTexts(
        np.frombuffer(content, np.uint8),
        starts,
        stops,
        np.searchsorted(starts, offsets),
    )
