"""Vectorized byte-level BPE tokenization using a public vocabulary file."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from pointscope.llm.arrays import to_binary_array, to_byte_buffer, lengths_to_offsets

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Limit the vocabulary file size, since the vocabulary is sent to every executor.
MAX_VOCABULARY_BYTES = 64 << 20

# Words are deduplicated within a batch before encoding, so larger batches than usual pay off.
ENCODE_BYTES = 4 << 20

# Whitespace runs of at least this length bypass SPLIT_PATTERN, as a very long run would overflow
# its backtracking stack. The result is known in advance: the run becomes a single piece, excluding
# its last character if more text follows.
LONG_RUN = 1000

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_BEFORE_END_OF_SPACE = [0x80, 0x81, 0x9A, 0xC2]


def _is_word_start(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Flag positions where a space follows a character that is definitely not whitespace.

    No token spans such a boundary, so it is safe to split there.
    """
    padded = np.pad(data, (2, 1))
    prev_byte = padded[positions + 1]
    second_prev_byte = padded[positions]
    may_be_space = (prev_byte <= 0x20) | (
        (prev_byte > 0x7F) & np.isin(second_prev_byte, _BEFORE_END_OF_SPACE)
    )
    return (padded[positions + 2] == 0x20) & ~may_be_space


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the vocabulary file at ``path``, defaulting to ``default_name`` in ``TOKENIZER_DIR``."""
    if path is None and not os.environ.get("TOKENIZER_DIR"):
        raise FileNotFoundError(
            f"no vocabulary: pass its path, or set TOKENIZER_DIR to a folder with {default_name}"
        )
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], default_name))
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{file} is larger than {MAX_VOCABULARY_BYTES} bytes")
    return file.read_bytes()


class Tokenizer:
    """BPE tokenizer for a vocabulary in the tiktoken rank format.

    The first unused id is the end-of-document token. ``path`` defaults to a file in the directory
    set by the ``TOKENIZER_DIR`` environment variable. The file is read only at construction;
    executors receive its contents and do not need access to it.
    """

    def __init__(self, path: str | None = None):
        fields = read_vocabulary(path, DEFAULT_VOCABULARY).split()
        self.ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))
        )
        self.end_of_document = max(self.ranks.values()) + 1
        self.dtype = np.dtype("<u2" if self.end_of_document < 1 << 16 else "<u4")

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        """The tiktoken encoding. It has no special tokens, so no text can yield end-of-document."""
        return tiktoken.Encoding(
            "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={}
        )

    @cached_property
    def _piece_encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "piece", pat_str="(?s).+", mergeable_ranks=self.ranks, special_tokens={}
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        lengths = np.zeros(self.end_of_document, np.int32)
        lengths[list(self.ranks.values())] = [len(token) for token in self.ranks]
        return lengths

    def _encode_text(self, text: str, has_long_words: bool) -> Iterator[np.ndarray]:
        """Yield token ids in chunks, bypassing the split pattern for long whitespace runs."""
        long_run_pattern = rf"(?<!\s)\s{{{LONG_RUN},}}+"
        cursor = 0
        for run in regex.finditer(long_run_pattern, text) if has_long_words else ():
            start = run.start()
            stop = run.end() - (run.end() < len(text))
            yield self.encoding.encode_to_numpy(
                text[cursor:start], disallowed_special=()
            )
            yield self._piece_encoding.encode_to_numpy(
                text[start:stop], disallowed_special=()
            )
            cursor = stop
        yield self.encoding.encode_to_numpy(text[cursor:], disallowed_special=())

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word independently, batching words that can be safely concatenated."""
        data, offsets = to_byte_buffer(words)
        segments = to_binary_array(data, offsets[~_is_word_start(data, offsets)]).cast(
            pa.large_string()
        )
        has_long_words = (np.diff(offsets) >= LONG_RUN).any()
        ids = [
            chunk
            for segment in segments.tolist()
            for chunk in self._encode_text(segment, has_long_words)
        ]
        ids = np.concatenate([np.empty(0, np.uint32), *ids]).astype(self.dtype)
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts yield no tokens."""
        data, offsets = to_byte_buffer(texts)
        spaces = np.flatnonzero(data == 0x20)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[spaces[_is_word_start(data, spaces)]] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = self._encode_words(words.dictionary)
        bytes_per_id = self.dtype.itemsize
        encoded = to_binary_array(ids.view(np.uint8), bytes_per_id * id_offsets).take(
            words.indices
        )
        id_bytes, byte_offsets = to_byte_buffer(encoded)
        return (
            id_bytes.view(self.dtype),
            byte_offsets[np.searchsorted(boundaries, offsets)] // bytes_per_id,
        )
