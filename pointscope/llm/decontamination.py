"""Detect benchmark contamination in documents with Wu-Manber (1994) multi-pattern search.

The search operates on words, and the patterns are all sliding windows (n-grams) of the benchmark
items. It looks up the last block of words of the current window in a shift table, which gives the
distance to the next possible match; for most blocks that is nearly a full window. When the shift is
0, the block's bucket provides candidate patterns, which are verified against the text byte by byte.

Documents are searched map-side. A small benchmark is broadcast in full, so no shuffle is needed.
For a larger one, only a ``BenchmarkPrefilter`` is broadcast. The buckets then become the partitions
of a join between the windows that pass the prefilter and the benchmark's windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointscope.arguments import validate_count
from pointscope.kernels.batches import to_list_array
from pointscope.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    rows_to_binary_array,
)
from pointscope.llm.documents import (
    SLICE_BYTES,
    annotate,
    broadcast_object,
    split_batches,
    unwrap_rows,
)
from pointscope.llm.memory import map_batches
from pointscope.llm.screen import (
    MAX_TABLE_BITS,
    BenchmarkPrefilter,
    words_per_block,
    find_zero_shift_windows,
    hash_word_ngrams,
)
from pointscope.llm.words import ALPHANUMERIC, TokenizedTexts, tokenize_texts
from pointscope.plans.frames import aggregate, with_sql_columns
from pointscope.plans.lineage import materialize, scratch_scope
from pointscope.plans.skew import salted_join

# Maximum number of tasks that build partial prefilters, and the chunk size used to merge them.
SCREEN_TASKS, PIECE_BYTES = 64, 1 << 18


def _item_windows(words: TokenizedTexts, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word index and length of every window in the tokenized items."""
    lengths = np.minimum(words.per_text(), window)
    n_windows = np.where(lengths > 0, words.per_text() - lengths + 1, 0)
    return concat_ranges(words.offsets[:-1], n_windows), np.repeat(lengths, n_windows)


class ShiftTable:
    """Shift and bucket tables for patterns of one ``length`` starting at word indices ``first``."""

    def __init__(self, hashes: np.ndarray, first: np.ndarray, length: int):
        self.length = length
        self.block = words_per_block(length)
        self.bits = min((128 * len(first)).bit_length(), MAX_TABLE_BITS)
        max_shift = length - self.block + 1
        self.shifts = np.full(1 << self.bits, max_shift, np.min_scalar_type(max_shift))
        for shift in reversed(range(max_shift)):
            self.shifts[self._last_block(hashes, first - shift)] = shift
        keys = self._bucket_keys(hashes, first)
        self.patterns = np.argsort(keys)
        self.keys = keys[self.patterns]

    def _last_block(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        block_hash = hash_word_ngrams(
            hashes, first + self.length - self.block, self.block
        )
        return block_hash >> np.uint64(64 - self.bits)

    def _bucket_keys(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Pack each window's last-block bucket (high bits) and prefix hash (low bits) into a key."""
        prefix_hash = hash_word_ngrams(
            hashes, first, self.length - self.block
        ) >> np.uint64(self.bits)
        return (
            self._last_block(hashes, first) << np.uint64(64 - self.bits) | prefix_hash
        )

    def candidates(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate matches as start word and pattern indices, with no false negatives."""
        n_windows = len(hashes) - self.length + 1
        starts = find_zero_shift_windows(
            n_windows, lambda first: self.shifts[self._last_block(hashes, first)]
        )
        keys = self._bucket_keys(hashes, starts)
        low = np.searchsorted(self.keys, keys)
        high = np.searchsorted(self.keys, keys, "right")
        return (
            np.repeat(starts, high - low),
            self.patterns[concat_ranges(low, high - low)],
        )


class BenchmarkIndex:
    """Index of the distinct windows of benchmark items, with one shift table per window length."""

    def __init__(self, items: pa.Table, window: int):
        self.item_ids = items["item_id"].combine_chunks()
        words = tokenize_texts(items["text"].combine_chunks(), ALPHANUMERIC)
        self.spelled = words.spelled()
        hashes = words.hashes()
        first, lengths = _item_windows(words, window)
        item_idx = words.text_index()[first]

        word_codes = np.append(
            self.spelled.dictionary_encode().indices, np.zeros(window, np.int32)
        )
        window_codes = np.lib.stride_tricks.sliding_window_view(word_codes, window)[
            first
        ]
        window_codes[np.arange(window) >= lengths[:, None]] = -1
        pattern_idx = (
            rows_to_binary_array(window_codes).dictionary_encode().indices.to_numpy()
        )
        _, unique_idx, self.n_items = np.unique(
            pattern_idx, return_index=True, return_counts=True
        )
        self.items, self.item_offsets = item_idx[
            np.argsort(pattern_idx)
        ], lengths_to_offsets(self.n_items)
        self.first = first[unique_idx]
        lengths = lengths[unique_idx]
        self.tables = []
        for length in np.unique(lengths).tolist():
            table_patterns = np.flatnonzero(lengths == length)
            self.tables.append(
                (table_patterns, ShiftTable(hashes, self.first[table_patterns], length))
            )

    def search(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return the word count, matched word positions and matched item ids of each text."""
        words = tokenize_texts(texts, ALPHANUMERIC)
        word_strings = words.spelled()
        hashes = words.hashes()
        word_to_text = words.text_index()
        is_hit = np.zeros(len(hashes), bool)
        matches = [np.empty((2, 0), np.int64)]
        for table_patterns, table in self.tables:
            starts, pattern_idx = table.candidates(hashes)
            pattern_idx = table_patterns[pattern_idx]
            is_match = word_to_text[starts] == word_to_text[starts + table.length - 1]
            for offset in range(table.length):
                expected_words = self.spelled.take(self.first[pattern_idx] + offset)
                is_match &= np.asarray(
                    pc.equal(word_strings.take(starts + offset), expected_words)
                )
            is_hit[starts[is_match, None] + np.arange(table.length)] = True
            matches.append([word_to_text[starts[is_match]], pattern_idx[is_match]])
        text_idx, pattern_idx = np.unique(np.hstack(matches), axis=1)
        n_items = self.n_items[pattern_idx]
        item_idx = self.items[concat_ranges(self.item_offsets[pattern_idx], n_items)]
        text_idx, item_idx = np.unique([np.repeat(text_idx, n_items), item_idx], axis=1)
        hit_idx = np.flatnonzero(is_hit)
        return (
            words.per_text(),
            to_list_array(
                word_to_text[hit_idx],
                pa.array(hit_idx - words.offsets[word_to_text[hit_idx]]),
                len(texts),
            ),
            to_list_array(text_idx, self.item_ids.take(item_idx), len(texts)),
        )


def _iter_window_texts(
    words: TokenizedTexts, first: np.ndarray, lengths: np.ndarray, text_ids: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Yield ``owner, place, length, spelled`` per window, with ``owner`` taken from ``text_ids``."""
    word_strings = words.spelled()
    text_idx = words.text_index()[first]
    n_bytes = words.stops[first + lengths - 1] - words.starts[first]
    for chunk in bounded_slices(n_bytes, SLICE_BYTES):
        window_words = word_strings.take(concat_ranges(first[chunk], lengths[chunk]))
        word_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths[chunk]), window_words
        )
        yield pa.record_batch(
            {
                "owner": text_ids.take(text_idx[chunk]),
                "place": (first[chunk] - words.offsets[text_idx[chunk]]).astype(
                    np.int32
                ),
                "length": lengths[chunk].astype(np.int32),
                "spelled": pc.binary_join(
                    word_lists, pa.scalar(b" ", word_strings.type)
                ).cast(pa.binary()),
            }
        )


def _extract_windows(
    texts: DataFrame, select_windows: Callable[[TokenizedTexts], tuple]
) -> DataFrame:
    """Extract windows from ``owner, text`` rows; ``select_windows`` returns starts and lengths."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = tokenize_texts(batch["text"], ALPHANUMERIC)
            yield from _iter_window_texts(words, *select_windows(words), batch["owner"])

    return map_batches(
        texts, extract, "owner STRING, place INT, length INT, spelled BINARY"
    )


def _build_prefilter(items: DataFrame, window: int, n_bytes: int) -> BenchmarkPrefilter:
    """Build and merge the prefilter on the executors, without collecting items to the driver."""

    def build_partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefilter = BenchmarkPrefilter(n_bytes)
        for batch in split_batches(batches):
            words = tokenize_texts(batch["text"], ALPHANUMERIC)
            hashes, (first, lengths) = words.hashes(), _item_windows(words, window)
            for length in np.unique(lengths).tolist():
                prefilter.add(hashes, first[lengths == length], length)
        for start in range(0, len(prefilter.marks), PIECE_BYTES):
            bitmap = prefilter.marks[start : start + PIECE_BYTES].tobytes()
            yield pa.record_batch({"start": [start], "marks": [bitmap]})

    def merge_chunks(chunks: pa.Table) -> pa.Table:
        partial_bitmaps = [
            np.frombuffer(bitmap, np.uint8) for bitmap in chunks["marks"].to_pylist()
        ]
        bitmap = np.bitwise_or.reduce(partial_bitmaps)
        return pa.table({"start": chunks["start"][:1], "marks": [bitmap.tobytes()]})

    schema = "start BIGINT, marks BINARY"
    merged = BenchmarkPrefilter(n_bytes)
    chunks = map_batches(items.coalesce(SCREEN_TASKS), build_partial, schema)
    for start, bitmap in (
        chunks.groupBy("start").applyInArrow(merge_chunks, schema).collect()
    ):
        merged.marks[start : start + len(bitmap)] = np.frombuffer(bitmap, np.uint8)
    return merged


def _search_by_broadcast(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    broadcast_index = broadcast_object(
        docs.sparkSession, BenchmarkIndex(items.toArrow(), window)
    )
    schema_ddl = "n_words BIGINT, hit_words ARRAY<INT>, item_ids ARRAY<STRING>"
    return annotate(docs, schema_ddl, lambda texts: broadcast_index.value.search(texts))


def _prefilter_windows(
    texts: DataFrame, prefilter: BenchmarkPrefilter, lengths: list[int]
) -> DataFrame:
    """Materialize the windows of these lengths that pass the prefilter, once per distinct text."""
    broadcast_prefilter = broadcast_object(texts.sparkSession, prefilter)

    def select_candidates(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        hashes = words.hashes()
        word_to_text = words.text_index()
        starts_by_length = [
            broadcast_prefilter.value.passing(hashes, length) for length in lengths
        ]
        first = np.concatenate([np.empty(0, np.int64), *starts_by_length])
        window_lengths = np.repeat(
            np.array(lengths, np.int64), [len(starts) for starts in starts_by_length]
        )
        is_within_text = word_to_text[first] == word_to_text[first + window_lengths - 1]
        return first[is_within_text], window_lengths[is_within_text]

    candidates = materialize(_extract_windows(texts, select_candidates).distinct())
    broadcast_prefilter.destroy()
    return candidates


def _search_by_join(
    docs: DataFrame, items: DataFrame, window: int, n_bytes: int
) -> DataFrame:
    digest_sql = "sha2(string(text), 256) AS owner"
    with scratch_scope(docs.sparkSession) as retain:
        items = materialize(items.withColumnRenamed("item_id", "owner"))
        benchmark_windows = _extract_windows(
            items, lambda words: _item_windows(words, window)
        )
        # Safe to collect: there is at most one row for each length up to ``window``.
        lengths = [
            length
            for (length,) in benchmark_windows.select("length").distinct().collect()
        ]
        texts = docs.selectExpr(digest_sql, "string(text) AS text")
        candidates = _prefilter_windows(
            texts, _build_prefilter(items, window, n_bytes), lengths
        )
        items_by_window = aggregate(
            benchmark_windows, ["spelled"], items="collect_set(owner)"
        )
        hits = aggregate(
            salted_join(candidates, items_by_window, ["spelled"]),
            ["owner"],
            words="array_distinct(flatten(collect_list(sequence(place, place + length - 1))))",
            items="array_distinct(flatten(collect_set(items)))",
        )
        hits = retain(hits)

    with_word_counts = annotate(
        docs, "n_words BIGINT", lambda t: [tokenize_texts(t, ALPHANUMERIC).per_text()]
    )
    # Both sides are read directly from storage, so Spark can split a hot key's skewed partition.
    joined = with_word_counts.selectExpr(digest_sql, "struct(*) AS row").join(
        hits, "owner", "left"
    )
    hit_exprs = {
        "hit_words": "sort_array(nvl(words, array()))",
        "item_ids": "nvl(items, array())",
    }
    return unwrap_rows(with_sql_columns(joined, **hit_exprs), *hit_exprs)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated`` to the documents.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window`` consecutive words of an item in ``benchmark`` (``item_id, text``), or the entire
    item if it is shorter. ``hit_words`` lists the zero-based positions of the words covered by any
    matching window. ``item_ids`` lists the ids of the matched items, as sorted strings.

    The result for each row depends only on its text. Null and empty texts have no words, in both
    documents and items. Item ids are deduplicated; an item with a null id produces hits but is not
    listed. A benchmark larger than ``broadcast_bytes`` is joined instead of broadcast, which gives
    the same result and scans the documents twice regardless of the benchmark's size.
    """
    validate_count("window", window, 1)
    validate_count("broadcast_bytes", broadcast_bytes)
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    ).distinct()
    n_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws("", "item_id", "text")))).first()[0]
        or 0
    )
    if n_bytes <= broadcast_bytes:
        annotated = _search_by_broadcast(docs, items, window)
    else:
        annotated = _search_by_join(docs, items, window, n_bytes)
    return with_sql_columns(
        annotated,
        item_ids="sort_array(array_distinct(array_compact(item_ids)))",
        contaminated="size(hit_words) > 0",
    )
