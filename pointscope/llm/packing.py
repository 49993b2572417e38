"""Pack token ids into training sequences using best-fit decreasing (Ding et al., 2024).

A document is split into chunks only if it exceeds the sequence length, and no tokens are dropped.
Chunks are hash-partitioned into shards of bounded size, which also shuffles the corpus. Within a
shard, chunks are placed longest first, each into the sequence with the least remaining capacity
that still fits it. A segment tree over remaining capacities finds that sequence in logarithmic
time.
"""

from __future__ import annotations

import io
import math
import uuid
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from pointscope.arguments import validate_count
from pointscope.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    rows_to_binary_array,
)
from pointscope.llm.documents import broadcast_object, coalesce_batches, valid_utf8_text
from pointscope.llm.memory import map_batches
from pointscope.llm.tokenizer import ENCODE_BYTES, Tokenizer
from pointscope.operators.regions import repartition_round_robin
from pointscope.sources.files import Folder, escape_glob, task_file_system

SEQUENCES_SCHEMA = (
    "shard BIGINT, row INT, input_ids BINARY, position_ids BINARY, cu_seqlens ARRAY<INT>, "
    "doc_ids ARRAY<BIGINT>, doc_offsets ARRAY<BIGINT>"
)

# Target number of shards per task, and a cap that avoids too many tasks in one shuffle.
SHARDS_PER_TASK, MAX_TASKS = 4, 1 << 17


class CapacitySegmentTree:
    """Segment tree of open sequences by remaining capacity. Each node stores its subtree's max."""

    def __init__(self, capacity: int):
        self.first_leaf = 1 << capacity.bit_length()
        self.most = [0] * (2 * self.first_leaf)
        self.sequences: dict[int, list[int]] = {}

    def _set(self, remaining: int, value: int) -> None:
        node = self.first_leaf + remaining
        while node and self.most[node] != value:
            self.most[node] = value
            value = max(value, self.most[node ^ 1])
            node = node // 2

    def add(self, sequence_id: int, remaining: int) -> None:
        """Add an open sequence with the given remaining capacity."""
        self.sequences.setdefault(remaining, []).append(sequence_id)
        self._set(remaining, remaining)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length`` with its remaining capacity, or return None."""
        if self.most[1] < length:
            return None
        node = 1
        while node < self.first_leaf:
            node = 2 * node + (self.most[2 * node] < length)
        remaining = node - self.first_leaf
        if len(self.sequences[remaining]) == 1:
            self._set(remaining, 0)
        return self.sequences[remaining].pop(), remaining


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return the zero-based sequence index assigned to each chunk.

    Lengths must be between 1 and ``capacity``. Chunks of equal length are placed in input order.
    """
    tree = CapacitySegmentTree(capacity)
    n_sequences = 0
    assignments = np.empty(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for chunk_idx, length in zip(order.tolist(), lengths[order].tolist()):
        sequence_id, remaining = tree.take(length) or (n_sequences, capacity)
        tree.add(sequence_id, remaining - length)
        assignments[chunk_idx], n_sequences = sequence_id, max(
            n_sequences, sequence_id + 1
        )
    return assignments


class Shard(NamedTuple):
    """Packed sequences. The last four arrays have one entry per segment, in row order."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    # Row i holds the segments from row_offsets[i] up to row_offsets[i + 1].
    row_offsets: np.ndarray
    # Running total of segment lengths within each row, including the current segment.
    cumulative_lengths: np.ndarray
    doc_ids: np.ndarray
    has_doc_id: np.ndarray
    doc_offsets: np.ndarray

    def sequences(self, shard_id: int) -> pa.Table:
        """Return an Arrow table with one row per sequence, matching ``SEQUENCES_SCHEMA``."""
        row_ids = np.arange(len(self.input_ids), dtype=np.int32)
        offsets = self.row_offsets
        cu_seqlens = np.insert(self.cumulative_lengths, offsets[:-1], 0)
        doc_ids = pa.array(self.doc_ids, mask=~self.has_doc_id)
        return pa.table(
            {
                "shard": np.full(len(row_ids), shard_id),
                "row": row_ids,
                "input_ids": rows_to_binary_array(self.input_ids),
                "position_ids": rows_to_binary_array(self.position_ids),
                "cu_seqlens": pa.ListArray.from_arrays(
                    offsets + range(len(offsets)), cu_seqlens
                ),
                "doc_ids": pa.ListArray.from_arrays(offsets, doc_ids),
                "doc_offsets": pa.ListArray.from_arrays(offsets, self.doc_offsets),
            }
        )


def _pack_shard(
    chunks: pa.Table, length: int, dtype: np.dtype, pad_token_id: int
) -> Shard:
    chunks = chunks.sort_by("lot")
    data, byte_offsets = to_byte_buffer(chunks["ids"].combine_chunks())
    token_ids = data.view(dtype)
    offsets = byte_offsets // dtype.itemsize
    lengths = np.diff(offsets)
    row_ids = best_fit_decreasing(lengths, length)
    # Sequences are opened longest chunk first, so shuffle them to avoid biasing the training order.
    row_ids = np.random.default_rng(len(token_ids)).permutation(row_ids.max() + 1)[
        row_ids
    ]
    order = np.argsort(row_ids, kind="stable")
    row_offsets = lengths_to_offsets(np.bincount(row_ids))
    segment_offsets = lengths_to_offsets(lengths[order])
    cumulative_lengths = (
        segment_offsets[1:] - segment_offsets[row_offsets[row_ids[order]]]
    )

    input_ids = np.full((len(row_offsets) - 1, length), pad_token_id, dtype)
    position_ids = np.zeros_like(input_ids)
    position_range = np.arange(length)
    for chunk_idx, end in zip(order.tolist(), cumulative_lengths.tolist()):
        target = row_ids[chunk_idx], slice(end - lengths[chunk_idx], end)
        input_ids[target] = token_ids[offsets[chunk_idx] : offsets[chunk_idx + 1]]
        position_ids[target] = position_range[: lengths[chunk_idx]]
    doc_ids = chunks["doc_id"].take(order)
    return Shard(
        input_ids,
        position_ids,
        row_offsets,
        cumulative_lengths.astype(np.int32),
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_valid().to_numpy(),
        chunks["doc_offset"].to_numpy()[order],
    )


def sequence_dtype(tokenizer: Tokenizer, length: int) -> np.dtype:
    """Return the little-endian dtype for token ids and positions: 16-bit if both fit, else 32."""
    return tokenizer.dtype if length <= 1 << 16 else np.dtype("<u4")


def _group_chunks_by_shard(
    docs: DataFrame, tokenizer: Tokenizer, length: int, shard_bytes: int, seed: int
) -> GroupedData:
    """Tokenize the documents, split into chunks of at most ``length`` tokens, and group by shard."""
    validate_count("length", length, 1)
    validate_count("shard_bytes", shard_bytes, 1)
    tokenizer_bc = broadcast_object(docs.sparkSession, tokenizer)
    dtype = sequence_dtype(tokenizer, length)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen_counts = Counter()
        for batch in coalesce_batches(batches, ENCODE_BYTES):
            token_ids, offsets = tokenizer_bc.value.encode(batch["text"])
            token_ids = np.insert(
                token_ids, offsets[1:], tokenizer_bc.value.end_of_document
            ).astype(dtype)
            offsets = offsets + np.arange(len(offsets))
            n_chunks = -(-np.diff(offsets) // length)
            doc_idx = lengths_to_run_ids(n_chunks)
            doc_offset = length * concat_ranges(0, n_chunks)
            byte_offsets = dtype.itemsize * np.append(
                offsets[doc_idx] + doc_offset, len(token_ids)
            )
            occurrence_idx = []
            for row_hash in batch["identity"].tolist():
                occurrence_idx.append(seen_counts[row_hash])
                seen_counts[row_hash] += 1
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "repeat": np.array(occurrence_idx)[doc_idx],
                    "doc_offset": doc_offset,
                    "ids": to_binary_array(token_ids.view(np.uint8), byte_offsets).cast(
                        pa.binary()
                    ),
                }
            )

    # Upper bound on the token count: at most one token per byte, plus the end-of-document token.
    n_bytes = docs.agg(F.expr("sum(coalesce(octet_length(text), 0) + 1L)")).first()[0]
    n_shards = math.ceil((n_bytes or 1) / shard_bytes)
    row_hash_col = F.xxhash64("doc_id", "text").alias("identity")
    texts = docs.select(F.col("doc_id").cast("bigint"), row_hash_col, valid_utf8_text())
    chunks = map_batches(
        texts,
        tokenize_and_chunk,
        "doc_id BIGINT, repeat BIGINT, doc_offset BIGINT, ids BINARY",
    )
    chunks = chunks.withColumn("lot", F.xxhash64(F.lit(seed), *chunks.columns)).drop(
        "repeat"
    )
    chunks = chunks.withColumn("shard", F.pmod("lot", F.lit(n_shards)))
    n_tasks = max(
        n_shards // SHARDS_PER_TASK, docs.sparkSession.sparkContext.defaultParallelism
    )
    return repartition_round_robin(
        chunks, "shard", min(n_tasks, n_shards, MAX_TASKS)
    ).groupBy("_task", "shard")


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    length: int = 2048,
    shard_bytes: int = 8 << 20,
    seed: int = 0,
) -> DataFrame:
    """Return one row per training sequence of ``length`` tokens, matching ``SEQUENCES_SCHEMA``.

    ``input_ids`` and ``position_ids`` are ``sequence_dtype`` arrays serialized as bytes. Segment
    ``i`` of a sequence spans ``cu_seqlens[i]`` to ``cu_seqlens[i + 1]``, restarts its positions at
    0, and holds the tokens of document ``doc_ids[i]`` starting at ``doc_offsets[i]``. The remainder
    is padded with the end-of-document token at position 0. Each shard covers about ``shard_bytes``
    of text.

    Every document ends with the end-of-document token, and a null or empty document contains only
    that token. Null document ids are preserved. Duplicate rows are all packed, and duplicates read
    by the same task are assigned to shards independently. Otherwise, the result does not depend on
    how the input is partitioned.
    """
    pack_args = length, sequence_dtype(tokenizer, length), tokenizer.end_of_document

    def pack_group(chunks: pa.Table) -> pa.Table:
        return _pack_shard(chunks, *pack_args).sequences(chunks["shard"][0].as_py())

    return _group_chunks_by_shard(
        docs, tokenizer, length, shard_bytes, seed
    ).applyInArrow(pack_group, SEQUENCES_SCHEMA)


def _shard_paths(folder: str, shard_id: int) -> tuple[str, str]:
    return (
        f"{folder}/{shard_id:08}.input_ids.npy",
        f"{folder}/{shard_id:08}.segments.npz",
    )


def _publish(path: str, content: io.BytesIO) -> None:
    """Write to a temporary path and rename, so no task attempt leaves a partial file at ``path``."""
    fs, path = task_file_system(path)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path) as file:
        file.write(content.getbuffer())
    fs.move(temp_path, path)


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    length: int = 2048,
    shard_bytes: int = 8 << 20,
    seed: int = 0,
) -> DataFrame:
    """Write the ``pack_documents`` sequences as NumPy files to ``folder``, which must not exist.

    Each shard consists of a memory-mappable matrix ``<shard>.input_ids.npy``, and
    ``<shard>.segments.npz`` with the remaining ``Shard`` arrays. The Parquet table ``manifest``
    (``shard, n_sequences, n_segments, n_tokens``) is committed last and returned.
    """
    spark = docs.sparkSession
    if Folder(spark, escape_glob(str(folder))).exists():
        raise FileExistsError(f"{folder} exists already")
    folder = Folder(spark, folder).qualified()
    pack_args = length, sequence_dtype(tokenizer, length), tokenizer.end_of_document

    def write_shard(chunks: pa.Table) -> pa.Table:
        shard_id = chunks["shard"][0].as_py()
        shard = _pack_shard(chunks, *pack_args)
        arrays = shard._asdict()
        input_ids_buffer = io.BytesIO()
        segments_buffer = io.BytesIO()
        np.save(input_ids_buffer, arrays.pop("input_ids"))
        np.savez_compressed(segments_buffer, **arrays)
        for path, content in zip(
            _shard_paths(folder, shard_id), (input_ids_buffer, segments_buffer)
        ):
            _publish(path, content)
        return pa.table(
            {
                "shard": [shard_id],
                "n_sequences": [len(shard.input_ids)],
                "n_segments": [len(shard.doc_ids)],
                "n_tokens": [
                    int(shard.cumulative_lengths[shard.row_offsets[1:] - 1].sum())
                ],
            }
        )

    manifest = _group_chunks_by_shard(
        docs, tokenizer, length, shard_bytes, seed
    ).applyInArrow(
        write_shard,
        "shard BIGINT, n_sequences BIGINT, n_segments BIGINT, n_tokens BIGINT",
    )
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(escape_glob(f"{folder}/manifest"))


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sequences written by ``write_shards``, in the same format as ``pack_documents``."""
    folder = Folder(spark, folder).qualified()

    def load_numpy_file(path: str):
        fs, path = task_file_system(path)
        with fs.open_input_stream(path) as file:
            return np.load(io.BytesIO(file.read()))

    def read_shard(manifest_entry: pa.Table) -> pa.Table:
        shard_id = manifest_entry["shard"][0].as_py()
        input_ids, segments = map(load_numpy_file, _shard_paths(folder, shard_id))
        return Shard(input_ids, **segments).sequences(shard_id)

    shards = spark.read.parquet(escape_glob(f"{folder}/manifest")).select("shard")
    # Repartition explicitly: the manifest is tiny compared with the files it lists, so Spark would
    # otherwise use a single task.
    n_tasks = max(spark.sparkContext.defaultParallelism, shards.count() // 4)
    return (
        shards.repartition(n_tasks, "shard")
        .groupBy("shard")
        .applyInArrow(read_shard, SEQUENCES_SCHEMA)
    )
