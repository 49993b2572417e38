"""Exact substring deduplication by distributed suffix sorting (Lee et al., 2022).

Suffixes are range-partitioned by prefix into equal-sized buckets using sampled splitters. Each
bucket is sorted with multikey quicksort, which makes duplicates adjacent. Comparisons use bytes
rather than hashes, so the result is exact.

A splitter may fall between suffixes with the same prefix, which avoids skew when a passage occurs
in, say, a third of all documents. Any such suffixes left unresolved within their own buckets are
compared across bucket boundaries in an additional, much smaller pass.

Regardless of its size, the corpus is scanned for suffixes twice: to sample and to partition them.
If there are too many buckets for one shuffle, the suffixes are spilled to storage and processed in
*sweeps* of adjacent buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointscope.arguments import validate_count
from pointscope.llm.arrays import (
    to_binary_array,
    mix64,
    lengths_to_offsets,
    rows_to_binary_array,
)
from pointscope.llm.documents import coalesce_batches, unwrap_rows, wrap_with_keys
from pointscope.llm.memory import map_batches
from pointscope.llm.suffixes import (
    STRETCH_DTYPE,
    Suffixes,
    find_repeated_windows,
    sample_suffixes,
    unpack_suffixes,
)
from pointscope.plans.frames import aggregate, with_sql_columns, union_all
from pointscope.plans.lineage import (
    eager_shuffle_cleanup,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from pointscope.plans.ranking import add_global_row_number
from pointscope.plans.sizing import get_shuffle_partitions
from pointscope.sources.files import escape_glob

# Prefix length used to partition suffixes: short enough that adjacent windows can share an anchor,
# and long enough that unrelated suffixes rarely have the same prefix.
LEAD_BYTES = 20

# Long texts are split into overlapping chunks of PIECE_BYTES, compressed in batches of PACK_BYTES.
PIECE_BYTES = 1 << 20
PACK_BYTES = 8 << 20

MIN_SAMPLES_PER_BUCKET = 16
MAX_SAMPLES_PER_BUCKET = 1024
MAX_MIN_BYTES = 1024

# Broadcast join threshold for the removed ranges. Above it, the join shuffles the documents.
MAX_BROADCAST_BYTES = 32 << 20

_PACKS = "bucket INT, texts BINARY, origins BINARY"
_FINDINGS = "key BIGINT, start INT, stop INT, bytes BINARY"


def _iter_sampled_suffixes(
    batches: Iterator[pa.RecordBatch], width: int, lead: int
) -> Iterator[Suffixes]:
    for chunks in coalesce_batches(batches, PACK_BYTES, "bytes"):
        yield from sample_suffixes(chunks, width, lead)


def _iter_stored_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[Suffixes]:
    for packed in coalesce_batches(batches, PACK_BYTES, "texts"):
        yield unpack_suffixes(
            packed["texts"].to_pylist(), packed["origins"].to_pylist()
        )


def _compute_range_boundaries(
    chunks: DataFrame, width: int, lead: int, bucket_size: int
) -> tuple[DataFrame, int]:
    """Return ``bucket, splitter`` lower bounds for all but the first bucket, and the bucket count."""
    stride = math.ceil(bucket_size / MAX_SAMPLES_PER_BUCKET)

    def sample_sort_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _iter_sampled_suffixes(batches, width, lead):
            key, start = (
                suffixes.info[name].astype(np.uint64) for name in ("key", "start")
            )
            sampled = suffixes.take(mix64(mix64(key) + start) % stride == 0)
            yield pa.record_batch(
                {"splitter": rows_to_binary_array(sampled.sort_keys(lead))}
            )

    samples = materialize(map_batches(chunks, sample_sort_keys, "splitter BINARY"))
    n_samples = samples.count()
    step = min(n_samples // get_shuffle_partitions(chunks), bucket_size // stride)
    step = max(step, MIN_SAMPLES_PER_BUCKET)
    splitters = add_global_row_number(samples, ["splitter"], "place").filter(
        f"place % {step} = 0"
    )
    return (
        splitters.selectExpr(f"place DIV {step} AS bucket", "splitter"),
        n_samples // step + 1,
    )


def _find_bucket_repeats(
    bucket: Suffixes, bounds: list[bytes], width: int, lead: int
) -> pa.Table:
    """Return a bucket's repeated spans, plus boundary stretches that may match in another bucket."""
    is_repeat = find_repeated_windows(bucket, width, lead)
    n_repeats = is_repeat.sum(axis=1)
    # All windows of a stretch overlap, so its repeats form one contiguous span.
    info = bucket.info[n_repeats > 0]
    is_repeat = is_repeat[n_repeats > 0]
    first = is_repeat.argmax(axis=1)
    last = width - lead - is_repeat[:, ::-1].argmax(axis=1)
    start, stop = (
        (info["start"] + offset).astype(np.int32) for offset in (first, last + width)
    )
    spans = pa.table({"key": info["key"], "start": start, "stop": stop})

    boundary_prefixes = np.array([bound[:lead] for bound in bounds], f"S{lead}")
    is_on_boundary = np.isin(
        bucket.leads(lead).view(boundary_prefixes.dtype).ravel(), boundary_prefixes
    )
    unresolved = bucket.take(
        is_on_boundary & (n_repeats <= bucket.info["length"] - width)
    )
    content = to_binary_array(
        unresolved.stretches(), lengths_to_offsets(unresolved.info["length"])
    )
    origins = {name: unresolved.info[name] for name in ("key", "start")}
    stretches = pa.table(origins | {"bytes": content.cast(pa.binary())})
    return pa.concat_tables([spans, stretches], promote_options="default")


def _range_partition_suffixes(
    rows: DataFrame, read_suffixes: Callable, bounds: Broadcast, lead: int
) -> DataFrame:
    """Range-partition the output of ``read_suffixes`` by ``bounds`` into ``_PACKS`` rows."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in read_suffixes(batches):
            keys = suffixes.sort_keys(lead).view(bounds.value.dtype).ravel()
            bucket = np.searchsorted(bounds.value, keys, "right") - 1
            order = np.argsort(bucket, kind="stable")
            buckets, sizes = np.unique(bucket, return_counts=True)
            packed = [
                suffixes.take(order[a:b]).pack()
                for a, b in pairwise(lengths_to_offsets(sizes))
            ]
            columns = buckets.astype(np.int32), *map(pa.array, zip(*packed))
            yield pa.record_batch(list(columns), ["bucket", "texts", "origins"])

    return map_batches(rows, assign_buckets, _PACKS)


def _process_bucket_range(
    rows: DataFrame, read_suffixes: Callable, bounds: np.ndarray, width: int, lead: int
) -> DataFrame:
    """Find repeats in the buckets between consecutive ``bounds`` and return ``_FINDINGS`` rows."""
    broadcast_bounds = rows.sparkSession.sparkContext.broadcast(bounds)

    def process_bucket(packed: pa.Table) -> pa.Table:
        bucket = packed["bucket"][0].as_py()
        suffixes = unpack_suffixes(
            packed["texts"].to_pylist(), packed["origins"].to_pylist()
        )
        return _find_bucket_repeats(
            suffixes, broadcast_bounds.value[bucket : bucket + 2].tolist(), width, lead
        )

    packed = _range_partition_suffixes(
        rows, read_suffixes, broadcast_bounds, lead
    ).repartitionById(len(bounds) - 1, "bucket")
    results = materialize(
        packed.groupBy("bucket").applyInArrow(process_bucket, _FINDINGS)
    )
    broadcast_bounds.destroy()
    return results


def _sort_buckets(
    chunks: DataFrame,
    splitters: DataFrame,
    n_buckets: int,
    sweep_size: int,
    width: int,
    lead: int,
) -> DataFrame:
    """Return the ``_FINDINGS`` rows of all buckets, scanning ``chunks`` only once."""
    spark = chunks.sparkSession
    key_bytes = lead + STRETCH_DTYPE.itemsize
    read_suffixes = partial(_iter_sampled_suffixes, width=width, lead=lead)

    def collect_bounds(low: int, high: int, step: int = 1) -> np.ndarray:
        inner = splitters.filter(
            f"bucket BETWEEN {low} AND {high} AND bucket % {step} = 0"
        )
        sentinels = [b""] * (low == 0) + [b"\xff" * key_bytes] * (high >= n_buckets)
        return np.array(
            sorted(inner.toArrow()["splitter"].to_pylist() + sentinels), f"S{key_bytes}"
        )

    if n_buckets <= sweep_size:
        return _process_bucket_range(
            chunks, read_suffixes, collect_bounds(0, n_buckets), width, lead
        )
    path = new_scratch_path(spark)
    sweep_bounds = collect_bounds(0, n_buckets, sweep_size)
    partitioned = _range_partition_suffixes(
        chunks, read_suffixes, spark.sparkContext.broadcast(sweep_bounds), lead
    )
    partitioned.write.partitionBy("bucket").parquet(path)
    spilled = spark.read.schema(_PACKS).parquet(escape_glob(path))
    sweep_results = []
    for sweep, low in enumerate(range(0, n_buckets, sweep_size)):
        packed = spilled.filter(f"bucket = {sweep}")
        bucket_bounds = collect_bounds(low, low + sweep_size)
        sweep_results.append(
            _process_bucket_range(
                packed, _iter_stored_suffixes, bucket_bounds, width, lead
            )
        )
    return union_all(sweep_results)


def _find_repeated_spans(
    chunks: DataFrame, width: int, bucket_size: int, sweep_size: int
) -> DataFrame:
    """Return overlapping ``key, start, stop`` spans covering exactly the windows seen earlier."""
    pass_results, lead = [], min(LEAD_BYTES, width)
    while True:
        splitters, n_buckets = _compute_range_boundaries(
            chunks, width, lead, bucket_size
        )
        pass_results.append(
            _sort_buckets(chunks, splitters, n_buckets, sweep_size, width, lead)
        )
        if n_buckets == 1:
            return union_all(pass_results).filter("bytes IS NULL").drop("bytes")
        # Later passes key on the full window, so a boundary only splits identical windows and
        # each side keeps one copy.
        chunks = pass_results[-1].filter("bytes IS NOT NULL").drop("stop")
        lead = width


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    bucket_size: int = 1 << 18,
    sweep_size: int = 1 << 17,
) -> DataFrame:
    """Deduplicate substrings, adding ``removed`` (``start, stop`` byte ranges) and ``kept`` columns.

    A byte of the UTF-8 text is removed if it is part of a ``min_bytes``-byte substring that also
    starts earlier, either in a document with a lower id or in the same document. Occurrences may
    overlap but never span documents, and are matched against the original input. The ranges are
    maximal and sorted. They may split a multibyte character, so ``kept``, which holds the remaining
    bytes, is binary; use ``make_valid_utf8`` to convert it to text.

    Each task sorts about ``bucket_size`` suffixes, roughly one per 35 bytes of text. ``sweep_size``
    buckets are shuffled at a time, which bounds both the splitter broadcast and the shuffle files
    on the executors. Neither setting affects the result.

    Null and empty texts produce an empty ``kept``. Among duplicate rows, one is treated as the
    first occurrence and keeps its text.
    """
    if not 8 <= min_bytes <= MAX_MIN_BYTES:
        raise ValueError(
            f"min_bytes must be from 8 to {MAX_MIN_BYTES}, got {min_bytes!r}"
        )
    validate_count("bucket_size", bucket_size, 1)
    validate_count("sweep_size", sweep_size, 1)
    keyed = wrap_with_keys(docs)
    content_sql = "binary(coalesce(text, ''))"
    texts = keyed.selectExpr("key", f"{content_sql} AS content")
    starts_sql = (
        f"sequence(0, greatest(length(content) - {min_bytes}, 0), {PIECE_BYTES})"
    )
    chunk_sql = f"substring(content, start + 1, {PIECE_BYTES + min_bytes - 1}) AS bytes"
    chunks = texts.selectExpr(
        "key", f"inline(transform({starts_sql}, start -> (start, {chunk_sql})))"
    )
    with scratch_scope(docs.sparkSession) as retain, eager_shuffle_cleanup(
        docs.sparkSession
    ):
        spans = _find_repeated_spans(chunks, min_bytes, bucket_size, sweep_size)
        endpoint_aggs = {
            f"{endpoint}s": f"sort_array(collect_list({endpoint}))"
            for endpoint in ("start", "stop")
        }
        # Merge intervals: with starts and stops sorted, gaps occur exactly where the next start
        # exceeds a stop.
        merged = aggregate(spans, ["key"], **endpoint_aggs).selectExpr(
            "key",
            "filter(starts, (start, i) -> coalesce(start > get(stops, i - 1), true)) AS starts",
            "filter(stops, (stop, i) -> coalesce(stop < get(starts, i + 1), true)) AS stops",
        )
        merged = retain(merged)
    estimated_bytes = merged.selectExpr(
        "coalesce(sum(80L + 8L * size(starts)), 0)"
    ).first()[0]
    merged = F.broadcast(merged) if estimated_bytes <= MAX_BROADCAST_BYTES else merged
    joined = with_sql_columns(
        keyed.join(merged, "key", "left"),
        content=content_sql,
        starts="coalesce(starts, array())",
        stops="coalesce(stops, array())",
    )
    kept_segments_sql = (
        "zip_with(array_prepend(stops, 0), array_append(starts, length(content)), "
        "(a, b) -> string(substring(content, a + 1, b - a)))"
    )
    deduplicated = with_sql_columns(
        joined,
        removed="zip_with(starts, stops, (start, stop) -> (start, stop))",
        kept=f"binary(concat_ws('', {kept_segments_sql}))",
    )
    return unwrap_rows(deduplicated, "removed", "kept")
