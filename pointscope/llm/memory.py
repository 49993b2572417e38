"""Utilities to limit Python worker memory, including when workers are reused across stages."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Spark includes the row that exceeds this limit, so leave headroom to keep most batches under 2 MB.
MAX_BATCH_BYTES = 1_800_000


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``MAX_BATCH_BYTES`` unless the session already sets a limit.

    A task holds several copies of each batch, all outside the JVM heap. Spark reads the setting at
    execution time, so the application that owns the session should call this; operators never do.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS. A reused worker would otherwise retain it indefinitely."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of wide rows via ``mapInArrow``, releasing memory after each task."""

    def map_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(map_and_release, schema)
