"""Shared streaming utilities: reading the feed and processing micro-batches exactly once.

A job's ``start_*`` function returns the running query. By default it processes all available
data and stops; with a trigger interval, such as ``"1 minute"``, it keeps running. When restarted
on the same store, it resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pointscope.operators.points import filter_valid_points
from pointscope.plans.lineage import materialize, scratch_scope, session_settings
from pointscope.sources.store import Commit, Store
from pointscope.sources.tables import SCHEMAS

# Default to the on-disk RocksDB state store with changelog checkpointing. Session settings win.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream readings from the Parquet files in a directory or matching a glob."""
    reader = spark.readStream.schema(SCHEMAS["point_feed"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(path))


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(
            np.unique(batch["reading_id"].to_numpy(), return_index=True)[1]
        )


def deduplicate_readings(feed: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate valid readings by id, returning ``reading_id, x, y`` and ``extra_cols``.

    Duplicates can arrive arbitrarily late, so there is no watermark: state retains every id.
    """
    readings = filter_valid_points(feed).select("reading_id", "x", "y", *extra_cols)
    # Streaming deduplication has no map-side step, so a burst of duplicates would skew one task.
    return readings.mapInArrow(
        _deduplicate_within_batches, readings.schema
    ).dropDuplicates(["reading_id"])


def start_job(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, Commit], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch in a commit, skipping already committed batches."""
    spark = store.spark

    def process_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Stateful operators must consume the whole batch exactly once, even on a replay.
            materialized_df = materialize(batch_df, spark)
            if not store.has_commit(f"batch-{batch_id}"):
                with store.commit(f"batch-{batch_id}") as commit:
                    process_batch(materialized_df, commit)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        process_idempotently
    )
    writer = writer.option("checkpointLocation", f"{store.path}/_stream")
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    defaults = {
        name: v
        for name, v in STATE_STORE_CONFIG.items()
        if spark.conf.get(name, None) is None
    }
    with session_settings(spark, defaults):
        return writer.start()  # The query snapshots the session config at start.
