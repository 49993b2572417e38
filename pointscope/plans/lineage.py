"""Materialization of intermediate results to shared storage, so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from pointscope.sources.files import TempFolder, escape_glob

_scoped_folder: ContextVar[TempFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


@lru_cache(maxsize=8)
def _get_session_folder(spark: SparkSession, parent: str) -> TempFolder:
    return TempFolder(spark, parent)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new shared scratch path, deleted when the enclosing scope or application ends."""
    return (
        _scoped_folder.get() or _get_session_folder(spark, get_checkpoint_dir(spark))
    ).new_path()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete everything materialized inside the block on exit.

    Yields a function that materializes a result in the outer scope, so it outlives the block.
    """
    outer_folder = _scoped_folder.get() or _get_session_folder(
        spark, get_checkpoint_dir(spark)
    )
    folder = TempFolder(spark, get_checkpoint_dir(spark))
    token = _scoped_folder.set(folder)
    try:
        yield lambda rows: write_table(rows, outer_folder.new_path(), rows.sparkSession)
    finally:
        _scoped_folder.reset(token)
        folder.remove()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark settings for queries run in the block, and restore them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of each query in the block as soon as that query finishes."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return session_settings(spark, {config_key: "true"})


def write_table(
    rows: DataFrame, path: str, spark: SparkSession, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read them back with ``spark``."""
    # Rebalance to write a few files per partition, rather than one from every task.
    rebalanced = rows.hint("rebalance", *partition_by) if partition_by else rows
    rebalanced.write.partitionBy(*partition_by).parquet(path)
    stored = spark.read.schema(rows.schema).parquet(escape_glob(path))
    return stored.select(rows.columns) if partition_by else stored


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute ``rows`` once and return them with truncated lineage, optionally in another session.

    Unlike a checkpoint, a Parquet table gives downstream plans column pruning and accurate size
    statistics.
    """
    spark = spark or rows.sparkSession
    return write_table(rows, new_scratch_path(spark), spark)
