"""Helpers for measuring an operator's I/O from Spark's event log."""

from __future__ import annotations

import json
from collections.abc import Callable
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from pointscope.plans.lineage import materialize, session_settings
from tests.samples import PointSet

N_POINTS = 60_000


def _total_io_bytes(metrics: dict) -> int:
    shuffle_bytes = metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
    return (
        shuffle_bytes
        + metrics["Disk Bytes Spilled"]
        + metrics["Output Metrics"]["Bytes Written"]
    )


def _task_metrics(
    spark: SparkSession, log_dir: Path, operator: Callable[[DataFrame], DataFrame]
) -> list[dict]:
    """Run ``operator`` on uniform random points in a 700 x 700 square and return task metrics."""
    point_set = PointSet.of(np.random.default_rng(0).uniform(0, 700, (N_POINTS, 2)))
    points = materialize(point_set.frame(spark))

    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        # Disable automatic broadcast joins to match the query plan used for large tables.
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            operator(points).write.format("noop").mode("append").save()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    with open(log_dir / "events") as event_log:
        return [
            metrics
            for line in event_log
            if (metrics := json.loads(line).get("Task Metrics"))
        ]


def bytes_per_point(
    spark: SparkSession, log_dir: Path, operator: Callable[[DataFrame], DataFrame]
) -> float:
    """Return the total shuffle write, disk spill and output bytes of ``operator`` per point."""
    return sum(map(_total_io_bytes, _task_metrics(spark, log_dir, operator))) / N_POINTS


def rows_read_per_point(
    spark: SparkSession, log_dir: Path, operator: Callable[[DataFrame], DataFrame]
) -> float:
    """Return the rows ``operator`` reads per point, from its input and tables it materializes."""
    tasks = _task_metrics(spark, log_dir, operator)
    return sum(task["Input Metrics"]["Records Read"] for task in tasks) / N_POINTS
