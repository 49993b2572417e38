"""Schemas and readers for the Parquet tables stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointscope.functions.geometry import is_valid_position

SCHEMAS = {
    "points": "point_id BIGINT, dataset_id BIGINT, x DOUBLE, y DOUBLE, observed_at TIMESTAMP, "
    "note STRING",
    "point_lines": "input_name STRING, file_name STRING, line_no BIGINT, line STRING",
    "point_feed": "reading_id BIGINT, dataset_id BIGINT, x DOUBLE, y DOUBLE, "
    "observed_at TIMESTAMP, arrived_at TIMESTAMP",
    "probe_points": "probe_id BIGINT, x DOUBLE, y DOUBLE",
    "point_changes": "change_id BIGINT, point_id BIGINT, is_delete BOOLEAN, dataset_id BIGINT, "
    "x DOUBLE, y DOUBLE, changed_at TIMESTAMP",
    "point_labels": "point_id BIGINT, is_anomaly BOOLEAN",
    "sites": "site_id BIGINT, x DOUBLE, y DOUBLE, reach DOUBLE",
    "datasets": "dataset_id BIGINT, title STRING, d DOUBLE, m INT, k INT",
    "centers": "center_set STRING, center_rank INT, x DOUBLE, y DOUBLE",
    "run_requests": "run_id BIGINT, job STRING, input_name STRING, arg_d STRING, arg_m STRING, "
    "arg_k STRING, arg_l STRING",
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, event_type STRING, value DOUBLE",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, including invalid rows."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_valid(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the rows of a table that have a valid position."""
    return read_table(spark, data_dir, name).filter(is_valid_position())


def load_points(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Load the valid stored points as ``point_id, x, y`` plus any ``extra_cols``."""
    return read_valid(spark, data_dir, "points").selectExpr(
        "point_id", "x", "y", *extra_cols
    )


def load_centers(spark: SparkSession, data_dir: str, center_set: str) -> DataFrame:
    """Load the valid centers in ``center_set`` as ``center_rank, x, y``."""
    centers = read_valid(spark, data_dir, "centers")
    return centers.filter(F.col("center_set") == center_set).drop("center_set")
