"""Queries that extract, validate and profile points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointscope.operators import points
from pointscope.plans.frames import with_sql_columns
from pointscope.queries import sql
from pointscope.queries.common import NUM_PARTS
from pointscope.sources.events import event_points
from pointscope.sources.tables import load_points, read_table
from pointscope.sources.text import validate_files


def as_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the first two fields of each stored text line into validated coordinates."""
    lines = read_table(spark, data_dir, "point_lines")
    fields = with_sql_columns(
        lines, first="split_part(line, ',', 1)", second="split_part(line, ',', 2)"
    )
    return points.as_points(fields, "first", "second", keep=["file_name", "line_no"])


AS_POINTS_SQL = f"SELECT file_name, line_no, x, y FROM {sql.LINES} WHERE good"


def events_as_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid events to points, with hours since 2024-01-01 as x and the value as y."""
    return event_points(read_table(spark, data_dir, "events"))


EVENTS_AS_POINTS_SQL = """
SELECT event_id, (epoch_us(ts) - epoch_us(TIMESTAMP '2024-01-01'))::DOUBLE / 3600000000 AS x,
       value AS y
FROM events WHERE ts IS NOT NULL AND abs(value) <= 1e9"""


def partition_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to its partition for two-round k-center."""
    return points.partition_points(load_points(spark, data_dir), NUM_PARTS)


PARTITION_POINTS_SQL = f"""
SELECT point_id, x, y, ((point_id % {NUM_PARTS} + {NUM_PARTS}) % {NUM_PARTS})::INT AS part FROM {sql.POINTS}"""


def count_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of valid points."""
    return points.count_points(load_points(spark, data_dir))


COUNT_POINTS_SQL = f"SELECT count(*) AS n_points FROM {sql.POINTS}"


def distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate points by position, returning the lowest point ID and row count for each."""
    return points.distinct_points(load_points(spark, data_dir))


DISTINCT_POINTS_SQL = f"""
SELECT point_id, if(x = 0, 0, x) AS x, if(y = 0, 0, y) AS y, copies FROM {sql.POSITIONS}"""


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's bounding box and counts of rows, valid points and distinct positions."""
    return points.profile_points(read_table(spark, data_dir, "points"), ["dataset_id"])


DATASET_PROFILE_SQL = f"""
SELECT dataset_id, count(*) AS n_rows, count(*) FILTER (ok) AS n_points,
       count(DISTINCT (x, y)) FILTER (ok) AS n_positions,
       min(x) FILTER (ok) AS min_x, max(x) FILTER (ok) AS max_x,
       min(y) FILTER (ok) AS min_y, max(y) FILTER (ok) AS max_y
FROM (SELECT *, {sql.VALID_POINT_FILTER} AS ok FROM points) GROUP BY dataset_id"""


def point_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each text file's strict validation result, error counts and first invalid line."""
    return validate_files(read_table(spark, data_dir, "point_lines"))


POINT_FILE_VALIDATION_SQL = f"""
SELECT input_name, file_name, count(*) AS n_lines, count(*) FILTER (good) AS n_good,
       count(*) FILTER (NOT contains(line, ',')) AS n_too_few_fields,
       count(*) FILTER (contains(line, ',') AND (x IS NULL OR y IS NULL)) AS n_not_number,
       count(*) FILTER (x IS NOT NULL AND y IS NOT NULL AND NOT good) AS n_out_of_range,
       min(line_no) FILTER (NOT good) AS first_bad_line, bool_and(good) AS accepted
FROM {sql.LINES} GROUP BY ALL"""
