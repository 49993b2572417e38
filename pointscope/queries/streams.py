"""Streaming queries, each run to completion over all available feed data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from pointscope.functions.time import to_micros
from pointscope.queries import sql
from pointscope.queries.common import SLICE_D, D, NUM_CENTERS, M, get_job_store
from pointscope.sources.files import escape_glob
from pointscope.sources.tables import load_centers, load_points
from pointscope.streaming import centers, grids, outliers
from pointscope.streaming.runner import read_feed

HOUR, DAY = timedelta(hours=1), timedelta(days=1)
SLIDE, LATENESS = 12 * HOUR, 6 * HOUR


def _read_point_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    # Use a glob so that the table can be either a single file or a directory.
    return read_feed(spark, escape_glob(str(data_dir)) + "/{point_feed.parquet}")


def stream_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live density grid from a feed with duplicate and late readings."""
    store = get_job_store(spark)
    grids.start_cell_counts(
        _read_point_feed(spark, data_dir), D, store
    ).awaitTermination()
    return grids.read_live_cells(store)


STREAM_CELL_COUNTS_SQL = f"""
SELECT i, j, count(*) AS size, min(observed_at) AS first_seen, max(observed_at) AS last_seen
FROM {sql.with_cell_index(sql.READINGS, D)} GROUP BY ALL"""


def stream_window_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sure and uncertain outliers per 24-hour window, excluding data over 6 hours late."""
    store = get_job_store(spark)
    feed = _read_point_feed(spark, data_dir)
    grids.start_window_counts(
        feed, SLICE_D, M, store, DAY, SLIDE, LATENESS
    ).awaitTermination()
    return store.read(grids.WINDOW_COUNTS)


STREAM_WINDOW_OUTLIER_COUNTS_SQL = f"""
WITH windowed AS (
        SELECT x, y, epoch_us(arrived_at) - epoch_us(observed_at) > {to_micros(LATENESS)} AS late,
               to_timestamp((floor(epoch_us(observed_at) / {to_micros(SLIDE)}) - back)
                            * {SLIDE.total_seconds()}) AS window_start
        FROM {sql.READINGS}, range({DAY // SLIDE}) u(back) WHERE observed_at IS NOT NULL),
     on_time AS (FROM windowed WHERE NOT late)
SELECT window_start, coalesce(n_points, 0) AS n_points, count(*) FILTER (late) AS n_late,
       coalesce(n_sure, 0) AS n_sure, coalesce(n_uncertain, 0) AS n_uncertain
FROM windowed
LEFT JOIN {sql.grid_counts("on_time", SLICE_D, M, ["window_start"])} USING (window_start)
GROUP BY ALL"""


def stream_novelty_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for live readings in regions where the stored points are sparse."""
    store = get_job_store(spark)
    points = load_points(spark, data_dir)
    grids.start_novelty_alerts(
        _read_point_feed(spark, data_dir), points, D, M, store
    ).awaitTermination()
    return store.read(grids.NOVELTY_ALERTS)


STREAM_NOVELTY_ALERTS_SQL = f"""
SELECT reading_id, 1 + coalesce(sum(size) FILTER (ring <= 1), 0)::BIGINT AS n3,
       1 + coalesce(sum(size), 0)::BIGINT AS n7, if(n7 <= {M}, 'sure', 'uncertain') AS status
FROM {sql.explode_neighbor_cells(sql.with_cell_index(sql.READINGS, D), 3)} a
LEFT JOIN {sql.cells(sql.POINTS, D)} b ON b.i = ni AND b.j = nj
GROUP BY reading_id HAVING n3 <= {M}"""


def stream_live_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for readings that are outliers on arrival, cleared once enough neighbors arrive."""
    store = get_job_store(spark)
    outliers.start_live_outliers(
        _read_point_feed(spark, data_dir), D, M, store
    ).awaitTermination()
    return outliers.read_alerts(store)


STREAM_LIVE_OUTLIERS_SQL = f"""
SELECT a.reading_id, a.arrived_at AS raised_at, min(b.arrived_at, {M + 1})[{M + 1}] AS cleared_at
FROM {sql.READINGS} a JOIN {sql.READINGS} b ON {sql.within_distance(D)}
GROUP BY ALL HAVING cleared_at IS NULL OR cleared_at > raised_at"""


def stream_sliding_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with too few neighbors in the preceding 24 hours."""
    store = get_job_store(spark)
    feed = _read_point_feed(spark, data_dir)
    outliers.start_sliding_outliers(feed, SLICE_D, M, store, DAY).awaitTermination()
    return outliers.read_flags(store)


STREAM_SLIDING_OUTLIERS_SQL = f"""
SELECT a.reading_id, a.observed_at, count(*) AS neighbors
FROM {sql.READINGS} a JOIN {sql.READINGS} b ON {sql.within_distance(SLICE_D)}
WHERE epoch_us(a.observed_at) - epoch_us(b.observed_at) BETWEEN 0 AND {to_micros(DAY)}
GROUP BY ALL HAVING neighbors <= {M}"""


def stream_center_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly reading count and radius of each regional center."""
    store = get_job_store(spark)
    regional_centers = load_centers(spark, data_dir, "regional")
    centers.start_center_load(
        _read_point_feed(spark, data_dir), regional_centers, store
    ).awaitTermination()
    return centers.read_center_load(store)


STREAM_CENTER_LOAD_SQL = f"""
WITH timed AS (SELECT *, reading_id AS point_id FROM {sql.READINGS} WHERE observed_at IS NOT NULL)
SELECT to_timestamp(floor(epoch_us(observed_at) / {to_micros(HOUR)}) * 3600) AS hour_start,
       center_rank, count(*) AS n_readings, max(dist) AS radius
FROM timed JOIN {sql.nearest_center_assignments("timed", sql.centers("regional"))} USING (point_id) GROUP BY ALL"""


def stream_kcenter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 16 centers from the feed in a single pass with bounded state."""
    store = get_job_store(spark)
    centers.start_kcenter(
        _read_point_feed(spark, data_dir), NUM_CENTERS, store
    ).awaitTermination()
    return store.read(centers.LIVE_CENTERS)
