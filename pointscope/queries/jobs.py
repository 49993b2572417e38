"""Queries that run each batch job once against its own output store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointscope.jobs import (
    batches,
    corrections,
    daily,
    publish,
    reports,
    tiles,
    tracking,
)
from pointscope.operators import changes
from pointscope.queries import sql
from pointscope.queries.common import (
    AUTO_K,
    NUM_PARTS,
    SLICE_D,
    TOP_N,
    D,
    M,
    get_job_store,
)
from pointscope.sources.tables import load_centers, load_points, read_table, read_valid

PYRAMID_LEVELS = 8
TILES_PER_SIDE = 16

# Capacity of each center, as a multiple of the average number of points per center.
CAPACITY_SLACK = 1.25


def grid_outlier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the grid report for the stored points: summary counts and the smallest cells."""
    return reports.build_grid_report(
        read_table(spark, data_dir, "points"), D, M, TOP_N, parts=1
    ).rows


GRID_OUTLIER_JOB_SQL = f"""
SELECT unnest(['points', 'sure', 'uncertain']) AS item, 0 AS item_rank,
       unnest([n_points, n_sure, n_uncertain]) AS n, NULL AS i, NULL AS j
FROM {sql.grid_counts(sql.POINTS, D, M)}
UNION ALL
SELECT 'cell', row_number() OVER (ORDER BY size, i, j)::INT AS place, size, i, j
FROM {sql.cells(sql.POINTS, D)} QUALIFY place <= {TOP_N}"""


def _read_requests_and_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "run_requests"), read_table(
        spark, data_dir, "point_lines"
    )


def _runs_sql(job: str, accepted: str) -> str:
    int_arg_columns = ", ".join(
        f"try_cast(regexp_extract(arg_{name}, '^[0-9]{{1,9}}$') AS INT) AS {name}"
        for name in "mkl"
    )
    return f"""(
    SELECT *, CASE WHEN NOT coalesce({accepted}, false) THEN 'bad_arguments'
                   WHEN clean IS NULL THEN 'not_found'
                   WHEN NOT clean THEN 'bad_input' ELSE 'ok' END AS outcome
    FROM (SELECT run_id, input_name, {sql.number("arg_d")} AS d, {int_arg_columns}
          FROM run_requests WHERE job = '{job}')
    LEFT JOIN (SELECT input_name, bool_and(good) AS clean FROM {sql.LINES} GROUP BY ALL)
    USING (input_name))"""


def outlier_run_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each requested outlier job and return its status and counts."""
    return batches.run_outlier_batch(
        *_read_requests_and_lines(spark, data_dir), get_job_store(spark)
    )


OUTLIER_RUN_BATCH_SQL = f"""
WITH runs AS {_runs_sql("outliers", "d BETWEEN 1e-6 AND 1e9 AND m >= 0 AND k >= 0 AND l > 0")},
     own AS MATERIALIZED (FROM runs JOIN {sql.LINES} USING (input_name) WHERE outcome = 'ok')
SELECT run_id, outcome AS status, n_points, n_exact, n_sure, n_uncertain
FROM runs
LEFT JOIN {sql.grid_counts("own", "d", "m", ["run_id", "m"])} USING (run_id)
LEFT JOIN {sql.exact_count("own", "d", "m", ["run_id", "d"])} USING (run_id)"""


def auto_radius_run_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each requested auto-radius job and return its status, radius and counts."""
    requests, lines = _read_requests_and_lines(spark, data_dir)
    return batches.run_auto_radius_batch(requests, lines, get_job_store(spark))


AUTO_RADIUS_RUN_BATCH_SQL = f"""
WITH runs AS {_runs_sql("auto_radius", "m >= 0 AND k > 0 AND l > 0")},
     own AS MATERIALIZED (
        SELECT run_id, m, k, x, y, (line_no % l + l) % l AS part,
               row_number() OVER (ORDER BY file_name, line_no) AS point_id
        FROM runs JOIN {sql.LINES} USING (input_name) WHERE outcome = 'ok'),
     coreset AS {sql.farthest_first_traversal("own", "step <= k", ["run_id", "k", "part"])},
     chosen AS {sql.farthest_first_traversal("coreset", "step <= k", ["run_id", "k"])},
     radii AS (SELECT run_id, max(dist) AS radius FROM {sql.nearest_center_assignments("own", "chosen", ["run_id"])}
               GROUP BY run_id HAVING radius >= 1e-6),
     scaled AS (FROM own JOIN radii USING (run_id))
SELECT run_id, if(outcome = 'ok' AND radius IS NULL, 'zero_radius', outcome) AS status,
       n_points, radius, n_sure, n_uncertain
FROM runs LEFT JOIN radii USING (run_id)
LEFT JOIN {sql.grid_counts("scaled", "radius", "m", ["run_id", "m"])} USING (run_id)"""


def clean_point_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a cleaned copy of the points and return each input row's classification."""
    raw_points = read_table(spark, data_dir, "points")
    return publish.export_clean_points(raw_points, D, M, get_job_store(spark))


CLEAN_POINT_EXPORT_SQL = f"""
SELECT point_id,
       if(neighbors IS NULL, 'invalid', if(neighbors <= {M}, 'outlier', 'kept')) AS verdict
FROM points LEFT JOIN {sql.with_neighbors(sql.POINTS, D)} USING (point_id)"""


def kcenter_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the k-center cluster assignments and return each cluster's size and spread."""
    points = load_points(spark, data_dir)
    return publish.publish_clusters(points, AUTO_K, NUM_PARTS, get_job_store(spark))


KCENTER_CLUSTER_SUMMARY_SQL = f"""
WITH chosen AS {sql.two_round_centers(AUTO_K, NUM_PARTS)}
SELECT center_rank, c.point_id, count(*) AS n_points, max(p.dist) AS radius,
       avg(p.dist) AS mean_dist
FROM chosen c JOIN {sql.nearest_center_assignments(sql.POINTS, "chosen")} p USING (center_rank) GROUP BY ALL"""


def grid_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return per-cell point counts at eight zoom levels, for density maps."""
    points = load_points(spark, data_dir)
    return publish.publish_pyramid(points, D, PYRAMID_LEVELS, get_job_store(spark))


GRID_PYRAMID_SQL = f"""
SELECT zoom::INT AS level, floor(c.i / 2 ** zoom)::BIGINT AS i, floor(c.j / 2 ** zoom)::BIGINT AS j,
       sum(c.size)::BIGINT AS size, count(*) AS n_base_cells
FROM {sql.cells(sql.POINTS, D)} c, range({PYRAMID_LEVELS}) u(zoom) GROUP BY ALL"""


def daily_outlier_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each day's outliers into a table partitioned by day, and return them."""
    points = load_points(spark, data_dir, "observed_at")
    return daily.backfill(points, SLICE_D, M, get_job_store(spark))


DAILY_OUTLIER_TABLE_SQL = f"""
WITH dated AS (
    SELECT *, make_timestamp(epoch_us(observed_at))::DATE AS observed_day
    FROM {sql.POINTS} WHERE observed_at IS NOT NULL)
SELECT point_id, observed_day, neighbors
FROM {sql.with_neighbors("dated", SLICE_D, ["observed_day"])} WHERE neighbors <= {M}"""


def point_change_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the stored point table and return the updated table."""
    store = get_job_store(spark)
    corrections.create_point_table(read_table(spark, data_dir, "points"), store)
    corrections.merge_changes(read_table(spark, data_dir, "point_changes"), store)
    return corrections.read_point_table(store).select(
        "point_id", "dataset_id", "x", "y"
    )


POINT_CHANGE_MERGE_SQL = """
SELECT point_id, dataset_id, x, y FROM points ANTI JOIN point_changes USING (point_id)
UNION ALL
SELECT point_id, dataset_id, x, y FROM point_changes
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND NOT is_delete"""

_MERGED_SQL = f"(FROM ({POINT_CHANGE_MERGE_SQL}) WHERE {sql.VALID_POINT_FILTER})"


def grid_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log and return the old and new size of each grid cell that changed."""
    store = get_job_store(spark)
    raw_points = read_table(spark, data_dir, "points").select("point_id", "x", "y")
    corrections.create_point_table(raw_points, store, grid_d=D)
    corrections.merge_changes(read_table(spark, data_dir, "point_changes"), store)
    return store.read(corrections.CELL_CHANGES)


GRID_INCREMENTAL_UPDATE_SQL = f"""
SELECT i, j, coalesce(a.size, 0) AS old_size, coalesce(b.size, 0) AS new_size
FROM {sql.cells(sql.POINTS, D)} a FULL JOIN {sql.cells(_MERGED_SQL, D)} b USING (i, j)
WHERE old_size != new_size"""


def outlier_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points whose outlier status changes when the change log is applied."""
    change_log = read_table(spark, data_dir, "point_changes")
    return changes.outlier_status_changes(
        load_points(spark, data_dir), change_log, D, M
    )


OUTLIER_STATUS_CHANGES_SQL = f"""
SELECT point_id,
       if(a.neighbors IS NULL, 'absent', if(a.neighbors <= {M}, 'outlier', 'inlier')) AS old_status,
       if(b.neighbors IS NULL, 'absent', if(b.neighbors <= {M}, 'outlier', 'inlier')) AS new_status
FROM {sql.with_neighbors(sql.POINTS, D)} a
FULL JOIN {sql.with_neighbors(_MERGED_SQL, D)} b USING (point_id)
WHERE (old_status = 'outlier') != (new_status = 'outlier')"""


def cluster_tracking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each day's dense clusters, with their tracks and links to the next day."""
    points = load_points(spark, data_dir, "observed_at")
    return tracking.track_clusters(points, SLICE_D, M, get_job_store(spark))


def balanced_tiling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the points to at most 256 compact, balanced tiles and return each point's tile."""
    points = read_valid(spark, data_dir, "points")
    tiled_points = tiles.publish_tiles(points, TILES_PER_SIDE, get_job_store(spark))
    return tiled_points.select("point_id", "x", "y", "tile")


def capacity_assignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign points to the 'square' centers within capacity limits, keeping total distance low."""
    points = load_points(spark, data_dir)
    centers = load_centers(spark, data_dir, "square")
    return publish.publish_assignment(
        points, centers, CAPACITY_SLACK, get_job_store(spark)
    )
