"""Queries for exact neighbor counts, outlier detection and parameter tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointscope.functions.geometry import COORDINATE_LIMIT, MIN_RADIUS, operand
from pointscope.operators import calibration, density, neighbors, outliers, pairs
from pointscope.plans.frames import merge_counts
from pointscope.plans.lineage import materialize
from pointscope.plans.skew import salted_join
from pointscope.queries import sql
from pointscope.queries.common import TOP_N, D, M
from pointscope.sources.events import scaled_event_points
from pointscope.sources.tables import load_points, read_table, read_valid

CLOSE_D = 1.0
SCALED_D = 0.05
PROFILE_RADII = [0, 1, 2, 5, 10]
SWEEP_RADII = [2.5, 5.0, 10.0, 20.0]
SWEEP_LIMITS = [3, 5, 10]
TUNING_RADII = [5, 10, 20, 40]
TUNING_LIMITS = [2, 5, 10]


def radius_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ordered pairs of probe points within distance ``D`` of each other."""
    probes = read_valid(spark, data_dir, "probe_points").withColumnRenamed(
        "probe_id", "point_id"
    )
    return pairs.radius_join(probes, D).withColumnRenamed("point_id", "probe_id")


RADIUS_JOIN_SQL = f"""
SELECT a.probe_id, b.probe_id AS neighbor_id, {sql.dist()} AS dist
FROM {sql.PROBES} a JOIN {sql.PROBES} b ON {sql.within_distance(D)}"""


def neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's exact neighbor count within ``CLOSE_D``."""
    return neighbors.neighbor_counts(load_points(spark, data_dir), CLOSE_D)


NEIGHBOR_COUNTS_SQL = (
    f"SELECT point_id, neighbors FROM {sql.with_neighbors(sql.POINTS, CLOSE_D)}"
)


def exact_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all distance-based outliers."""
    return outliers.exact_outliers(load_points(spark, data_dir), D, M)


EXACT_OUTLIERS_SQL = f"""
SELECT point_id, x, y, neighbors FROM {sql.with_neighbors(sql.POINTS, D)} WHERE neighbors <= {M}"""


def exact_outlier_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distance-based outliers."""
    return outliers.exact_outlier_count(load_points(spark, data_dir), D, M)


EXACT_OUTLIER_COUNT_SQL = f"SELECT count(*) AS n_exact FROM ({EXACT_OUTLIERS_SQL})"


def top_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outliers with the fewest neighbors."""
    return outliers.top_outliers(load_points(spark, data_dir), D, M, TOP_N)


TOP_OUTLIERS_SQL = f"{EXACT_OUTLIERS_SQL} ORDER BY neighbors, point_id LIMIT {TOP_N}"


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact outlier count along with its grid-based bounds."""
    return outliers.outlier_report(load_points(spark, data_dir), D, M)


OUTLIER_REPORT_SQL = f"""
SELECT n_points, ({EXACT_OUTLIER_COUNT_SQL}) AS n_exact, n_sure, n_uncertain
FROM {sql.grid_counts(sql.POINTS, D, M)}"""


def outlier_report_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``outlier_report`` for each dataset with valid settings, using its own d and m."""
    valid_settings_filter = (
        f"d BETWEEN {operand(MIN_RADIUS)} AND {operand(COORDINATE_LIMIT)} AND m >= 0"
    )
    settings = (
        read_table(spark, data_dir, "datasets")
        .filter(valid_settings_filter)
        .select("dataset_id", "d", "m")
    )
    points = read_valid(spark, data_dir, "points").select("dataset_id", "x", "y")
    points = materialize(salted_join(points, settings, ["dataset_id"]))
    report = outliers.outlier_report(points, "d", "m", settings.columns)
    count_columns = ["n_points", "n_exact", "n_sure", "n_uncertain"]
    return merge_counts([settings, report], ["dataset_id"], *count_columns)


OUTLIER_REPORT_BY_DATASET_SQL = f"""
WITH settings AS (SELECT dataset_id, d, m FROM datasets WHERE d BETWEEN 1e-6 AND 1e9 AND m >= 0),
     own AS (SELECT * FROM {sql.POINTS} JOIN settings USING (dataset_id))
SELECT dataset_id, coalesce(n_points, 0) AS n_points, coalesce(n_exact, 0) AS n_exact,
       coalesce(n_sure, 0) AS n_sure, coalesce(n_uncertain, 0) AS n_uncertain
FROM settings
LEFT JOIN {sql.grid_counts("own", "d", "m", ["dataset_id", "m"])} USING (dataset_id)
LEFT JOIN {sql.exact_count("own", "d", "m", ["dataset_id", "d"])} USING (dataset_id)"""


def top_outliers_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``TOP_N`` outliers with the fewest neighbors in each dataset."""
    points = load_points(spark, data_dir, "dataset_id").filter("dataset_id IS NOT NULL")
    ranked_outliers = outliers.top_outliers_by(points, D, M, TOP_N, ["dataset_id"])
    return ranked_outliers.select(
        "dataset_id", "outlier_rank", "point_id", "x", "y", "neighbors"
    )


TOP_OUTLIERS_BY_DATASET_SQL = f"""
SELECT dataset_id,
       row_number() OVER (PARTITION BY dataset_id ORDER BY neighbors, point_id)::INT
           AS outlier_rank,
       point_id, x, y, neighbors
FROM {sql.with_neighbors(sql.POINTS, D, ["dataset_id"])}
WHERE dataset_id IS NOT NULL AND neighbors <= {M}
QUALIFY outlier_rank <= {TOP_N}"""


def uncertain_point_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact outlier status of each point that the grid classifies as uncertain."""
    return outliers.resolve_uncertain(load_points(spark, data_dir), D, M).drop("x", "y")


UNCERTAIN_POINT_RESOLUTION_SQL = f"""
SELECT point_id, n3, n7, neighbors, neighbors <= {M} AS is_outlier
FROM {sql.with_cell_index(sql.with_neighbors(sql.POINTS, D), D)}
JOIN {sql.classified_cells(sql.POINTS, D, M)} USING (i, j)
WHERE status = 'uncertain'"""


def tolerant_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate outliers, with a distance tolerance of 10% of the radius."""
    return outliers.tolerant_outliers(load_points(spark, data_dir), D, M, slack=D / 10)


def scaled_event_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outliers within each event type, after min-max scaling time and value."""
    points = scaled_event_points(read_table(spark, data_dir, "events"))
    return outliers.exact_outliers(points, SCALED_D, M, ["type_key"]).drop("type_key")


SCALED_EVENT_OUTLIERS_SQL = f"""
WITH scaled AS (
    SELECT event_id, event_type,
           coalesce((t - min(t) OVER w) / nullif(max(t) OVER w - min(t) OVER w, 0), 0) AS x,
           coalesce((v - min(v) OVER w) / nullif(max(v) OVER w - min(v) OVER w, 0), 0) AS y
    FROM (SELECT *, epoch_us(ts) AS t, value AS v FROM events)
    WHERE t IS NOT NULL AND abs(v) <= 1e9
    WINDOW w AS (PARTITION BY event_type))
SELECT * FROM {sql.with_neighbors("scaled", SCALED_D, ["event_type"])} WHERE neighbors <= {M}"""


def probe_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each probe point would be an outlier if added to the stored points."""
    probes = read_valid(spark, data_dir, "probe_points")
    return outliers.classify_probes(probes, load_points(spark, data_dir), D, M).drop(
        "x", "y"
    )


PROBE_NOVELTY_SQL = f"""
SELECT probe_id, 1 + count(point_id) AS neighbors, neighbors <= {M} AS is_outlier
FROM {sql.PROBES} a LEFT JOIN {sql.POINTS} b ON {sql.within_distance(D)} GROUP BY probe_id"""


def pair_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs a distance join would produce at each radius, without materializing them."""
    return density.pair_distance_profile(load_points(spark, data_dir), PROFILE_RADII)


PAIR_DISTANCE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT {radius} AS radius, coalesce(sum(neighbors - 1) // 2, 0)::BIGINT AS n_pairs,
               count(*) FILTER (neighbors = 1) AS n_alone
        FROM {sql.with_neighbors(sql.POINTS, radius)}"""
    for radius in PROFILE_RADII
)


def outlier_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact and grid-based outlier counts for each combination of d and m."""
    return calibration.sweep_parameters(
        load_points(spark, data_dir), SWEEP_RADII, SWEEP_LIMITS
    )


OUTLIER_PARAMETER_SWEEP_SQL = " UNION ALL ".join(
    f"""SELECT {d}::DOUBLE AS d, {m} AS m, n_cells, n_exact, n_sure, n_uncertain
        FROM {sql.grid_counts(sql.POINTS, d, m)}, {sql.exact_count(sql.POINTS, d, m)}"""
    for d in SWEEP_RADII
    for m in SWEEP_LIMITS
)


def outlier_parameter_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate candidate d and m values against human labels and flag the best pair by F1 score."""
    points = load_points(spark, data_dir)
    labels = read_table(spark, data_dir, "point_labels")
    return calibration.tune_parameters(points, labels, TUNING_RADII, TUNING_LIMITS)


OUTLIER_PARAMETER_TUNING_SQL = f"""
WITH verdicts AS (SELECT point_id, bool_or(is_anomaly) AS bad FROM point_labels GROUP BY ALL),
     settings AS (SELECT d, m FROM unnest({TUNING_RADII}) u(d), unnest({TUNING_LIMITS}) v(m)),
     trials AS (
        SELECT a.point_id, bad, d, count(*) FILTER ({sql.dist()} <= d) AS neighbors
        FROM {sql.POINTS} a JOIN verdicts USING (point_id)
        JOIN {sql.POINTS} b ON {sql.within_distance(max(TUNING_RADII))}, unnest({TUNING_RADII}) u(d)
        GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY f1 DESC, d, m) = 1 AS is_best
FROM (SELECT d, m,
             count(*) FILTER (bad AND neighbors <= m) AS tp,
             count(*) FILTER (NOT bad AND neighbors <= m) AS fp,
             count(*) FILTER (bad AND neighbors > m) AS fn,
             count(*) FILTER (NOT bad AND neighbors > m) AS tn,
             if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
      FROM settings LEFT JOIN trials USING (d) GROUP BY d, m)"""


def radius_for_outlier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the radii at which about 1, 2, 5 and 10 percent of the points are outliers."""
    return calibration.radius_for_outlier_share(
        load_points(spark, data_dir), M, [1, 2, 5, 10]
    )
