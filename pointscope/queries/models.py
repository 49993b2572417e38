"""Queries that compute anomaly scores from fitted models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointscope.models.classifier import train_classifier
from pointscope.models.forest import isolation_scores
from pointscope.models.gaussian import mahalanobis_scores, publish_mixture
from pointscope.queries import sql
from pointscope.queries.common import D, get_job_store
from pointscope.sources.tables import load_centers, load_points, read_table


def dataset_gaussian_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's Mahalanobis distance within its dataset.

    The score is scale-invariant and needs no radius parameter.
    """
    points = load_points(spark, data_dir, "dataset_id").filter("dataset_id IS NOT NULL")
    return mahalanobis_scores(points, ["dataset_id"]).drop("x", "y")


DATASET_GAUSSIAN_SCORES_SQL = f"""
WITH fits AS (
        SELECT dataset_id, avg(x) AS mx, avg(y) AS my, stddev_pop(x) AS sx, stddev_pop(y) AS sy,
               corr(x, y) AS r
        FROM {sql.POINTS} GROUP BY dataset_id
        HAVING count(*) >= 10 AND min(x) < max(x) AND min(y) < max(y) AND 1 - r * r >= 1e-6),
     scored AS (
        SELECT point_id, dataset_id, (x - mx) / sx AS u, (y - my) / sy AS v,
               sqrt((u * u - 2 * r * u * v + v * v) / (1 - r * r)) AS raw
        FROM {sql.POINTS} LEFT JOIN fits USING (dataset_id) WHERE dataset_id IS NOT NULL)
SELECT point_id, dataset_id, if(raw < 1e-6, 0, raw) AS score FROM scored"""


def gaussian_mixture_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Gaussian mixture with up to 12 components, initialized from the 'coarse' centers."""
    points = load_points(spark, data_dir)
    initial_centers = load_centers(spark, data_dir, "coarse")
    return publish_mixture(points, initial_centers, 12, get_job_store(spark))


def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each point with unsupervised isolation forests."""
    return isolation_scores(load_points(spark, data_dir))


def anomaly_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the existing labels and return each point's anomaly probability."""
    points = load_points(spark, data_dir)
    labels = read_table(spark, data_dir, "point_labels")
    return train_classifier(points, labels, D, get_job_store(spark))
