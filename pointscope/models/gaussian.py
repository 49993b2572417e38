"""Gaussian models: per-group Mahalanobis distance and Gaussian mixture density estimation."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointscope.arguments import validate_count, validate_radius
from pointscope.kernels.batches import get_coordinates
from pointscope.operators.centers import nearest_center
from pointscope.operators.traversal import farthest_first
from pointscope.plans.frames import aggregate, with_sql_columns
from pointscope.plans.lineage import materialize
from pointscope.plans.sizing import repartition_small_input
from pointscope.plans.skew import salted_join
from pointscope.sources.store import Store, Table

# A group is scored only if its point count and its 1 - correlation**2 both meet these minimums.
MIN_GROUP_POINTS = 10
MIN_UNEXPLAINED_VARIANCE = "1e-6D"

# Added to both variances of every component to keep it from collapsing onto duplicate points.
VARIANCE_FLOOR = 1.0

MIXTURE = Table(
    "mixture",
    "component INT, weight DOUBLE, mean_x DOUBLE, mean_y DOUBLE, var_x DOUBLE, var_y DOUBLE, "
    "cov_xy DOUBLE, log_likelihood DOUBLE",
)
LOG_DENSITIES = Table("log_densities", "point_id BIGINT, log_density DOUBLE")

_MOMENTS = ["n", "dx", "dy", "dxx", "dyy", "dxy", "log_density"]


def mahalanobis_scores(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add a ``score`` column with each point's Mahalanobis distance from its group's mean.

    The score is null for groups that are too small or collinear. Rounding noise is returned as 0.
    """
    group_stats = aggregate(
        points,
        by,
        _fitted=f"count(*) >= {MIN_GROUP_POINTS} AND min(x) < max(x) AND min(y) < max(y)",
        _mean_x="avg(x)",
        _mean_y="avg(y)",
        _sd_x="stddev_pop(x)",
        _sd_y="stddev_pop(y)",
        _r="try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))",
    ).filter(f"_fitted AND 1 - _r * _r >= {MIN_UNEXPLAINED_VARIANCE}")
    joined = salted_join(points, materialize(group_stats), by, "left")
    standardized = with_sql_columns(
        joined, _u="(x - _mean_x) / _sd_x", _v="(y - _mean_y) / _sd_y"
    )
    scored = with_sql_columns(
        standardized,
        score="sqrt((_u * _u - 2 * _r * _u * _v + _v * _v) / (1 - _r * _r))",
    )
    return with_sql_columns(scored, score="IF(score < 1e-6D, 0D, score)").select(
        *points.columns, "score"
    )


class GaussianMixture(NamedTuple):
    """A mixture of two-dimensional Gaussians; each field has one entry per component."""

    weight: np.ndarray
    mean_x: np.ndarray
    mean_y: np.ndarray
    var_x: np.ndarray
    var_y: np.ndarray
    cov_xy: np.ndarray


def load_mixture(components: DataFrame) -> GaussianMixture:
    """Load a mixture from a DataFrame with one row per component, such as the ``MIXTURE`` table."""
    table = components.toArrow().sort_by("component")
    return GaussianMixture(
        *(table[name].to_numpy() for name in GaussianMixture._fields)
    )


def _expectation_step(
    mixture: GaussianMixture, x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's log density and the (component, point) matrix of responsibilities."""
    weight, mean_x, mean_y, var_x, var_y, cov_xy = (field[:, None] for field in mixture)
    slope = cov_xy / var_x
    residual_var = np.maximum(
        var_y - slope * cov_xy, VARIANCE_FLOOR
    )  # guard against rounding error
    dx = x - mean_x
    residual = y - mean_y - slope * dx
    log_scale = np.log(weight / (2 * np.pi * np.sqrt(var_x * residual_var)))
    log_probs = (
        log_scale - dx * dx / (2 * var_x) - residual * residual / (2 * residual_var)
    )
    max_log_prob = log_probs.max(0)
    scaled_probs = np.exp(
        np.maximum(log_probs - max_log_prob, -300)
    )  # avoid very slow denormals
    total = scaled_probs.sum(0)
    return max_log_prob + np.log(total), scaled_probs / total


def _run_em_iteration(
    points: DataFrame, mixture: GaussianMixture
) -> tuple[float, GaussianMixture]:
    """Run one EM iteration, returning the current mean log density and the updated mixture."""

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(_MOMENTS), len(mixture.weight)))
        for batch in batches:
            x, y = get_coordinates(batch)
            log_density, responsibilities = _expectation_step(mixture, x, y)
            dx = x - mixture.mean_x[:, None]
            dy = y - mixture.mean_y[:, None]
            terms = 1, dx, dy, dx * dx, dy * dy, dx * dy, log_density
            sums += [(responsibilities * term).sum(1) for term in terms]
        yield pa.record_batch(
            [np.arange(sums.shape[1]), *sums], ["component", *_MOMENTS]
        )

    fields = ", ".join(f"{name} DOUBLE" for name in _MOMENTS)
    partial_sums = points.mapInArrow(sum_moments, f"component BIGINT, {fields}")
    totals = aggregate(
        partial_sums, ["component"], **{name: f"sum({name})" for name in _MOMENTS}
    )
    totals = totals.toArrow().sort_by("component")
    n, *moments, log_density = (totals[name].to_numpy() for name in _MOMENTS)
    dx, dy, dxx, dyy, dxy = (moment / n for moment in moments)
    return log_density.sum() / n.sum(), GaussianMixture(
        weight=n / n.sum(),
        mean_x=mixture.mean_x + dx,
        mean_y=mixture.mean_y + dy,
        var_x=(dxx - dx * dx).clip(0) + VARIANCE_FLOOR,
        var_y=(dyy - dy * dy).clip(0) + VARIANCE_FLOOR,
        cov_xy=dxy - dx * dy,
    )


def fit_mixture(
    points: DataFrame, centers: DataFrame, max_components: int, tolerance: float = 0.008
) -> tuple[GaussianMixture, float]:
    """Fit a mixture with EM until the mean log likelihood improves by less than ``tolerance``.

    One component is initialized from the points nearest each center. Farthest-first centers are
    used instead if ``centers`` is empty or has more than ``max_components`` rows. Returns the
    mixture and the mean log density of the points under it.
    """
    validate_count("max_components", max_components, minimum=1)
    validate_radius("tolerance", tolerance)
    if not 1 <= centers.count() <= max_components:
        centers = farthest_first(points, max_components)
    points = repartition_small_input(points.select("x", "y"), reused=True)
    initial = load_mixture(
        aggregate(
            nearest_center(points, centers).withColumnRenamed(
                "center_rank", "component"
            ),
            ["component"],
            weight="double(count(*))",
            mean_x="avg(x)",
            mean_y="avg(y)",
            var_x=f"var_pop(x) + {VARIANCE_FLOOR}",
            var_y=f"var_pop(y) + {VARIANCE_FLOOR}",
            cov_xy="covar_pop(x, y)",
        )
    )
    if not len(initial.weight):
        return initial, np.nan
    mixture = initial._replace(weight=initial.weight / initial.weight.sum())
    likelihood, candidate = _run_em_iteration(points, mixture)
    while True:
        next_likelihood, next_candidate = _run_em_iteration(points, candidate)
        if not next_likelihood - likelihood >= tolerance:
            return mixture, likelihood
        mixture = candidate
        likelihood = next_likelihood
        candidate = next_candidate


def log_densities(points: DataFrame, mixture: GaussianMixture) -> DataFrame:
    """Add each point's ``log_density`` under the mixture. The lowest values indicate anomalies."""

    @F.arrow_udf("double")
    def log_density(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array(_expectation_step(mixture, x.to_numpy(), y.to_numpy())[0])

    return points.withColumn("log_density", log_density("x", "y"))


def publish_mixture(
    points: DataFrame, centers: DataFrame, max_components: int, store: Store
) -> DataFrame:
    """Fit a mixture, write the ``MIXTURE`` and ``LOG_DENSITIES`` tables, and return ``MIXTURE``."""
    mixture, likelihood = fit_mixture(points, centers, max_components)
    component_ids = np.arange(1, len(mixture.weight) + 1, dtype=np.int32)
    components = store.spark.createDataFrame(
        pa.table({"component": component_ids, **mixture._asdict()})
    )
    scored = log_densities(points, mixture).select("point_id", "log_density")
    with store.commit() as commit:
        commit.replace(LOG_DENSITIES, scored)
        return commit.replace(
            MIXTURE, components.withColumn("log_likelihood", F.lit(likelihood))
        )
