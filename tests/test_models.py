"""Tests for fitted models, using reference formulas or accuracy on held-out points."""

import numpy as np
import pytest

from pointscope.models import classifier, gaussian
from pointscope.models.forest import isolation_scores
from pointscope.queries.models import isolation_forest_scores
from pointscope.sources.tables import SCHEMAS, read_table
from tests.brute_force import area_under_roc
from tests.samples import PointSet, collect_by_key, frame, collect_sorted


@pytest.fixture(scope="module")
def planted():
    """Return two Gaussian clusters plus uniformly distributed anomalies (IDs 1201 and up)."""
    rng = np.random.default_rng(6)
    correlated = rng.multivariate_normal([150, 40], [[90, 60], [60, 70]], 500)
    isotropic = rng.normal(0, 12, (700, 2))
    anomalies = rng.uniform(-400, 400, (150, 2))
    return PointSet.of(np.concatenate([isotropic, correlated, anomalies]))


def test_mahalanobis_scores_match_formula_and_are_null_for_degenerate_groups(
    spark, planted, salting
):
    cluster = planted.xy[700:1200] + 1e8
    degenerate = (
        [(n, 2 * n) for n in range(500)]
        + [(0.1, n) for n in range(500)]
        + [*cluster[:9]]
    )
    points = PointSet.of([*cluster, *degenerate]).frame(spark)
    points = points.selectExpr("*", "(point_id - 1) DIV 500 AS g")
    scores = list(
        collect_by_key(gaussian.mahalanobis_scores(points, ["g"]), "score").values()
    )
    offset = cluster - cluster.mean(0)
    expected = np.sqrt(
        (offset @ np.linalg.inv(np.cov(cluster.T, bias=True)) * offset).sum(1)
    )
    np.testing.assert_allclose(scores[:500], expected, atol=1e-6)
    assert set(scores[500:]) == {None}


def _weighted_densities(point_set, mixture):
    densities = []
    for weight, mean_x, mean_y, var_x, var_y, cov_xy in zip(*mixture):
        covariance = np.array([[var_x, cov_xy], [cov_xy, var_y]])
        offset = point_set.xy - (mean_x, mean_y)
        exponent = -(offset @ np.linalg.inv(covariance) * offset).sum(1) / 2
        normalizer = 2 * np.pi * np.sqrt(np.linalg.det(covariance))
        densities.append(weight * np.exp(exponent) / normalizer)
    return np.array(densities)


def _mean_log_likelihood(point_set, responsibilities):
    components = []
    for weights in responsibilities:
        (var_x, cov_xy), (_, var_y) = np.cov(
            point_set.xy.T, aweights=weights, bias=True
        )
        mean = np.average(point_set.xy, 0, weights)
        components.append((weights.mean(), *mean, var_x + 1, var_y + 1, cov_xy))
    return np.log(_weighted_densities(point_set, np.array(components).T).sum(0)).mean()


def test_mixture_converges_and_improves_on_initialization(spark, planted, store):
    initial_centers = PointSet.of([(-50, 0), (90, 90), (0, -300), (1e6, 1e6)])
    saved = gaussian.publish_mixture(
        planted.frame(spark), initial_centers.centers(spark), 4, store
    )
    mixture = gaussian.load_mixture(store.read(gaussian.MIXTURE))
    log_likelihood = saved.first().log_likelihood
    densities = _weighted_densities(planted, mixture)
    assert mixture.weight.sum() == pytest.approx(1) and len(mixture.weight) == 3
    assert log_likelihood == pytest.approx(np.log(densities.sum(0)).mean())
    assert (
        _mean_log_likelihood(planted, densities / densities.sum(0))
        < log_likelihood + 0.01
    )
    initial_assignments = (
        planted.distances_to(initial_centers).argmin(1) == np.arange(3)[:, None]
    )
    assert log_likelihood > _mean_log_likelihood(planted, initial_assignments) + 0.5
    log_densities = collect_by_key(store.read(gaussian.LOG_DENSITIES), "log_density")
    assert log_densities == pytest.approx(planted.keyed(np.log(densities.sum(0))))


@pytest.mark.parametrize(
    ("positions", "expected"),
    [
        ([], []),
        ([(3, 4)] * 5, [(1, 1, 3, 4, 1, 1, 0, pytest.approx(-np.log(2 * np.pi)))]),
    ],
)
def test_mixture_handles_empty_input_and_identical_points(
    spark, store, positions, expected
):
    points = PointSet.of(positions).frame(spark)
    empty_centers = PointSet.of([]).centers(spark)
    gaussian.publish_mixture(points, empty_centers, 4, store)
    saved = spark.read.parquet(store.location(gaussian.MIXTURE))
    assert (
        collect_sorted(saved) == expected
        and saved.dtypes == store.read(gaussian.MIXTURE).dtypes
    )


def test_forest_detects_anomalies_between_clusters_and_is_deterministic(
    spark, other_layout
):
    rng = np.random.default_rng(9)
    clustered = rng.uniform(0, 3_000, (100, 1, 2)) + rng.normal(0, 5, (100, 200, 2))
    point_set = PointSet.of(
        [*rng.uniform(0, 3_000, (200, 2)), *clustered.reshape(-1, 2), *[(7, 7)] * 500]
    )
    input_dfs = point_set.frame(spark), point_set.frame(other_layout).repartition(
        7, "y"
    )
    baseline, repartitioned = (
        collect_by_key(isolation_scores(df), "score") for df in input_dfs
    )
    scores = np.array(list(baseline.values()))
    assert baseline == repartitioned and ((0 < scores) & (scores < 1)).all()
    assert area_under_roc(scores, point_set.ids <= 200) > 0.97
    assert scores[-1] < np.median(
        scores[:200]
    ), "a pile is no anomaly, however lonely its position"


def test_forest_meets_auc_threshold_on_labeled_data(spark, data_dir):
    labels = read_table(spark, data_dir, "point_labels").dropna()
    scored_pdf = (
        isolation_forest_scores(spark, data_dir).join(labels, "point_id").toPandas()
    )
    assert (
        area_under_roc(scored_pdf.score.to_numpy(), scored_pdf.is_anomaly.to_numpy())
        > 0.8
    )


@pytest.mark.parametrize("n_copies", [0, 20])
def test_forest_returns_neutral_score_for_identical_points(spark, n_copies):
    scores = isolation_scores(PointSet.of([(1, 1)] * n_copies).frame(spark))
    assert collect_sorted(scores, "score") == [(0.5,)] * n_copies


def test_classifier_learns_without_test_label_leakage(spark, planted, store):
    points = planted.frame(spark)
    is_anomaly = planted.ids > 1200
    is_test = planted.ids % 5 == 0

    def train(label_values):
        labels_except_first = planted.keyed(label_values, slice(1, None))
        labels = frame(spark, SCHEMAS["point_labels"], labels_except_first.items())
        return collect_sorted(classifier.train_classifier(points, labels, 10, store))

    flipped_label_scores = [score for _, _, score in train(is_anomaly ^ is_test)]
    _, splits, scores = map(np.array, zip(*train(is_anomaly)))
    assert flipped_label_scores == pytest.approx(scores)
    assert splits[:5].tolist() == ["none", "train", "train", "train", "test"]
    auc = area_under_roc(scores[is_test], is_anomaly[is_test])
    assert (
        auc
        >= area_under_roc(-planted.neighbors(10)[is_test], is_anomaly[is_test]) - 0.02
    )
    assert store.read(classifier.QUALITY).first().area_under_roc == pytest.approx(
        auc, abs=0.01
    )

    probes = PointSet.of([(0, 0), (9e3, 0)]).frame(spark)
    probe_scores = collect_by_key(
        classifier.score_new_points(probes, points, store), "score"
    )
    assert probe_scores[1] < 0.1 and probe_scores[2] > 0.8


@pytest.mark.parametrize(
    "verdicts", [[], [(1, True), (2, True)]], ids=["no labels", "one class"]
)
def test_classifier_returns_scores_with_no_labels_or_one_class(
    spark, planted, store, verdicts
):
    labels = frame(spark, SCHEMAS["point_labels"], verdicts)
    points = planted[:20].frame(spark)
    scores = collect_by_key(
        classifier.train_classifier(points, labels, 10, store), "score"
    )
    assert len(scores) == 20 and all(0 <= score <= 1 for score in scores.values())
