"""Supervised anomaly classifier trained on local density features and human labels."""

from __future__ import annotations

import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointscope.arguments import validate_radius
from pointscope.functions.geometry import operand
from pointscope.operators.calibration import resolve_labels
from pointscope.operators.grid import (
    assign_cells,
    aggregate_blocks,
    cell_counts,
    in_block_sql,
)
from pointscope.plans.frames import aggregate, with_sql_columns
from pointscope.plans.lineage import materialize
from pointscope.plans.skew import salted_join
from pointscope.sources.store import Store, Table

log = logging.getLogger(__name__)

# Each feature counts the points in a neighborhood of a point's grid cell, with radii of roughly
# d / 2, d and 2 * d. Aggregating per cell rather than per point keeps dense regions cheap.
NEIGHBORHOOD_FILTERS = {
    "_close": in_block_sql(1),
    "_disc": "pow(i - other_i, 2) + pow(j - other_j, 2) <= 8",
    "_wide": "true",
}
NEIGHBORHOOD_CELL_RADIUS = 6

# Labelled points whose id is a multiple of this are held out as the test set.
TEST_SPLIT_MODULUS = 5

MODEL = Table("model")
SCORES = Table("scores", "point_id BIGINT, label_use STRING, score DOUBLE")
QUALITY = Table(
    "quality", "d DOUBLE, n_anomalous BIGINT, n_normal BIGINT, area_under_roc DOUBLE"
)


def _with_features(
    query_points: DataFrame, cells: DataFrame, d: float, are_new: bool
) -> DataFrame:
    """Add the ``sparsity`` feature array.

    If ``are_new``, the query points are not included in ``cells``, so each adds one to its counts.
    """
    with_cells = assign_cells(query_points, d)
    center_cells = with_cells.select("i", "j").distinct() if are_new else cells
    agg_exprs = {
        name: f"sum(IF({predicate}, other_size, 0))"
        for name, predicate in NEIGHBORHOOD_FILTERS.items()
    }
    counts = aggregate_blocks(
        center_cells, cells, NEIGHBORHOOD_CELL_RADIUS, **agg_exprs
    )
    features_sql = ", ".join(
        f"1 / sqrt(coalesce({name}, 0) + {int(are_new)})"
        for name in NEIGHBORHOOD_FILTERS
    )
    with_counts = salted_join(with_cells, counts, ["i", "j"], "left")
    return with_sql_columns(with_counts, sparsity=f"array({features_sql})").select(
        *query_points.columns, "sparsity"
    )


def _fit_model(examples: DataFrame) -> GeneralizedLinearRegressionModel:
    # Add one neutral example per class as a weak prior, so the model can be fit on any label set.
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        f"array_repeat(0D, {len(NEIGHBORHOOD_FILTERS)}) AS sparsity",
        "double(id) AS label",
    )
    train_df = examples.selectExpr("sparsity", "double(is_anomaly) AS label").union(
        prior
    )
    # Logistic regression via iteratively reweighted least squares, which needs only a few passes.
    estimator = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-3)
    return estimator.fit(train_df.withColumn("features", array_to_vector("sparsity")))


def _with_scores(df: DataFrame, model: GeneralizedLinearRegressionModel) -> DataFrame:
    """Add the predicted probability as ``score``, using plain SQL to avoid vectors and UDFs."""
    terms = (
        f"{operand(w)} * sparsity[{idx}]" for idx, w in enumerate(model.coefficients)
    )
    return with_sql_columns(
        df, score=f"1 / (1 + exp(-({operand(model.intercept)} + {' + '.join(terms)})))"
    )


def _evaluate_model(test_df: DataFrame, d: float) -> DataFrame:
    class_counts = aggregate(
        test_df,
        [],
        n_anomalous="count_if(is_anomaly)",
        n_normal="count_if(NOT is_anomaly)",
    )
    auc = None
    if min(class_counts.first()):
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
        auc = evaluator.evaluate(with_sql_columns(test_df, label="double(is_anomaly)"))
    log.info("area under the ROC curve on the test points: %s", auc)
    return class_counts.withColumns(
        {"d": F.lit(float(d)), "area_under_roc": F.lit(auc).cast("double")}
    )


def train_classifier(
    points: DataFrame, labels: DataFrame, d: float, store: Store
) -> DataFrame:
    """Train the classifier and write ``MODEL``, test-set ``QUALITY`` and ``SCORES`` for all points.

    Returns the scores, which are estimated anomaly probabilities. ``label_use`` is the point's
    split, 'train' or 'test', or 'none' if it is unlabelled.
    """
    validate_radius("d", d)
    split_sql = f"IF(is_anomaly IS NULL, 'none', IF(point_id % {TEST_SPLIT_MODULUS} = 0, 'test', 'train'))"
    features = _with_features(points, cell_counts(points, d), d, are_new=False).drop(
        "x", "y"
    )
    features = features.join(resolve_labels(labels), "point_id", "left")
    features = materialize(with_sql_columns(features, label_use=split_sql))
    model = _fit_model(features.filter("label_use = 'train'"))
    scored = _with_scores(features, model)
    with store.commit() as commit:
        model.write().save(commit.new_location(MODEL))
        commit.replace(QUALITY, _evaluate_model(scored.filter("label_use = 'test'"), d))
        return commit.replace(SCORES, scored.select("point_id", "label_use", "score"))


def score_new_points(
    query_points: DataFrame, points: DataFrame, store: Store
) -> DataFrame:
    """Add the saved model's ``score`` to each query point, as if only it were added to ``points``."""
    model = GeneralizedLinearRegressionModel.load(store.location(MODEL))
    d = store.read(QUALITY).first().d
    features = _with_features(query_points, cell_counts(points, d), d, are_new=True)
    return _with_scores(features, model).drop("sparsity")
