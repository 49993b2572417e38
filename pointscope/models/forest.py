"""Isolation forests (Liu et al., 2008): points isolated by few random splits are anomalous.

A single forest trained on small samples of a large table captures only its global shape and misses
local outliers between thousands of clusters. Instead, the plane is partitioned into *patches* of a
few thousand positions, and each patch builds its own trees from all of its points, so score
resolution does not degrade with table size. A patch is a contiguous range of positions in Hilbert
curve order, so scores depend only on the points and the seed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pointscope.arguments import validate_count
from pointscope.functions.geometry import (
    COARSEST_OCTAVE,
    COORDINATE_LIMIT,
    FINEST_OCTAVE,
)
from pointscope.kernels.batches import get_coordinates
from pointscope.kernels.geometry import hilbert_indices
from pointscope.operators.points import count_positions
from pointscope.plans.frames import with_sql_columns, extend_schema
from pointscope.plans.lineage import materialize, scratch_scope
from pointscope.plans.ranking import add_global_row_number
from pointscope.plans.skew import salted_join

# Each patch holds one to two times PATCH_POSITIONS positions; its trees stop at TREE_DEPTH splits.
PATCH_POSITIONS = 2_048
TREE_DEPTH = 11

PATCHES_PER_GROUP = 8


def _average_path_length(n_points: np.ndarray) -> np.ndarray:
    """Return the expected number of random splits needed to isolate one of ``n_points``."""
    n = np.maximum(n_points, 1)
    harmonic = np.log(n) + np.euler_gamma + 1 / (2 * n) - 1 / (12 * n * n)
    return np.where(n > 1, 2 * (harmonic - 1), 0)


def _compute_path_lengths(
    x: np.ndarray,
    y: np.ndarray,
    copies: np.ndarray,
    patch: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Build one tree per patch, level by level, and return each position's path length."""
    node = patch
    n_nodes = patch.max() + 1
    n_splits = np.zeros(patch.max() + 1)
    for _ in range(TREE_DEPTH):
        value = np.where((rng.random(n_nodes) < 0.5)[node], x, y)
        low = np.full(n_nodes, value.max())
        high = np.full(n_nodes, value.min())
        np.minimum.at(low, node, value)
        np.maximum.at(high, node, value)
        threshold = low + (high - low) * rng.random(n_nodes)
        node = 2 * node + (value > threshold[node])
        n_nodes = 2 * n_nodes
        n_splits = np.repeat(n_splits + (high > low), 2)
    return (n_splits + _average_path_length(np.bincount(node, copies, n_nodes)))[node]


def _add_curve_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = (
            np.ldexp(c + COORDINATE_LIMIT, -FINEST_OCTAVE)
            for c in get_coordinates(batch)
        )
        i, j = (index.astype(np.int64) for index in cells)
        major, minor = map(
            pa.array, hilbert_indices(i, j, COARSEST_OCTAVE - FINEST_OCTAVE)
        )
        yield batch.append_column("major", major).append_column("minor", minor)


def _assign_curve_patches(points: DataFrame) -> DataFrame:
    """Return the position table with each row's Hilbert curve rank (``place``) and ``patch`` id."""
    positions = count_positions(points)
    schema = extend_schema(positions, "major BIGINT, minor BIGINT")
    indexed = materialize(positions.mapInArrow(_add_curve_index, schema))
    last_patch = max(indexed.count() // PATCH_POSITIONS - 1, 0)
    ranked = add_global_row_number(indexed, ["major", "minor", "x", "y"], "place")
    patch_sql = f"least((place - 1) DIV {PATCH_POSITIONS}, {last_patch})"
    return with_sql_columns(ranked.drop("major", "minor"), patch=patch_sql)


def isolation_scores(points: DataFrame, n_trees: int = 32, seed: int = 0) -> DataFrame:
    """Add an anomaly ``score`` from 0 to 1. Up to about 0.5 is normal; higher is more isolated."""
    validate_count("n_trees", n_trees, minimum=1)

    def score_group(positions: pa.Table) -> pa.Table:
        positions = positions.sort_by("place")
        (x, y), copies = get_coordinates(positions), positions["copies"].to_numpy()
        patch = positions["patch"].to_numpy() % PATCHES_PER_GROUP
        rng = np.random.default_rng([seed, positions["group"][0].as_py()])
        mean_length = (
            sum(_compute_path_lengths(x, y, copies, patch, rng) for _ in range(n_trees))
            / n_trees
        )
        expected_length = _average_path_length(np.bincount(patch))[patch]
        normalized_length = np.divide(
            mean_length, expected_length, out=np.ones(len(x)), where=expected_length > 0
        )
        return pa.table({"x": x, "y": y, "score": 2.0**-normalized_length})

    with scratch_scope(points.sparkSession) as keep:
        groups = with_sql_columns(
            _assign_curve_patches(points), group=f"patch DIV {PATCHES_PER_GROUP}"
        ).groupBy("group")
        scores = keep(
            groups.applyInArrow(score_group, "x DOUBLE, y DOUBLE, score DOUBLE")
        )
    return salted_join(points, scores, ["x", "y"])
