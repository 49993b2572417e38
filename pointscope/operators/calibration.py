"""Calibrate ``d`` and ``m`` using a parameter sweep, a target outlier percentage, or manual labels."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pointscope.arguments import validate_count, validate_radius
from pointscope.functions.geometry import (
    MIN_RADIUS,
    cell_side,
    clique_reach,
    clique_side,
    operand,
)
from pointscope.kernels.batches import get_coordinates, sort_groups
from pointscope.kernels.cells import CellGrid
from pointscope.operators.grid import (
    assign_cells,
    cell_neighborhoods,
    cell_status_sql,
    summarize_cell_counts,
)
from pointscope.operators.neighbors import count_within
from pointscope.operators.outliers import exact_outliers
from pointscope.operators.patches import (
    PATCH,
    cells_outside_patch_sql,
    apply_in_patches,
)
from pointscope.operators.points import count_positions
from pointscope.operators.scores import critical_radius
from pointscope.plans.frames import (
    merge_counts,
    aggregate,
    with_sql_columns,
    explode_values,
)
from pointscope.plans.lineage import materialize

# Critical radius quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

COUNT_COLUMNS = ("n_cells", "n_exact", "n_sure", "n_uncertain")


def _build_parameter_grid(
    points: DataFrame, radii: Sequence[float], m_values: Sequence[int]
) -> DataFrame:
    """Validate and return all ``(d, m)`` pairs, so each has a row even if its counts are zero."""
    for d in radii:
        validate_radius("d", d, minimum=MIN_RADIUS)
    for m in m_values:
        validate_count("m", m)
    return explode_values(
        explode_values(points.sparkSession.range(1), "d", radii), "m", m_values
    )


def _sweep_in_task(
    table: pa.Table, radii: Sequence[float], m_values: Sequence[int]
) -> pa.Table:
    """Compute ``COUNT_COLUMNS`` for complete patches within a single task.

    Each cell is counted in the patch that contains its smallest ``(x, y)`` position.
    """
    table, patch_ids = sort_groups(table, PATCH, "x", "y")
    (x, y), copies = get_coordinates(table), table["copies"].to_numpy()
    in_patch = table["_outside"].to_numpy() <= 0

    def build_grid(side: float, cell_radius: int) -> CellGrid:
        return CellGrid(
            patch_ids,
            *(np.floor(c / side).astype(np.int64) for c in (x, y)),
            cell_radius,
        )

    records = []
    for d in radii:
        cliques, cells = build_grid(clique_side(d), clique_reach(d)), build_grid(
            cell_side(d), 3
        )
        neighbors = cliques.count_neighbors(x, y, copies, d, max(m_values))
        size, n3, n7 = (
            cells.totals(copies, cell_radius)[in_patch[cells.first]]
            for cell_radius in (0, 1, 3)
        )
        for m in m_values:
            n_exact = copies[in_patch & (neighbors <= m)].sum()
            n_sure = size[n7 <= m].sum()
            counts = len(size), n_exact, n_sure, size[n3 <= m].sum() - n_sure
            records.append(
                {"d": float(d), "m": int(m), **dict(zip(COUNT_COLUMNS, counts))}
            )
    return pa.Table.from_pylist(records)


def _sweep_by_joins(
    points: DataFrame, radii: Sequence[float], m_values: Sequence[int]
) -> list[DataFrame]:
    """Compute the same counts as ``_sweep_in_task`` using joins, for patches of any size.

    The cell counts and the exact outlier counts are returned as separate DataFrames.
    """
    group_keys = [*PATCH, "d"]
    exploded = explode_values(
        with_sql_columns(points, _own=f"{cells_outside_patch_sql(max(radii))} <= 0"),
        "d",
        radii,
    )
    cells = aggregate(
        assign_cells(exploded, "d"),
        [*group_keys, "i", "j"],
        size="count(*)",
        _own="min_by(_own, struct(x, y))",
    )
    neighborhoods = cell_neighborhoods(cells, group_keys, cells.filter("_own"))
    classified = with_sql_columns(
        explode_values(neighborhoods, "m", m_values), status=cell_status_sql("m")
    )
    outliers = explode_values(
        exact_outliers(exploded, "d", max(m_values), group_keys), "m", m_values
    )
    exact_counts = aggregate(
        outliers, ["d", "m"], n_exact="count_if(_own AND neighbors <= m)"
    )
    return [summarize_cell_counts(classified, ["d", "m"]), exact_counts]


def sweep_parameters(
    points: DataFrame, radii: Sequence[float], m_values: Sequence[int]
) -> DataFrame:
    """Return ``n_cells, n_exact, n_sure, n_uncertain`` for every combination of ``d`` and ``m``.

    Positions are partitioned into patches for the largest radius, which are reused for the others.
    Neighbor counts and block totals do not depend on ``m``, so they are computed once per radius.
    """
    param_grid = _build_parameter_grid(points, radii, m_values)
    radii, m_values = sorted(set(radii)), sorted(set(m_values))
    patch_counts, oversized_patches = apply_in_patches(
        points.selectExpr("double(x) AS x", "double(y) AS y"),
        count_positions,
        max(radii),
        max(m_values),
        lambda table: _sweep_in_task(table, radii, m_values),
        ", ".join(["d DOUBLE", *(f"{name} BIGINT" for name in ("m", *COUNT_COLUMNS))]),
    )
    param_casts = {
        name: patch_counts[name].cast(param_grid.schema[name].dataType) for name in "dm"
    }
    partial_counts = [param_grid, patch_counts.withColumns(param_casts)]
    if oversized_patches is not None:
        partial_counts += _sweep_by_joins(oversized_patches, radii, m_values)
    return merge_counts(partial_counts, ["d", "m"], *COUNT_COLUMNS)


def radius_for_outlier_share(
    points: DataFrame, m: int, percents: Sequence[int]
) -> DataFrame:
    """For each ``target_percent``, return ``n_points`` and the ``d`` giving that outlier percentage."""
    probabilities = ", ".join(operand(1 - percent / 100) for percent in percents)
    quantiles = aggregate(
        critical_radius(points, m),
        [],
        _points="count(*)",
        _radii=f"percentile_approx(critical_radius, array({probabilities}), {QUANTILE_ACCURACY})",
    )
    stack_args = ", ".join(
        f"{percent}, _points, _radii[{n}]" for n, percent in enumerate(percents)
    )
    return quantiles.filter("_radii IS NOT NULL").selectExpr(
        f"stack({len(percents)}, {stack_args}) AS (target_percent, n_points, d)"
    )


def resolve_labels(labels: DataFrame) -> DataFrame:
    """Return one ``is_anomaly`` per ``point_id``, true if any label is true. Null labels are ignored."""
    non_null_labels = labels.filter("is_anomaly IS NOT NULL")
    return aggregate(non_null_labels, ["point_id"], is_anomaly="bool_or(is_anomaly)")


def tune_parameters(
    points: DataFrame,
    labels: DataFrame,
    radii: Sequence[float],
    m_values: Sequence[int],
) -> DataFrame:
    """Evaluate each ``(d, m)`` pair against the labels, returning ``tp, fp, fn, tn, f1, is_best``."""
    param_grid = _build_parameter_grid(points, radii, m_values)
    label_counts = aggregate(
        points.join(resolve_labels(labels), "point_id"),
        ["x", "y"],
        anomalous="count_if(is_anomaly)",
        normal="count_if(NOT is_anomaly)",
    )
    radius_by_column = {f"_within{index}": d for index, d in enumerate(sorted(radii))}
    neighbor_counts = count_within(materialize(label_counts), points, radius_by_column)
    stack_args = ", ".join(
        f"{operand(d)}, {name}" for name, d in radius_by_column.items()
    )
    unpivoted = neighbor_counts.selectExpr(
        "*", f"stack({len(radius_by_column)}, {stack_args}) AS (d, neighbors)"
    )
    outcomes = with_sql_columns(
        explode_values(unpivoted, "m", m_values),
        tp="IF(neighbors <= m, anomalous, 0)",
        fp="IF(neighbors <= m, normal, 0)",
        fn="IF(neighbors > m, anomalous, 0)",
        tn="IF(neighbors > m, normal, 0)",
    )
    confusion = merge_counts([param_grid, outcomes], ["d", "m"], "tp", "fp", "fn", "tn")
    scored = with_sql_columns(
        confusion, f1="IF(tp = 0, 0D, 2 * tp / (2 * tp + fp + fn))"
    )
    return with_sql_columns(
        scored, is_best="row_number() OVER (ORDER BY f1 DESC, d, m) = 1"
    )
