"""Fixed-radius neighborhood computations, run in a single pass over each patch.

A patch is a square block of clique cells plus a margin (halo) of twice the radius. Its task
therefore has the two-hop neighborhood of every position, so several steps can share one shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from pointscope.functions.geometry import clique_index, clique_reach
from pointscope.operators.outliers import MAX_SPARSE_M
from pointscope.operators.regions import repartition_round_robin, compute_task_count
from pointscope.plans.frames import aggregate, with_sql_columns, quote_columns
from pointscope.plans.lineage import materialize
from pointscope.plans.sizing import broadcast_if_small
from pointscope.plans.skew import sample_for_load_estimate, extrapolate_count_sql

# A patch is 2**PATCH_BITS clique cells on a side.
PATCH_BITS = 7

# A patch estimated to have more positions than this is hot and is not processed by a single task.
PATCH_POSITIONS = 500_000

PATCH = ["_pi", "_pj"]


def cells_outside_patch_sql(d: float) -> str:
    """Return SQL for a row's distance in cells outside its ``PATCH``.

    The value is 0 in the patch's boundary cells and negative in its interior.
    """
    offsets = [
        f"({clique_index(axis, d)} - shiftleft({key}, {PATCH_BITS}))"
        for axis, key in zip("xy", PATCH)
    ]
    return f"greatest({', '.join(f'-{offset}, {offset} - {(1 << PATCH_BITS) - 1}' for offset in offsets)})"


def _replicate_to_patches(rows: DataFrame, d: float) -> DataFrame:
    """Replicate each row to its own ``PATCH`` and to every patch whose margin contains it."""
    margin = 2 * clique_reach(d)
    for axis, key in zip("xy", PATCH):
        bounds = (
            f"shiftright({clique_index(axis, d)} {sign} {margin}, {PATCH_BITS})"
            for sign in "-+"
        )
        rows = with_sql_columns(
            rows, **{key: f"explode(sequence({', '.join(bounds)}))"}
        )
    return rows


def apply_in_patches(
    points: DataFrame,
    to_positions: Callable[[DataFrame], DataFrame],
    d: float,
    m: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> tuple[DataFrame, DataFrame | None]:
    """Apply ``func``, which counts up to ``m`` neighbors, to batches of complete patches.

    ``func`` receives ``to_positions(points)`` with the ``PATCH`` columns, the clique cell ``i, j``,
    and ``_outside`` (see ``cells_outside_patch_sql``).

    Returns the output of ``func`` and the points in hot patches with their ``PATCH`` columns, or
    None if there are no hot patches. Hot patches are skipped, so the caller must compute their
    results with joins.
    """
    sample = _replicate_to_patches(to_positions(sample_for_load_estimate(points)), d)
    patch_sizes = materialize(
        aggregate(sample, PATCH, _rows=extrapolate_count_sql("count(*)"))
    )
    # Counting takes up to m steps per position, so a large m lowers the hot-patch threshold.
    is_hot = f"_rows > {PATCH_POSITIONS * MAX_SPARSE_M // max(m, MAX_SPARSE_M)}"
    n_rows, n_hot_patches = patch_sizes.selectExpr(
        "bigint(sum(_rows))", f"count_if({is_hot})"
    ).first()

    positions = _replicate_to_patches(to_positions(points), d)
    hot_points = None
    if n_hot_patches:
        hot_patches = broadcast_if_small(patch_sizes.filter(is_hot).select(PATCH))
        positions = positions.join(hot_patches, PATCH, "anti")
        hot_points = materialize(
            _replicate_to_patches(points, d).join(hot_patches, PATCH, "semi")
        )
    partitioned = repartition_round_robin(
        positions,
        f"xxhash64({quote_columns(PATCH)})",
        compute_task_count(points, n_rows or 0),
    )
    partitioned = with_sql_columns(
        partitioned,
        i=clique_index("x", d),
        j=clique_index("y", d),
        _outside=cells_outside_patch_sql(d),
    )
    return partitioned.groupBy("_task").applyInArrow(func, schema), hot_points
