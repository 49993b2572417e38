"""Spatial density statistics and summaries."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointscope.arguments import validate_count, validate_radius
from pointscope.functions.geometry import MIN_RADIUS, cell_index, clique_side, operand
from pointscope.operators.grid import assign_cells, aggregate_blocks, cell_counts
from pointscope.operators.neighbors import count_around_positions
from pointscope.plans.frames import aggregate, with_sql_columns, explode_values
from pointscope.plans.lineage import materialize
from pointscope.plans.skew import salted_join, top_n_per_group

# HyperLogLog sketches with 2**15 registers have a standard error of 0.6%.
SKETCH_BITS = 15


def density_peaks(points: DataFrame, d: float, m: int) -> DataFrame:
    """Return ``i, j, size, n3`` for inlier cells ranked first in their 7x7 block by ``n3``, then size."""
    validate_count("m", m)
    cells = cell_counts(points, d)
    dense_cells = materialize(
        aggregate_blocks(cells, cells, 1, n3="sum(other_size)").filter(f"n3 > {m}")
    )
    is_outranked = """CASE WHEN other_n3 != n3 THEN other_n3 > n3
                     WHEN other_size != size THEN other_size > size
                     WHEN other_i != i THEN other_i < i
                     ELSE other_j < j END"""
    flagged_cells = aggregate_blocks(
        dense_cells, dense_cells, 3, _beaten=f"bool_or({is_outranked})"
    )
    return flagged_cells.filter("NOT _beaten").drop("_beaten")


def density_shift(points: DataFrame, d: float, m: int, boundary: datetime) -> DataFrame:
    """Find cells that are dense either before or after ``boundary``, but not both.

    Points are split by ``observed_at``. Returns ``i, j, n3_before, n3_after`` and ``shift``, which
    is 'appeared' or 'vanished'.
    """
    validate_count("m", m)
    if boundary.tzinfo is None:
        raise ValueError("boundary needs a time zone")
    timestamped = points.filter("observed_at IS NOT NULL")
    cells = aggregate(
        assign_cells(
            timestamped.withColumn("_early", F.col("observed_at") < boundary), d
        ),
        ["i", "j"],
        early="count_if(_early)",
        late="count_if(NOT _early)",
    )
    blocks = aggregate_blocks(
        cells, cells, 1, n3_before="sum(other_early)", n3_after="sum(other_late)"
    )
    changed = blocks.filter(f"(n3_before > {m}) != (n3_after > {m})").drop(
        "early", "late"
    )
    return with_sql_columns(
        changed, shift=f"IF(n3_after > {m}, 'appeared', 'vanished')"
    )


def grid_pyramid(points: DataFrame, d: float, levels: int) -> DataFrame:
    """Roll up the grid by powers of two and return ``level, i, j, size, n_base_cells``."""
    validate_count("levels", levels, minimum=1)
    max_level = levels - 1
    # Co-locate each top-level cell's base cells so that all levels pre-aggregate before the shuffle.
    cells = cell_counts(points, d).repartition(
        F.shiftright("i", min(max_level, 7)), F.shiftright("j", min(max_level, 7))
    )
    exploded = explode_values(cells, "level", range(levels))
    coarse_cells = with_sql_columns(
        exploded, i="shiftright(i, level)", j="shiftright(j, level)"
    )
    return aggregate(
        coarse_cells, ["level", "i", "j"], size="sum(size)", n_base_cells="count(*)"
    )


def thin_cells(points: DataFrame, d: float, m: int) -> DataFrame:
    """Downsample to at most ``m + 1`` points per cell, adding a ``weight`` that preserves totals.

    A downsampled cell still has enough points to make them inliers, and no potential outlier is
    dropped.
    """
    validate_count("m", m)
    sampled = top_n_per_group(
        assign_cells(points, d), ["i", "j"], "point_id", m + 1, "_place"
    )
    with_sizes = sampled.join(cell_counts(points, d), ["i", "j"])
    return with_sql_columns(with_sizes, weight=f"size / least(size, {m + 1})").select(
        *points.columns, "weight"
    )


def approx_neighbor_counts(points: DataFrame, d: float, slack: float) -> DataFrame:
    """Add ``neighbors``, an estimate bounded by the exact counts for ``d - slack`` and ``d + slack``.

    Points are snapped to the centers of cells whose diagonal is ``slack``, so the cost depends on
    the ratio ``d / slack`` rather than on the number of points within the radius.
    """
    validate_radius("d", d)
    validate_radius("slack", slack, minimum=MIN_RADIUS)
    side = clique_side(slack)
    binned_points = with_sql_columns(
        points, i=f"floor(x / {operand(side)})", j=f"floor(y / {operand(side)})"
    )
    cells = aggregate(binned_points, ["i", "j"], size="count(*)")
    squared_distance = "(i - other_i) * (i - other_i) + (j - other_j) * (j - other_j)"
    within_radius = f"{squared_distance} <= {math.floor((d / side) ** 2)}"
    counts = aggregate_blocks(
        cells,
        cells,
        math.floor(d / side),
        neighbors=f"sum(IF({within_radius}, other_size, 0))",
    )
    return salted_join(binned_points, counts.drop("size"), ["i", "j"]).drop("i", "j")


def approx_grid_sizes(points: DataFrame, radii: Sequence[float]) -> DataFrame:
    """Return ``n_points`` and an estimated ``n_cells`` for each radius ``d``, in a single scan."""
    sketches = {
        f"_cells{index}": "hll_sketch_estimate(hll_sketch_agg("
        f"xxhash64({cell_index('x', d)}, {cell_index('y', d)}), {SKETCH_BITS}))"
        for index, d in enumerate(radii)
    }
    stack_args = ", ".join(
        f"{operand(d)}, _points, {name}" for d, name in zip(radii, sketches)
    )
    totals = aggregate(points, [], _points="count(*)", **sketches)
    return totals.selectExpr(
        f"stack({len(radii)}, {stack_args}) AS (d, n_points, n_cells)"
    )


def pair_distance_profile(points: DataFrame, radii: Sequence[float]) -> DataFrame:
    """Count unordered neighbor pairs (``n_pairs``) and isolated points (``n_alone``) per ``radius``."""
    radius_by_col = {
        f"_within{index}": radius for index, radius in enumerate(sorted(radii))
    }
    for radius in radii:
        validate_radius("radius", radius, minimum=0)
    agg_exprs = {}
    for name in radius_by_col:
        ordered_pairs = f"sum(CAST({name} - 1 AS DECIMAL(18)) * copies)"
        agg_exprs[f"{name}_pairs"] = f"coalesce({ordered_pairs} DIV 2, 0)"
        agg_exprs[f"{name}_alone"] = f"count_if({name} = 1)"
    stack_args = ", ".join(
        f"{operand(r)}, {name}_pairs, {name}_alone" for name, r in radius_by_col.items()
    )
    profile = aggregate(count_around_positions(points, radius_by_col), [], **agg_exprs)
    return profile.selectExpr(
        f"stack({len(radius_by_col)}, {stack_args}) AS (radius, n_pairs, n_alone)"
    )
