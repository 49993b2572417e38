"""Density grid operations and approximate outlier detection without distance computations.

Cells have side length ``d / (2 * sqrt(2))``. The point counts ``n3`` and ``n7`` of the 3x3 and 7x7
blocks around a point's cell are lower and upper bounds on its neighbor count (Knorr and Ng, 1998).
A cell's points are therefore *sure* outliers if ``n7 <= m``, *inliers* if ``n3 > m``, and
*uncertain* otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pointscope.arguments import Setting, validate_count, is_column_name
from pointscope.functions.geometry import cell_index, operand, tile_key
from pointscope.plans.frames import (
    merge_counts,
    aggregate,
    prefix_other_columns,
    with_sql_columns,
    explode_tiles,
)
from pointscope.plans.skew import salted_join


def assign_cells(points: DataFrame, d: Setting) -> DataFrame:
    """Add each point's cell ``i, j``. The grid is anchored at the origin and indices round down."""
    return with_sql_columns(points, i=cell_index("x", d), j=cell_index("y", d))


def cell_counts(points: DataFrame, d: Setting, by: Sequence[str] = ()) -> DataFrame:
    """Count the points in each non-empty cell and return ``i, j, size``."""
    return aggregate(assign_cells(points, d), [*by, "i", "j"], size="count(*)")


def in_block_sql(reach: int) -> str:
    """Return a SQL predicate that checks two cells are at most ``reach`` cells apart on both axes."""
    return f"(abs(i - other_i) <= {reach} AND abs(j - other_j) <= {reach})"


def join_block_pairs(
    centers: DataFrame, cells: DataFrame, reach: int, by: Sequence[str] = ()
) -> DataFrame:
    """Join ``centers`` to the surrounding ``cells``, whose columns are renamed to ``other_*``.

    Both inputs must have one row per cell. The join key is a small square tile padded by ``reach``
    cells, so each cell is shuffled at most four times rather than once per block offset, and there
    are no hot keys.
    """
    tile_bits = max(3, (2 * reach - 1).bit_length())

    def tile_bounds_sql(index_col: str) -> list[str]:
        return [f"shiftright({index_col} {sign} {reach}, {tile_bits})" for sign in "-+"]

    left = with_sql_columns(
        centers,
        _tile=tile_key(f"shiftright(i, {tile_bits})", f"shiftright(j, {tile_bits})"),
    )
    right = explode_tiles(
        prefix_other_columns(cells, by),
        tile_bounds_sql("other_i"),
        tile_bounds_sql("other_j"),
    )
    return left.join(right.hint("merge"), ["_tile", *by]).filter(in_block_sql(reach))


def aggregate_blocks(
    centers: DataFrame,
    cells: DataFrame,
    reach: int,
    by: Sequence[str] = (),
    **agg_exprs: str,
) -> DataFrame:
    """Add SQL aggregates over ``join_block_pairs``, dropping centers with no cell within ``reach``."""
    pairs = join_block_pairs(centers, cells, reach, by)
    # Including the tile in the grouping key preserves the join's partitioning and avoids a shuffle.
    return aggregate(pairs, [*centers.columns, "_tile"], **agg_exprs).drop("_tile")


def cell_neighborhoods(
    cells: DataFrame, by: Sequence[str] = (), centers: DataFrame | None = None
) -> DataFrame:
    """Add the block totals ``n3`` and ``n7`` to every cell, or to the given ``centers``."""
    return aggregate_blocks(
        cells if centers is None else centers,
        cells,
        3,
        by,
        n3=f"sum(IF({in_block_sql(1)}, other_size, 0))",
        n7="sum(other_size)",
    )


def cell_status_sql(m: Setting) -> str:
    """Return SQL that classifies a cell as 'sure', 'uncertain' or 'inlier' from ``n3`` and ``n7``."""
    if not is_column_name(m):
        validate_count("m", m)
    return (
        f"IF(n7 <= {operand(m)}, 'sure', IF(n3 <= {operand(m)}, 'uncertain', 'inlier'))"
    )


def classify_cells(
    points: DataFrame, d: Setting, m: Setting, by: Sequence[str] = ()
) -> DataFrame:
    """Classify each non-empty cell and return ``i, j, size, n3, n7, status``."""
    return with_sql_columns(
        cell_neighborhoods(cell_counts(points, d, by), by), status=cell_status_sql(m)
    )


def summarize_cell_counts(
    classified_cells: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate classified cells into ``n_cells`` and point counts ``n_points, n_sure, n_uncertain``."""
    return aggregate(
        classified_cells,
        by,
        n_cells="count(*)",
        n_points="coalesce(sum(size), 0)",
        n_sure="coalesce(sum(size) FILTER (WHERE status = 'sure'), 0)",
        n_uncertain="coalesce(sum(size) FILTER (WHERE status = 'uncertain'), 0)",
    )


def compute_count_deltas(
    cells: DataFrame, increments: DataFrame, m: Setting, by: Sequence[str] = ()
) -> DataFrame:
    """Return the change in ``n_points, n_sure, n_uncertain`` from adding ``increments`` to ``cells``.

    Only cells within three cells of an increment can change status, so only those are reclassified
    and counted in ``n_cells``. ``cells`` therefore only needs to include cells within six cells of
    an increment.
    """
    parts = [with_sql_columns(cells, old_size="size"), increments]
    merged = merge_counts(parts, [*by, "i", "j"], "old_size", "size")
    affected = aggregate_blocks(merged, increments, 3, by, _n="count(*)").drop("_n")

    def block_totals_sql(size_col: str) -> str:
        n3 = f"sum(IF({in_block_sql(1)}, other_{size_col}, 0))"
        n7 = f"sum(other_{size_col})"
        return f"struct({n3} AS n3, {n7} AS n7)"

    block_totals = aggregate_blocks(
        affected,
        merged,
        3,
        by,
        _old=block_totals_sql("old_size"),
        _new=block_totals_sql("size"),
    )
    signed_rows_sql = "stack(2, -old_size, _old.n3, _old.n7, size, _new.n3, _new.n7) AS (size, n3, n7)"
    deltas = summarize_cell_counts(
        with_sql_columns(
            block_totals.selectExpr(*by, signed_rows_sql), status=cell_status_sql(m)
        ),
        by,
    )
    return with_sql_columns(deltas, n_cells="n_cells DIV 2")


def approx_outlier_counts(
    points: DataFrame, d: Setting, m: Setting, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate the outlier count and return ``n_points, n_sure, n_uncertain``.

    The exact count lies between ``n_sure`` and ``n_sure + n_uncertain``.
    """
    return summarize_cell_counts(classify_cells(points, d, m, by), by).drop("n_cells")


def approx_outliers(points: DataFrame, d: float, m: int) -> DataFrame:
    """Return the points in 'sure' and 'uncertain' cells, with ``i, j, status`` added."""
    candidate_cells = (
        classify_cells(points, d, m).filter(f"n3 <= {m}").select("i", "j", "status")
    )
    return salted_join(assign_cells(points, d), candidate_cells, ["i", "j"])


def sparsest_cells(points: DataFrame, d: float, top: int) -> DataFrame:
    """Return the ``top`` non-empty cells with the fewest points, breaking ties by lowest ``i, j``."""
    validate_count("top", top)
    return cell_counts(points, d).orderBy("size", "i", "j").limit(top)
