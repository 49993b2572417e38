"""Exact distance-based outlier detection.

A clique cell with more than ``m`` points cannot contain an outlier, so neighbors are only counted
for points in sparser cells. At most ``m`` candidates share a cell, so each input point is compared
with a bounded number of them and the cost is linear regardless of data density.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pointscope.arguments import (
    Setting,
    validate_count,
    validate_radius,
    is_column_name,
)
from pointscope.functions.geometry import MIN_RADIUS, clique_index, operand
from pointscope.operators.grid import (
    approx_outlier_counts,
    assign_cells,
    classify_cells,
)
from pointscope.operators.neighbors import count_within
from pointscope.operators.pairs import join_within_radius
from pointscope.operators.points import count_positions
from pointscope.plans.frames import (
    merge_counts,
    aggregate,
    with_sql_columns,
    quote_columns,
)
from pointscope.plans.lineage import materialize
from pointscope.plans.sizing import repartition_small_input
from pointscope.plans.skew import salted_join, top_n_per_group

# Up to this m, candidates are sparse enough to be joined directly with the points.
MAX_SPARSE_M = 64

CLIQUE_COLUMNS = ["_ci", "_cj"]


def assign_cliques(points: DataFrame, d: Setting) -> DataFrame:
    """Add the ``CLIQUE_COLUMNS``; rows in the same clique cell are within ``d`` of each other."""
    if not is_column_name(d) and d < MIN_RADIUS:
        return with_sql_columns(points, _ci="x", _cj="y")
    return with_sql_columns(points, _ci=clique_index("x", d), _cj=clique_index("y", d))


def outlier_candidates(
    points: DataFrame, d: Setting, m: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the points in clique cells that contain at most ``m`` points.

    Adds the ``CLIQUE_COLUMNS`` and ``_seat``, the row number within the cell.
    """
    cell_keys = [*by, *CLIQUE_COLUMNS]
    with_cliques = repartition_small_input(assign_cliques(points, d), *cell_keys)
    ranked = top_n_per_group(
        with_cliques, cell_keys, quote_columns(points.columns), m + 1, "_seat"
    )
    with_counts = with_sql_columns(
        ranked, _seats=f"count(*) OVER (PARTITION BY {quote_columns(cell_keys)})"
    )
    return with_counts.filter(f"_seats <= {m}").drop("_seats")


def count_around_candidates(
    candidates: DataFrame, points: DataFrame, d: Setting, by: Sequence[str] = ()
) -> DataFrame:
    """Add the exact ``neighbors`` count to sparse candidates, which must be unique ignoring ``x, y``."""
    pairs = join_within_radius(candidates, points.select(*by, "x", "y"), d, by)
    key_columns = [name for name in candidates.columns if name not in ("x", "y")]
    return aggregate(pairs, key_columns, x="min(x)", y="min(y)", neighbors="count(*)")


def _outliers_by_position(
    points: DataFrame, d: Setting, m: Setting, by: Sequence[str]
) -> DataFrame:
    """Find outliers by counting once per distinct position, as a large ``m`` allows dense candidates."""
    cell_keys = [*by, *CLIQUE_COLUMNS]
    with_cliques = assign_cliques(materialize(count_positions(points, by)), d)
    sparse_cells = aggregate(with_cliques, cell_keys, size="sum(copies)").filter(
        f"size <= {operand(m)}"
    )
    candidates = materialize(
        salted_join(with_cliques, sparse_cells, cell_keys).select(*by, "x", "y")
    )
    counts = count_within(candidates, points, {"neighbors": d}, by)
    return salted_join(
        points, counts.filter(f"neighbors <= {operand(m)}"), [*by, "x", "y"]
    )


def exact_outliers(
    points: DataFrame, d: Setting, m: Setting, by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows with at most ``m`` points within ``d``, with that count in ``neighbors``.

    No id column is required, and duplicate rows are preserved. With ``d = 0``, only points at the
    same position are neighbors.
    """
    if not is_column_name(d):
        validate_radius("d", d, minimum=0)
    if is_column_name(m):
        max_m = points.selectExpr(f"coalesce(max({operand(m)}), 0)").first()[0]
    else:
        max_m = m
    validate_count("m", max_m)
    if max_m > MAX_SPARSE_M:
        return _outliers_by_position(points, d, m, by)
    with_counts = count_around_candidates(
        outlier_candidates(points, d, max_m, by), points, d, by
    )
    return with_counts.filter(f"neighbors <= {operand(m)}").select(
        *points.columns, "neighbors"
    )


def exact_outlier_count(
    points: DataFrame, d: Setting, m: Setting, by: Sequence[str] = ()
) -> DataFrame:
    """The number of exact outliers, ``n_exact``. Groups without any give no row."""
    outliers = exact_outliers(points.select(*by, "x", "y"), d, m, by)
    return aggregate(outliers, by, n_exact="count(*)")


def top_outliers(points: DataFrame, d: float, m: int, top: int) -> DataFrame:
    """The ``top`` exact outliers with the fewest neighbors."""
    validate_count("top", top)
    return exact_outliers(points, d, m).orderBy("neighbors", "point_id").limit(top)


def top_outliers_by(
    points: DataFrame, d: float, m: int, top: int, by: Sequence[str]
) -> DataFrame:
    """Each group's ``top`` exact outliers, numbered in ``outlier_rank``."""
    validate_count("top", top)
    outliers = exact_outliers(points, d, m, by)
    return top_n_per_group(outliers, by, "neighbors, point_id", top, "outlier_rank")


def split_outliers(
    points: DataFrame, d: float, m: int, by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return ``(outliers, inliers)``, materializing the outliers so they are computed once."""
    outliers = materialize(exact_outliers(points, d, m, by).drop("neighbors"))
    return outliers, points.join(outliers, "point_id", "anti")


def resolve_uncertain(points: DataFrame, d: float, m: int) -> DataFrame:
    """Classify the points in uncertain grid cells exactly, adding ``n3, n7, neighbors, is_outlier``."""
    uncertain_cells = (
        classify_cells(points, d, m)
        .filter("status = 'uncertain'")
        .drop("size", "status")
    )
    candidates = salted_join(assign_cells(points, d), uncertain_cells, ["i", "j"]).drop(
        "i", "j"
    )
    return with_sql_columns(
        count_around_candidates(candidates, points, d), is_outlier=f"neighbors <= {m}"
    )


def tolerant_outliers(points: DataFrame, d: float, m: int, slack: float) -> DataFrame:
    """Return a subset of the outliers at radius ``d`` that includes all outliers at ``d + slack``.

    The slack widens the clique cells, which leaves fewer candidates to check.
    """
    validate_radius("d", d)
    validate_count("m", m)
    validate_radius("slack", slack, minimum=0)
    with_counts = count_around_candidates(
        outlier_candidates(points, d + slack, m), points, d
    )
    return with_counts.filter(f"neighbors <= {m}").select(points.columns)


def classify_probes(
    probes: DataFrame, points: DataFrame, d: float, m: int
) -> DataFrame:
    """Add ``neighbors, is_outlier`` to each probe, as if it alone were added to the points."""
    validate_radius("d", d)
    validate_count("m", m)
    counts = count_within(probes.select("x", "y").distinct(), points, {"neighbors": d})
    with_counts = salted_join(probes, counts, ["x", "y"], "left")
    with_counts = with_sql_columns(with_counts, neighbors="coalesce(neighbors, 0) + 1")
    return with_sql_columns(with_counts, is_outlier=f"neighbors <= {m}")


def outlier_report(
    points: DataFrame, d: Setting, m: Setting, by: Sequence[str] = ()
) -> DataFrame:
    """Return the exact and grid-based outlier counts as ``n_points, n_exact, n_sure, n_uncertain``."""
    counts = [
        approx_outlier_counts(points, d, m, by),
        exact_outlier_count(points, d, m, by),
    ]
    return merge_counts(counts, by, "n_points", "n_exact", "n_sure", "n_uncertain")
