"""Two-round k-center clustering, and outlier detection based on the clustering radius.

The points are split into ``parts`` partitions, and a farthest-first traversal selects ``k`` points
from each to form the *coreset*. A second traversal, over the coreset, selects the centers. Their
radius over all points is within 4x of the optimum (Malkomes et al., 2015).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointscope.arguments import Setting, validate_count
from pointscope.functions.geometry import MIN_RADIUS, operand
from pointscope.kernels.traversal import farthest_first_traversal
from pointscope.operators.centers import (
    clustering_radius,
    clustering_radius_by,
    compare_center_sets,
)
from pointscope.operators.grid import approx_outlier_counts
from pointscope.operators.outliers import exact_outliers
from pointscope.operators.points import count_points, partition_points
from pointscope.operators.traversal import (
    to_centers_df,
    farthest_first,
    farthest_first_by,
)
from pointscope.plans.frames import (
    aggregate,
    with_sql_columns,
    explode_values,
    union_all,
)
from pointscope.plans.lineage import materialize
from pointscope.plans.skew import salted_join

# A coreset has at most k * parts rows. Up to this limit, it is traversed in memory on the driver.
MAX_LOCAL_CORESET = 100_000

CENTER_COLUMNS = ["center_rank", "point_id", "x", "y"]


def kcenter_coreset(
    points: DataFrame, k: int, parts: int, weighted: bool = True
) -> DataFrame:
    """Return each partition's centers: ``part, center_rank, point_id, x, y``, optionally ``weight``."""
    coreset = farthest_first_by(partition_points(points, parts), k, ["part"], weighted)
    return coreset.select("part", *CENTER_COLUMNS, *(["weight"] if weighted else []))


def centers_of_coreset(coreset: DataFrame, k: int, parts: int) -> DataFrame:
    """Select the final centers from the coreset as ``center_rank, point_id, x, y``."""
    coreset = coreset.select("point_id", "x", "y")
    if k * parts <= MAX_LOCAL_CORESET:
        return to_centers_df(
            coreset, farthest_first_traversal(coreset.toArrow(), k)
        ).select(CENTER_COLUMNS)
    return farthest_first(materialize(coreset), k).select(CENTER_COLUMNS)


def kcenter_centers(points: DataFrame, k: int, parts: int) -> DataFrame:
    """Run both traversals and return up to ``k`` centers as ``center_rank, point_id, x, y``."""
    return centers_of_coreset(
        kcenter_coreset(points, k, parts, weighted=False), k, parts
    )


def kcenter_radius(points: DataFrame, k: int, parts: int) -> DataFrame:
    """Return one row with the ``radius`` of ``kcenter_centers`` over all points; null if empty."""
    return clustering_radius(points, kcenter_centers(points, k, parts))


def with_radius(rows: DataFrame, radius: float | None) -> DataFrame:
    """Add a constant ``radius`` column."""
    return rows.withColumn("radius", F.lit(radius).cast("double"))


def kcenter_radius_by(points: DataFrame, k: Setting, by: Sequence[str]) -> DataFrame:
    """Compute ``kcenter_radius`` per group. The input must already have a ``part`` column."""
    coreset = materialize(farthest_first_by(points, k, [*by, "part"], weighted=False))
    return clustering_radius_by(
        points, farthest_first_by(coreset, k, by, weighted=False), by
    )


def compare_splits(points: DataFrame, k: int, group_counts: Sequence[int]) -> DataFrame:
    """Return ``n_groups, coreset_size, radius`` for each partition count in ``group_counts``."""
    for parts in group_counts:
        validate_count("n_groups", parts, minimum=1)
    # The single-partition case needs no shuffle; all other partition counts share one shuffle.
    coresets = (
        [with_sql_columns(farthest_first(points, k), n_groups="1")]
        if 1 in group_counts
        else []
    )
    if other_counts := [parts for parts in group_counts if parts != 1]:
        partitioned = partition_points(
            explode_values(points, "n_groups", other_counts), "n_groups"
        )
        coresets.append(
            farthest_first_by(partitioned, k, ["n_groups", "part"], weighted=False)
        )
    coresets = materialize(
        union_all(coresets).selectExpr(
            "string(n_groups) AS center_set", "point_id", "x", "y"
        )
    )
    sizes = aggregate(coresets, ["center_set"], coreset_size="count(*)")
    centers = materialize(
        farthest_first_by(coresets, k, ["center_set"], weighted=False)
    )
    metrics = union_all([sizes, compare_center_sets(points, centers)])
    all_splits = explode_values(points.sparkSession.range(1), "n_groups", group_counts)
    return aggregate(
        union_all(
            [all_splits, with_sql_columns(metrics, n_groups="CAST(center_set AS INT)")]
        ),
        ["n_groups"],
        coreset_size="coalesce(max(coreset_size), 0)",
        radius="max(radius)",
    )


def outlier_counts_at_radius(
    points: DataFrame, radius: float | None, m: int, strict: bool = False
) -> DataFrame:
    """Return one row of ``n_points, radius, n_sure, n_uncertain``, using ``radius`` as ``d``.

    No grid can be built if the radius is ``None`` or below ``MIN_RADIUS``. In that case both outlier
    counts are null, or ``ValueError`` is raised if ``strict`` is set.
    """
    if radius is not None and radius >= MIN_RADIUS:
        counts = approx_outlier_counts(points, radius, m)
    elif strict:
        raise ValueError(
            f"the clustering radius is {radius}; ask for fewer centers than positions"
        )
    else:
        counts = with_sql_columns(
            count_points(points), n_sure="bigint(NULL)", n_uncertain="bigint(NULL)"
        )
    return with_radius(counts, radius).select(
        "n_points", "radius", "n_sure", "n_uncertain"
    )


def auto_radius_outliers(
    points: DataFrame, m: int, k: int, parts: int, strict: bool = False
) -> DataFrame:
    """Count outliers with ``outlier_counts_at_radius``, using ``kcenter_radius`` as ``d``."""
    validate_count("m", m)
    radius = kcenter_radius(points, k, parts).first().radius
    return outlier_counts_at_radius(points, radius, m, strict)


def auto_radius_exact_outliers(
    points: DataFrame, m: int, k: int, parts: int
) -> DataFrame:
    """The exact outliers for ``d = kcenter_radius``, which is added as ``radius``."""
    validate_count("m", m)
    radius = kcenter_radius(points, k, parts).first().radius or 0.0
    return with_radius(exact_outliers(points, radius, m), radius)


def auto_radius_outliers_by(
    points: DataFrame, m: int, k: int, by: Sequence[str]
) -> DataFrame:
    """Return ``n_points, radius, n_sure, n_uncertain`` per group, using its own traversal radius."""
    centers = farthest_first_by(points, k, by)
    radii = materialize(
        aggregate(centers, by, n_points="sum(weight)", radius="min(radius)")
    )
    valid_radii = radii.filter(f"radius >= {operand(MIN_RADIUS)}").drop("n_points")
    points_with_radius = salted_join(points.select(*by, "x", "y"), valid_radii, by)
    counts = approx_outlier_counts(points_with_radius, "radius", m, [*by, "radius"])
    return radii.join(counts.drop("n_points", "radius"), list(by), "left")
