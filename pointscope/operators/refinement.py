"""Refining cluster centers with k-means or minimum enclosing circles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pointscope.arguments import validate_count
from pointscope.functions.geometry import distance
from pointscope.kernels.batches import get_coordinates, rebatch, append_columns
from pointscope.kernels.covering import min_enclosing_circle_center, find_extreme_points
from pointscope.operators.centers import MAX_BROADCAST_CENTERS, nearest_center
from pointscope.plans.frames import (
    aggregate,
    prefix_other_columns,
    extend_schema,
    union_all,
)
from pointscope.plans.lineage import materialize
from pointscope.plans.sizing import repartition_small_input
from pointscope.plans.skew import salted_join

# A circle enclosing a cluster's extreme points in this many directions encloses the whole cluster
# once its radius is divided by cos(pi / DIRECTIONS), an increase of 0.08%.
DIRECTIONS = 80


def refine_with_kmeans(
    points: DataFrame, centers: DataFrame, iterations: int
) -> DataFrame:
    """Run Lloyd's k-means algorithm from the given initial centers.

    Returns ``center_rank, x, y, n_points, sum_squares``. The center of an empty cluster keeps its
    position.
    """
    validate_count("iterations", iterations)
    points = repartition_small_input(points.select("x", "y"), reused=True)
    centers = centers.select("center_rank", "x", "y")
    can_broadcast = centers.count() <= MAX_BROADCAST_CENTERS

    def aggregate_clusters(
        current_centers: DataFrame, **aggregations: str
    ) -> DataFrame:
        members = union_all(
            [
                nearest_center(points, current_centers),
                prefix_other_columns(current_centers, ["center_rank"]),
            ]
        )
        return aggregate(members, ["center_rank"], **aggregations)

    for _ in range(iterations):
        updated_centers = aggregate_clusters(
            centers, **{c: f"coalesce(avg({c}), max(other_{c}))" for c in "xy"}
        )
        if can_broadcast:
            centers = points.sparkSession.createDataFrame(
                updated_centers.toArrow(), updated_centers.schema
            )
        else:
            centers = materialize(updated_centers)
    return aggregate_clusters(
        centers,
        x="max(other_x)",
        y="max(other_y)",
        n_points="count(dist)",
        sum_squares="coalesce(sum(dist * dist), 0)",
    )


def _extreme_points_per_chunk(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch(batches, 100_000):
        (x, y), cluster_ids = get_coordinates(chunk), chunk["center_rank"].to_numpy()
        order = np.argsort(cluster_ids)
        for member_indices in np.split(
            order, np.flatnonzero(np.diff(cluster_ids[order])) + 1
        ):
            extreme_indices, extent = find_extreme_points(
                x[member_indices], y[member_indices], DIRECTIONS
            )
            outline = chunk.take(member_indices[extreme_indices])
            outline = append_columns(
                outline, extent=extent, direction=np.arange(DIRECTIONS)
            )
            yield from outline.to_batches()


def _compute_circle_center(outline: pa.Table) -> pa.Table:
    x, y = min_enclosing_circle_center(*get_coordinates(outline.sort_by("direction")))
    return pa.table(
        {"center_rank": outline["center_rank"][:1], "other_x": [x], "other_y": [y]}
    )


def compute_circle_centers(assigned_points: DataFrame) -> DataFrame:
    """Return the minimum enclosing circle's center, ``other_x, other_y``, per ``center_rank``."""
    members = assigned_points.select("x", "y", "center_rank")
    candidates = members.mapInArrow(
        _extreme_points_per_chunk,
        extend_schema(members, "extent DOUBLE, direction BIGINT"),
    )
    outlines = aggregate(
        candidates, ["center_rank", "direction"], p="max(struct(extent, x, y))"
    )
    return (
        outlines.select("center_rank", "direction", "p.x", "p.y")
        .groupBy("center_rank")
        .applyInArrow(
            _compute_circle_center, "center_rank INT, other_x DOUBLE, other_y DOUBLE"
        )
    )


def enclosing_circles(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Recenter each cluster on its minimum enclosing circle, approximated to within 0.1%.

    Returns ``center_rank, n_points, old_radius, x, y, radius``. Points are not reassigned.
    """
    assigned_points = materialize(nearest_center(points.select("x", "y"), centers))
    return aggregate(
        salted_join(
            assigned_points,
            materialize(compute_circle_centers(assigned_points)),
            ["center_rank"],
        ),
        ["center_rank"],
        n_points="count(*)",
        old_radius="max(dist)",
        x="first(other_x)",
        y="first(other_y)",
        radius=f"max({distance()})",
    )
