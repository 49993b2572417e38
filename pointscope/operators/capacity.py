"""Assign points to capacity-constrained centers with near-minimal total distance.

Each full center has a price (a Lagrange multiplier), and each point chooses the center that
minimizes distance plus price. Optimal prices give the optimal assignment, and any prices give a
lower bound on its cost. Each pass groups the points by their chosen centers under all prices so
far and sums the distances per group. Solving the transportation problem on those groups gives an
assignment and new prices, which split the groups further (Park and Klabjan, 2016). Iteration stops
when the cost is provably close to the lower bound.

The number of groups depends on the centers and the passes, not on the number of points, and each
task emits its partial sums once per group. Only points in groups that are split across centers are
shuffled, and there are fewer than ``k`` such groups.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointscope.arguments import validate_radius
from pointscope.functions.geometry import distance
from pointscope.kernels.batches import get_coordinates
from pointscope.kernels.geometry import iter_blocks, length
from pointscope.kernels.transport import solve_flow_from_prices
from pointscope.plans.frames import aggregate
from pointscope.plans.lineage import materialize, scratch_scope
from pointscope.plans.ranking import add_global_row_number
from pointscope.plans.sizing import collect_if_small, repartition_small_input

# Capped because each point needs a distance to every center, and each group stores a sum per center.
MAX_CENTERS = 512

# Maximum number of sums collected to the driver: about 16,000 groups at MAX_CENTERS.
MAX_SUMS = 1 << 23

# Number of distances a task computes per block; small enough to fit in the CPU cache.
BLOCK_DISTANCES = 1 << 16

# Used to hash a point's chosen centers into a 64-bit group ID.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _PricingState(NamedTuple):
    """The centers and their price history, with one price vector per pass."""

    centers: pa.Table
    prices: list[np.ndarray]

    def choices(
        self, x: np.ndarray, y: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the group IDs and the distances to all centers for each block of points."""
        center_x, center_y = get_coordinates(self.centers)
        for block in iter_blocks(
            len(x), math.ceil(BLOCK_DISTANCES / len(self.centers))
        ):
            distances = length(x[block, None] - center_x, y[block, None] - center_y)
            group_ids = np.zeros(len(distances), np.uint64)
            for prices in self.prices:
                group_ids = (
                    group_ids + (distances + prices).argmin(axis=1).view(np.uint64)
                ) * _HASH_MULTIPLIER
            yield group_ids.view(np.int64), distances


class _GroupStats(NamedTuple):
    """Sorted group IDs, their sizes and mean distances, and the total cost at the latest prices."""

    groups: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray
    paid: float


def _collect_group_stats(points: DataFrame, pricing: _PricingState) -> _GroupStats:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            for group_ids, distances in pricing.choices(*get_coordinates(batch)):
                order = group_ids.argsort()
                priced_costs = (distances + pricing.prices[-1]).min(axis=1)
                groups, starts = np.unique(group_ids[order], return_index=True)
                values = np.column_stack(
                    [np.ones(len(group_ids)), priced_costs, distances]
                )[order]
                for group, sums in zip(
                    groups.tolist(), np.add.reduceat(values, starts)
                ):
                    totals[group] += sums
        for group, sums in totals.items():
            columns = {
                "group": np.full(len(sums), group),
                "column": np.arange(len(sums)),
            }
            yield pa.record_batch(columns | {"total": sums})

    schema = "group BIGINT, column BIGINT, total DOUBLE"
    partial_sums = points.select("x", "y").mapInArrow(compute_partial_sums, schema)
    totals = aggregate(partial_sums, ["group", "column"], total="sum(total)")
    totals = totals.limit(MAX_SUMS + 1).toArrow()
    if len(totals) > MAX_SUMS:
        raise ValueError(
            f"the groups need more than {MAX_SUMS} sums; allow a larger tolerance"
        )
    totals = totals.sort_by([("group", "ascending"), ("column", "ascending")])
    sums = totals["total"].to_numpy().reshape(-1, len(pricing.centers) + 2)
    sizes = sums[:, 0].astype(np.int64)
    costs = sums[:, 2:] / sums[:, :1]
    return _GroupStats(np.unique(totals["group"]), sizes, costs, sums[:, 1].sum())


def _assign_by_flows(
    points: DataFrame, pricing: _PricingState, groups: np.ndarray, flows: np.ndarray
) -> DataFrame:
    """Assign points to centers according to ``flows``, allocating split groups in hash order."""
    is_split = (flows > 0).sum(axis=1) > 1
    center_by_group = np.where(is_split, -1, flows.argmax(axis=1))
    cumulative_quotas = flows[is_split].cumsum()

    @F.arrow_udf("group BIGINT, center BIGINT")
    def lookup_group_and_center(x: pa.Array, y: pa.Array) -> pa.Array:
        id_blocks = [
            group_ids for group_ids, _ in pricing.choices(x.to_numpy(), y.to_numpy())
        ]
        group_index = np.searchsorted(groups, np.concatenate([groups[:0], *id_blocks]))
        return pa.StructArray.from_arrays(
            [group_index, center_by_group[group_index]], ["group", "center"]
        )

    @F.arrow_udf("BIGINT")
    def assign_by_quota(row_number: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(cumulative_quotas, row_number.to_numpy())
            % len(pricing.centers)
        )

    assigned = materialize(
        points.select("*", F.inline(F.array(lookup_group_and_center("x", "y"))))
    )
    order = ["group", F.xxhash64("point_id")]
    split_points = add_global_row_number(assigned.filter("center < 0"), order, "place")
    split_points = split_points.withColumn("center", assign_by_quota("place")).drop(
        "place"
    )
    return assigned.filter("center >= 0").unionByName(split_points)


def assign_with_capacity(
    points: DataFrame, centers: DataFrame, slack: float = 1.25, tolerance: float = 0.005
) -> DataFrame:
    """Assign every point to a center within capacity, returning ``point_id, center_rank, dist``.

    With ``n`` points and ``k`` centers, each center's capacity is ``ceil(slack * n / k)``. The total
    distance is at most ``1 + tolerance`` times the optimum. Points with identical coordinates may
    be assigned to different centers. The result is empty if there are no points or no centers.
    """
    validate_radius("slack", slack, minimum=1)
    validate_radius("tolerance", tolerance, minimum=0)
    spark = points.sparkSession
    points = points.select("point_id", "x", "y")
    local_centers = collect_if_small(
        centers.select("center_rank", "x", "y"), MAX_CENTERS
    )
    if local_centers is None:
        raise ValueError(f"points can be shared among at most {MAX_CENTERS} centers")
    local_centers = local_centers.sort_by("center_rank")
    center_lookup = spark.createDataFrame(
        local_centers.append_column("center", [np.arange(len(local_centers))])
    )
    center_lookup = F.broadcast(
        center_lookup.toDF("center_rank", "other_x", "other_y", "center")
    )

    def compute_distances(assignments: DataFrame) -> DataFrame:
        joined = assignments.join(center_lookup, "center")
        return joined.selectExpr("point_id", "center_rank", f"{distance()} AS dist")

    if not len(local_centers) or points.isEmpty():
        return compute_distances(points.limit(0).withColumn("center", F.lit(0)))
    pricing = _PricingState(local_centers, [np.zeros(len(local_centers))])
    prev_n_groups = 0
    with scratch_scope(spark) as retain:
        points, lower_bound = repartition_small_input(points, reused=True), 0.0
        while True:
            groups, sizes, costs, priced_cost = _collect_group_stats(points, pricing)
            capacity = math.ceil(slack * sizes.sum() / len(local_centers))
            lower_bound = max(
                lower_bound, priced_cost - capacity * pricing.prices[-1].sum()
            )
            flows, prices = solve_flow_from_prices(
                costs, sizes, capacity, pricing.prices[-1]
            )
            # Prices that split no group are optimal, regardless of rounding error in the lower bound.
            max_cost = (
                math.inf
                if len(groups) == prev_n_groups
                else (1 + tolerance) * lower_bound
            )
            if (flows * costs).sum() <= max_cost:
                assigned = materialize(
                    compute_distances(_assign_by_flows(points, pricing, groups, flows))
                )
                if assigned.agg(F.sum("dist")).first()[0] <= max_cost:
                    return retain(assigned)
            pricing, prev_n_groups = _PricingState(
                local_centers, [*pricing.prices, prices]
            ), len(groups)
