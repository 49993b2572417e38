"""Exact farthest-first traversal (Gonzalez, 1985) of tables too large for one task.

The traversal starts at the lowest ``point_id`` and keeps adding the point farthest from the
centers so far. A naive implementation needs one pass over the data per center. Here a whole
traversal is *proposed* from a small candidate pool, and one pass *verifies* all of its steps at
once by finding the true farthest points after each. These candidates are added to the pool. Once
every step's farthest point was already in the pool, the proposal is the exact traversal. Each pass
confirms at least one more center, and a few passes usually confirm hundreds.

Results have the input's columns and ``center_rank``, ``dist`` (the center's distance to the
earlier ones) and ``radius`` (the covering radius of the centers up to this one).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame

from pointscope.arguments import Setting, validate_count, is_column_name
from pointscope.kernels.batches import rebatch, split_groups
from pointscope.kernels.traversal import (
    challenge,
    select_seed_candidates,
    farthest_first_traversal,
    weigh,
)
from pointscope.operators.centers import nearest_center
from pointscope.plans.frames import (
    aggregate,
    cogroup,
    with_sql_columns,
    explode_values,
    extend_schema,
)
from pointscope.plans.lineage import materialize, scratch_scope
from pointscope.plans.sizing import (
    is_small,
    get_shuffle_partitions,
    repartition_small_input,
)
from pointscope.plans.skew import salted_join, top_n_per_group

# Maximum points a task holds in memory. Larger groups are split into slices a quarter this size.
TASK_POINTS = 500_000

# The candidate pool is seeded with a few points from each cell of a coarse grid, then grows by at
# most NOMINEES_PER_STEP points per center and pass. Its size is independent of the table size.
SCOUT_GRID = 256
SCOUTS_PER_CELL = 2
NOMINEES_PER_STEP = 128

# Beyond this many slices, per-slice quotas shrink to keep the candidate total roughly constant.
FULL_QUOTA_SLICES = 64

BATCH_ROWS = 10_000

CENTER_FIELDS = "center_rank INT, dist DOUBLE, radius DOUBLE, weight BIGINT"
NOMINEE_FIELDS = "_slot INT, _merit DOUBLE"


def _select_top_candidates(
    candidates: DataFrame, by: Sequence[str], per_slot: int
) -> DataFrame:
    """Return the top candidates per slot across all slices; ``_wins`` flags the top-ranked one."""
    ranked = top_n_per_group(
        candidates, [*by, "_slot"], "_merit DESC, point_id", per_slot, "_place"
    )
    return with_sql_columns(ranked, _wins="_place = 1").drop(
        "_slot", "_merit", "_place"
    )


def _candidates_per_slice(n_slices: int) -> int:
    """Return the candidate quota per slice and step, which shrinks as the slice count grows."""
    return min(
        NOMINEES_PER_STEP, math.ceil(FULL_QUOTA_SLICES * NOMINEES_PER_STEP / n_slices)
    )


def _seed_candidates(
    piece: pa.Table, slice_index: int, n_slices: int, grid: int
) -> pa.Table:
    """Select seeds from evenly spaced slices, and only starting candidates from the others."""
    use_full_grid = slice_index % math.ceil(n_slices / FULL_QUOTA_SLICES) == 0
    return select_seed_candidates(piece, grid if use_full_grid else 1, SCOUTS_PER_CELL)


def _collect_candidates(
    points: DataFrame, select_fn: Callable[[pa.Table], pa.Table], per_slot: int
) -> pa.Table:
    """Scan the points once without shuffling them, and collect the top candidates."""

    def select_from_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for piece in rebatch(batches, TASK_POINTS):
            yield from select_fn(piece).to_batches()

    candidates = points.mapInArrow(
        select_from_partition, extend_schema(points, NOMINEE_FIELDS)
    )
    return _select_top_candidates(candidates, [], per_slot).toArrow()


def _traverse_table(
    points: DataFrame, k: float, radius_divisor: float = math.inf
) -> DataFrame:
    points = repartition_small_input(points, reused=True)
    n_slices = points.rdd.getNumPartitions() or 1

    def select_seeds(piece: pa.Table) -> pa.Table:
        return _seed_candidates(
            piece, TaskContext.get().partitionId(), n_slices, SCOUT_GRID
        )

    pool = _collect_candidates(points, select_seeds, SCOUTS_PER_CELL).drop_columns(
        "_wins"
    )
    while True:
        proposal = farthest_first_traversal(pool, k, radius_divisor)
        verify_proposal = partial(
            challenge, proposal=proposal, per_slot=_candidates_per_slice(n_slices)
        )
        candidates = _collect_candidates(points, verify_proposal, NOMINEES_PER_STEP)
        new_candidates = candidates.filter(
            pc.invert(pc.is_in(candidates["point_id"], pool["point_id"]))
        )
        if not pc.any(new_candidates["_wins"]).as_py():
            return to_centers_df(points, proposal)
        pool = pa.concat_tables([pool, new_candidates.drop_columns("_wins")])


def to_centers_df(points: DataFrame, traversal: pa.Table) -> DataFrame:
    """Convert the ``farthest_first_traversal`` of a subset of ``points`` to a DataFrame."""
    centers = points.sparkSession.createDataFrame(
        traversal, extend_schema(points, CENTER_FIELDS)
    )
    return centers.selectExpr("center_rank", "* EXCEPT (center_rank, weight)")


def farthest_first(points: DataFrame, k: int) -> DataFrame:
    """Select up to ``k`` centers at distinct positions, with a radius within 2x of optimal."""
    validate_count("k", k, minimum=1)
    return _traverse_table(points.select("point_id", "x", "y"), k)


def centers_needed(points: DataFrame, divisors: Sequence[int]) -> DataFrame:
    """Count the centers needed to reduce the first center's radius by each ``divisor``.

    Returns the ``target`` radius, the minimum ``n_centers`` that reach it, and their ``radius``.
    The number of centers is not otherwise limited.
    """
    for divisor in divisors:
        validate_count("divisor", divisor, minimum=1)
    centers = _traverse_table(
        points.select("point_id", "x", "y"), math.inf, max(divisors)
    )
    targets = with_sql_columns(
        explode_values(centers, "divisor", divisors),
        target="max(radius) OVER (PARTITION BY divisor) / divisor",
    )
    within_target = targets.filter("radius <= target")
    return aggregate(
        within_target,
        ["divisor", "target"],
        n_centers="min(center_rank)",
        radius="max(radius)",
    )


def extend_centers(points: DataFrame, centers: DataFrame, k: int) -> DataFrame:
    """Select up to ``k`` additional centers for an existing set, or none if that set is empty."""
    validate_count("k", k, minimum=1)
    assigned = nearest_center(points.select("point_id", "x", "y"), centers)
    return _traverse_table(
        materialize(assigned.selectExpr("point_id", "x", "y", "dist AS _gap")), k
    )


def _resolve_group_k(group: pa.Table, k: Setting) -> int:
    return group[k][0].as_py() if is_column_name(k) else k


def _traverse_small_groups(
    points: DataFrame, k: Setting, by: Sequence[str]
) -> DataFrame:
    """Traverse each group within one task.

    Avoids ``applyInArrow``, whose per-group overhead exceeds the cost of a small traversal.
    """

    def traverse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        centers = (
            farthest_first_traversal(group, _resolve_group_k(group, k))
            for group in split_groups(batches, by)
        )
        group_batches = (batch for table in centers for batch in table.to_batches())
        for combined in rebatch(group_batches, BATCH_ROWS):
            yield from combined.to_batches()

    # An explicit partition count stops AQE from coalescing these small, compute-heavy partitions.
    partitioned = points.repartition(
        get_shuffle_partitions(points), *by
    ).sortWithinPartitions(*by)
    return partitioned.mapInArrow(
        traverse_partition, extend_schema(points, CENTER_FIELDS)
    )


def _traverse_sliced_groups(
    sliced: DataFrame, k: Setting, by: list[str], weighted: bool
) -> DataFrame:
    """Propose and verify traversals for all groups at once, skipping those that have converged."""
    keys = [*by, "_slice"]
    columns = sliced.drop("_slice").columns

    def build_proposals(pool: DataFrame) -> DataFrame:
        """Traverse each group's candidate pool and replicate the result to each of its slices."""
        centers = _traverse_small_groups(pool, k, by)
        return with_sql_columns(centers, _slice="explode(sequence(0, _slices - 1))")

    def select_seeds(piece: pa.Table) -> pa.Table:
        slice_index = piece["_slice"][0].as_py()
        n_slices = piece["_slices"][0].as_py()
        return _seed_candidates(piece, slice_index, n_slices, SCOUT_GRID // 2)

    def verify_proposal(piece: pa.Table, proposal: pa.Table) -> pa.Table:
        return challenge(
            piece, proposal, _candidates_per_slice(proposal["_slices"][0].as_py())
        )

    candidate_schema = extend_schema(sliced, NOMINEE_FIELDS)
    seeds = sliced.groupBy(*keys).applyInArrow(select_seeds, candidate_schema)
    pool = materialize(
        _select_top_candidates(seeds, by, SCOUTS_PER_CELL).select(columns)
    )
    active_slices, active_pool = sliced, pool
    while True:
        cogrouped = cogroup(active_slices, build_proposals(active_pool), keys)
        candidates = _select_top_candidates(
            cogrouped.applyInArrow(verify_proposal, candidate_schema),
            by,
            NOMINEES_PER_STEP,
        )
        new_candidates = materialize(candidates.join(pool, [*by, "point_id"], "anti"))
        unconverged = materialize(new_candidates.filter("_wins").select(by).distinct())
        if unconverged.isEmpty():
            break
        pool = pool.union(new_candidates.select(columns))
        active_slices = sliced.join(unconverged, by, "semi")
        active_pool = pool.join(unconverged, by, "semi")
    if not weighted:
        return _traverse_small_groups(pool, k, by).drop("weight")
    final_centers = build_proposals(pool)
    partial_weights = cogroup(sliced, final_centers, keys).applyInArrow(
        weigh, final_centers.schema
    )
    center_aggs = {
        name: f"first({name})" for name in ("point_id", "x", "y", "dist", "radius")
    }
    return aggregate(
        partial_weights, [*by, "center_rank"], **center_aggs, weight="sum(weight)"
    )


def _traverse_large_groups(
    points: DataFrame, k: Setting, by: Sequence[str], weighted: bool
) -> DataFrame:
    """Hash-partition each group into the number of slices in ``_slices``, then traverse it."""
    by, keys = [*by, "_slices"], [*by, "_slices", "_slice"]
    sliced = with_sql_columns(points, _slice="pmod(xxhash64(point_id), _slices)")
    # Cache the points with this partitioning so that every pass can reuse it without a shuffle.
    sliced = sliced.repartition(
        get_shuffle_partitions(points), *keys
    ).sortWithinPartitions(*keys)
    sliced.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with scratch_scope(points.sparkSession) as materialize_result:
            return materialize_result(
                _traverse_sliced_groups(sliced, k, by, weighted).drop("_slices")
            )
    finally:
        sliced.unpersist()


def farthest_first_by(
    points: DataFrame, k: Setting, by: Sequence[str], weighted: bool = True
) -> DataFrame:
    """Run an independent farthest-first traversal for each group.

    If ``weighted``, adds ``weight``, the number of points nearest each center. Groups that fit in
    a task are traversed in a single pass. Larger ones are split into slices, and their weights
    take one extra pass. ``point_id`` may be of any orderable type, such as a struct.
    """
    if not is_column_name(k):
        validate_count("k", k, minimum=1)
    points = points.select(*by, "point_id", "x", "y")
    slice_counts = aggregate(points, by, _slices=f"ceil(4 * count(*) / {TASK_POINTS})")
    large_groups = slice_counts.filter("_slices > 4")
    drop_cols = [] if weighted else ["weight"]
    if is_small(points) or (large_groups := materialize(large_groups)).isEmpty():
        return _traverse_small_groups(points, k, by).drop(*drop_cols)
    joined = salted_join(points, large_groups, by, "left")
    small_group_centers = _traverse_small_groups(
        joined.filter("_slices IS NULL").drop("_slices"), k, by
    )
    large_group_centers = _traverse_large_groups(
        joined.filter("_slices IS NOT NULL"), k, by, weighted
    )
    return small_group_centers.drop(*drop_cols).unionByName(large_group_centers)
