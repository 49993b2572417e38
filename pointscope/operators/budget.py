"""k-center with outliers: jointly select the centers and a bounded number of points to discard.

The greedy cover of Charikar et al. (2001) selects, ``k`` times, the disc with the most uncovered
weight, and then marks an expanded disc as covered. It requires a guess of the radius. Here all
guesses are evaluated in parallel, each on its own grid within one DataFrame: disc weights come
from a join of neighboring cells, and each center is selected by an aggregation. The best covers
are then refined by recentering. Only centers and small histograms are collected to the driver, so
the outlier budget can be arbitrarily large.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pointscope.arguments import validate_count
from pointscope.functions.geometry import COARSEST_OCTAVE, FINEST_OCTAVE, distance
from pointscope.kernels.batches import get_coordinates, rebatch, append_columns
from pointscope.kernels.geometry import find_nearest_centers
from pointscope.operators.centers import nearest_center
from pointscope.operators.grid import aggregate_blocks
from pointscope.operators.kcenter import with_radius
from pointscope.operators.refinement import compute_circle_centers
from pointscope.operators.traversal import extend_centers
from pointscope.plans.frames import (
    aggregate,
    with_sql_columns,
    explode_values,
    extend_schema,
    union_all,
)
from pointscope.plans.lineage import materialize, scratch_scope
from pointscope.plans.ranking import add_global_row_number
from pointscope.plans.sizing import repartition_small_input

# Summary cells per center. This limits the cell width to about an eighth of the optimal radius.
CELLS_PER_CENTER = 1_024

# Guess ``g`` is the radius ``2 ** (g / GUESSES_PER_OCTAVE)``, which spans ``REACH`` of its cells.
GUESSES_PER_OCTAVE, REACH = 4, 4

# A multiplier of 3 gives the constant-factor approximation. Smaller multipliers have no guarantee
# but usually perform better.
RADIUS_MULTIPLIERS = (1, 2, 3)

# Radii are quantized to this many steps per octave for comparison, a resolution of 0.14%.
STEPS_PER_OCTAVE = 512

# Number of covers to refine, and the maximum number of recentering iterations. Refinement of a
# cover stops early once its radius no longer improves.
FINALISTS, MAX_MOVES = 12, 12

# Prevents floating-point error from excluding a point that lies exactly on the radius.
_ROUNDING_MARGIN = 1.000001

_SUMMARY_CELL = {"_i": "floor(x / pow(2, _octave))", "_j": "floor(y / pow(2, _octave))"}
_MIN_ID_POINT_AGGS = {
    name: f"min_by({name}, point_id)" for name in ("point_id", "x", "y")
}
_CENTERS_SCHEMA = "center_rank INT, point_id BIGINT, x DOUBLE, y DOUBLE"


class _Cover(NamedTuple):
    """A set of centers and the radius at which they cover all weight except the outlier budget."""

    radius: float
    picks: list[Row]


def _to_coordinate_array(centers: Sequence[Row]) -> np.ndarray:
    return np.array([(row.x, row.y) for row in centers]).T


def _create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    columns = [list(column) for column in zip(*rows)]
    return spark.createDataFrame(
        pa.table(columns, StructType.fromDDL(schema).names), schema
    )


def _to_centers_df(spark: SparkSession, centers: Sequence[Row]) -> DataFrame:
    ranked = [(rank, row.point_id, row.x, row.y) for rank, row in enumerate(centers, 1)]
    return (
        _create_local_df(spark, ranked, _CENTERS_SCHEMA)
        if ranked
        else spark.createDataFrame([], _CENTERS_SCHEMA)
    )


def _build_grid_summary(
    points: DataFrame, k: int, budget: int
) -> tuple[DataFrame, range]:
    """Return one weighted point per grid cell, and the range of radius guesses.

    Uses the finest grid whose number of occupied cells is within the size limit.
    """
    octaves = range(FINEST_OCTAVE, COARSEST_OCTAVE + 1)
    cells = explode_values(
        repartition_small_input(points.select("x", "y")), "_octave", octaves
    )
    cell_count_sql = "approx_count_distinct(xxhash64(_i, _j))"
    n_cells = dict(
        aggregate(
            with_sql_columns(cells, **_SUMMARY_CELL), ["_octave"], n=cell_count_sql
        ).collect()
    )
    max_cells = (
        budget + k * CELLS_PER_CENTER + budget // 4
    )  # the last term allows for approximate count error
    finest = min((octave for octave, n in n_cells.items() if n <= max_cells), default=0)
    coarsest = max(
        [finest, *(octave + 2 for octave, n in n_cells.items() if n > min(k, 4))]
    )

    cells = with_sql_columns(
        with_sql_columns(points, _octave=str(finest)), **_SUMMARY_CELL
    )
    summary = aggregate(
        cells, list(_SUMMARY_CELL), weight="count(*)", **_MIN_ID_POINT_AGGS
    )
    guesses = range(GUESSES_PER_OCTAVE * finest, GUESSES_PER_OCTAVE * coarsest + 1)
    return materialize(summary.drop(*_SUMMARY_CELL)), guesses


def _within_radius_sql(di: str, dj: str, cell_radius: int | str) -> str:
    return f"(pow({di}, 2) + pow({dj}, 2) <= pow({cell_radius}, 2))"


def _compute_disc_gains(
    summary: DataFrame, guesses: range, k: int, budget: int
) -> tuple[DataFrame, list]:
    """Prune guesses that are too small; return cells with their disc ``gain``, and the viable guesses."""
    side_sql = f"(pow(2, guess / {GUESSES_PER_OCTAVE}) / {REACH})"
    binned = explode_values(repartition_small_input(summary), "guess", guesses)
    binned = with_sql_columns(
        binned, i=f"floor(x / {side_sql})", j=f"floor(y / {side_sql})"
    )
    cells = aggregate(
        binned, ["guess", "i", "j"], weight="sum(weight)", **_MIN_ID_POINT_AGGS
    )
    cells = materialize(cells)

    # A guess is too small if, after spending the budget on the lightest cells, more cells remain
    # than k discs can intersect.
    histogram = aggregate(
        with_sql_columns(cells, bits="length(bin(weight))"),
        ["guess", "bits"],
        n="count(*)",
    )
    remaining_budget = defaultdict(lambda: budget)
    n_remaining = defaultdict(int)
    for guess, bits, n in sorted(histogram.collect()):
        n_dropped = min(n, remaining_budget[guess] >> bits - 1)
        remaining_budget[guess] -= n_dropped << bits - 1
        n_remaining[guess] += n - n_dropped
    too_small = [
        guess for guess in guesses[:-1] if n_remaining[guess] > k * (2 * REACH + 1) ** 2
    ]
    viable = [guess for guess in guesses if guess > max(too_small, default=-math.inf)]

    cells = cells.filter(f"guess >= {viable[0]}")
    gain_sql = f"sum(IF({_within_radius_sql('i - other_i', 'j - other_j', REACH)}, other_weight, 0))"
    neighbors = cells.select("guess", "i", "j", "weight")
    return (
        materialize(
            aggregate_blocks(cells, neighbors, REACH, ["guess"], gain=gain_sql)
        ),
        viable,
    )


def _select_next_centers(
    cells: DataFrame, centers_by_trial: dict[tuple[int, int], list[Row]]
) -> list[Row]:
    """For each ``(guess, stretch)`` trial, return the center (``pick``) with the most uncovered weight."""
    rows = [
        (*trial, [c.i for c in centers], [c.j for c in centers])
        for trial, centers in centers_by_trial.items()
    ]
    schema = "guess INT, stretch INT, picked_i ARRAY<BIGINT>, picked_j ARRAY<BIGINT>"
    trial_cells = cells.join(
        F.broadcast(_create_local_df(cells.sparkSession, rows, schema)), "guess"
    )

    def is_covered_sql(cell_radius: int | str) -> str:
        is_near = _within_radius_sql("i - p.picked_i", "j - p.picked_j", cell_radius)
        return f"exists(arrays_zip(picked_i, picked_j), p -> {is_near})"

    trial_keys = ["guess", "stretch"]
    offsets = f"explode(sequence({-REACH}, {REACH}))"
    covered = trial_cells.filter(is_covered_sql(f"stretch * {REACH}")).select(
        *trial_keys, "i", "j", "weight"
    )
    neighbors = with_sql_columns(
        with_sql_columns(covered, di=offsets), dj=offsets
    ).filter(_within_radius_sql("di", "dj", REACH))
    neighbors = with_sql_columns(neighbors, i="i + di", j="j + dj")
    covered_weights = aggregate(neighbors, [*trial_keys, "i", "j"], lost="sum(weight)")
    candidates = trial_cells.drop("picked_i", "picked_j").join(
        covered_weights, [*trial_keys, "i", "j"], "left"
    )
    candidates = with_sql_columns(candidates, gain="gain - coalesce(lost, 0)").filter(
        "gain > 0"
    )
    best_candidate_sql = "max_by(struct(i, j, point_id, x, y), struct(gain, ~point_id))"
    return aggregate(candidates, trial_keys, pick=best_candidate_sql).collect()


def _build_greedy_covers(
    cells: DataFrame, guesses: Sequence[int], k: int
) -> list[list[Row]]:
    """Select up to ``k`` centers per guess and radius multiplier, running one job per round."""
    centers_by_trial = {
        (guess, multiplier): []
        for guess in guesses
        for multiplier in RADIUS_MULTIPLIERS
    }
    for n_selected in range(k):
        if not (
            active := {
                trial: centers
                for trial, centers in centers_by_trial.items()
                if len(centers) == n_selected
            }
        ):
            break
        for guess, multiplier, center in _select_next_centers(cells, active):
            centers_by_trial[guess, multiplier].append(center)
    return [centers for centers in centers_by_trial.values() if centers]


def _compute_trimmed_max_steps(steps: DataFrame, budget: int) -> dict[int, float]:
    """Return the maximum ``step`` per ``cover`` after trimming the farthest ``budget`` weight."""
    totals = aggregate(steps, ["cover", "step"], weight="sum(weight)")
    totals = with_sql_columns(
        totals, beyond="sum(weight) OVER (PARTITION BY cover ORDER BY step DESC)"
    )
    max_steps = aggregate(
        totals.filter(f"beyond > {budget}"), ["cover"], step="max(step)"
    )
    return defaultdict(lambda: -math.inf, max_steps.collect())


def _compute_cover_radii(
    summary: DataFrame, center_sets: Sequence[list[Row]], budget: int
) -> list[_Cover]:
    """Return a ``_Cover`` for each center set, with its radius rounded up to the next step."""
    center_coords = [_to_coordinate_array(centers) for centers in center_sets]

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, 100_000):
            for cover_id, centers in enumerate(center_coords):
                _, dist = find_nearest_centers(*get_coordinates(batch), *centers)
                step = np.ceil(STEPS_PER_OCTAVE * np.log2(dist[dist > 0]))
                step, index = np.unique(step, return_inverse=True)
                weight = np.bincount(
                    index, batch["weight"].to_numpy()[dist > 0]
                ).astype(np.int64)
                columns = np.full(len(step), cover_id), step, weight
                yield pa.record_batch(list(columns), ["cover", "step", "weight"])

    steps = summary.mapInArrow(
        build_histograms, "cover BIGINT, step DOUBLE, weight BIGINT"
    )
    max_steps = _compute_trimmed_max_steps(steps, budget)
    return [
        _Cover(2 ** (max_steps[n] / STEPS_PER_OCTAVE), centers)
        for n, centers in enumerate(center_sets)
    ]


def _add_remaining_centers(summary: DataFrame, cover: _Cover, k: int) -> list[Row]:
    """Extend a cover to at most ``k`` centers, choosing among the points within its radius."""
    centers = _to_centers_df(summary.sparkSession, cover.picks)
    inliers = nearest_center(summary, centers).filter(
        F.col("dist") <= cover.radius * _ROUNDING_MARGIN
    )
    extra_centers = extend_centers(materialize(inliers), centers, k - len(cover.picks))
    return cover.picks + extra_centers.orderBy("center_rank").collect()


def _recenter(summary: DataFrame, covers: Sequence[_Cover], k: int) -> list[list[Row]]:
    """Move each center to the inlier nearest its cluster's circle center, for all covers at once."""
    discs = [
        (_to_coordinate_array(cover.picks), cover.radius * _ROUNDING_MARGIN)
        for cover in covers
    ]

    def assign_inliers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, 100_000):
            for cover_id, (centers, radius) in enumerate(discs):
                center_index, dist = find_nearest_centers(
                    *get_coordinates(batch), *centers
                )
                assigned = append_columns(
                    batch, center_rank=(cover_id * k + center_index).astype(np.int32)
                )
                yield from assigned.filter(dist <= radius).to_batches()

    members = summary.mapInArrow(
        assign_inliers, extend_schema(summary, "center_rank INT")
    )
    members = members.join(
        F.broadcast(materialize(compute_circle_centers(members))), "center_rank"
    )
    nearest_member_sql = (
        f"min_by(struct(point_id, x, y), struct({distance()}, point_id))"
    )
    new_center_sets = [[] for _ in covers]
    for rank, center in sorted(
        aggregate(members, ["center_rank"], pick=nearest_member_sql).collect()
    ):
        new_center_sets[rank // k].append(center)
    return new_center_sets


def _choose_centers(points: DataFrame, k: int, budget: int) -> list[Row]:
    summary, guesses = _build_grid_summary(points, k, budget)
    if not (
        center_sets := _build_greedy_covers(
            *_compute_disc_gains(summary, guesses, k, budget), k
        )
    ):
        return []
    summary = repartition_small_input(summary, reused=True)
    best, *others = sorted(_compute_cover_radii(summary, center_sets, budget))
    if len(best.picks) < k:
        (best,) = _compute_cover_radii(
            summary, [_add_remaining_centers(summary, best, k)], budget
        )
    active = [best, *(cover for cover in others if len(cover.picks) == k)][:FINALISTS]
    for _ in range(MAX_MOVES):
        recentered = _compute_cover_radii(
            summary, _recenter(summary, active, k), budget
        )
        if not (
            active := [
                new for new, old in zip(recentered, active) if new.radius < old.radius
            ]
        ):
            break
        best = min(best, *active)
    centers = best.picks
    if len(centers) < k:
        extra_centers = extend_centers(
            summary, _to_centers_df(points.sparkSession, centers), k - len(centers)
        )
        centers += extra_centers.orderBy("center_rank").collect()
    return centers


def kcenter_with_budget(points: DataFrame, k: int, budget: int) -> DataFrame:
    """Choose ``k`` centers and discard at most ``budget`` points to approximately minimize the radius.

    The input is summarized as weighted grid cells, using the finest grid with roughly one cell per
    discarded point plus ``CELLS_PER_CENTER`` per center. The result depends only on the points,
    ``k`` and ``budget``. Each row has a ``role`` ('center' or 'discarded'), ``item_rank, point_id,
    x, y``, the ``dist`` to the nearest center, and the ``radius`` that covers all retained points.
    """
    validate_count("k", k, minimum=1)
    validate_count("budget", budget)
    points = points.select("point_id", "x", "y")
    with scratch_scope(points.sparkSession) as retain:
        centers = _to_centers_df(
            points.sparkSession, _choose_centers(points, k, budget)
        )
        assigned = (
            nearest_center(points, centers).filter("dist > 0").drop("center_rank")
        )
        # Find the distance cutoff from a histogram so that only the farthest points need ranking.
        assigned = with_sql_columns(
            assigned, step=f"ceil({STEPS_PER_OCTAVE} * log2(dist))"
        )
        cutoff_step = _compute_trimmed_max_steps(
            with_sql_columns(assigned, cover="0", weight="1"), budget
        )[0]
        candidates = materialize(
            assigned.filter(F.col("step") >= cutoff_step).drop("step")
        )
        ranked = add_global_row_number(
            candidates, [F.desc("dist"), "point_id"], "item_rank"
        )
        farthest_inlier = ranked.filter(f"item_rank = {budget + 1}").first()
        radius = farthest_inlier.dist if farthest_inlier else 0.0
        discarded = retain(ranked.filter(F.col("dist") > radius))
    result_dfs = [
        with_sql_columns(centers, role="'center'", item_rank="center_rank", dist="0D"),
        with_sql_columns(discarded, role="'discarded'"),
    ]
    columns = "role", "item_rank", "point_id", "x", "y", "dist", "radius"
    return with_radius(union_all(result_dfs), radius).select(*columns)
