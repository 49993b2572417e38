"""Streaming load metrics for fixed centers, and single-pass k-center clustering."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pointscope.arguments import validate_count
from pointscope.functions.geometry import operand
from pointscope.functions.time import period_start, utc_date
from pointscope.operators.centers import nearest_center
from pointscope.operators.points import filter_valid_points
from pointscope.operators.traversal import farthest_first
from pointscope.plans.frames import aggregate, with_sql_columns
from pointscope.sources.merges import merge_aggregates
from pointscope.sources.store import Commit, Store, Table
from pointscope.streaming.runner import deduplicate_readings, start_job

CENTER_LOAD = Table(
    "center_load",
    "hour_start TIMESTAMP, center_rank INT, n_readings BIGINT, radius DOUBLE, day DATE",
    partition_by=("day",),
)
SKETCH = Table("sketch", "point_id BIGINT, x DOUBLE, y DOUBLE")
LIVE_CENTERS = Table(
    "centers", "center_rank INT, reading_id BIGINT, x DOUBLE, y DOUBLE"
)

# Maximum sketch cell width as a fraction of the center spacing. The spacing can later shrink by
# at most slightly more than half, so a cell's diagonal stays under a quarter of the spacing.
SKETCH_CELL_RATIO = 1 / 16


def start_center_load(
    feed: DataFrame, centers: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Aggregate each center's reading count and radius per UTC hour; see ``read_center_load``."""

    def process_batch(readings: DataFrame, commit: Commit) -> None:
        assigned = with_sql_columns(
            nearest_center(readings, centers), day=utc_date("hour_start")
        )
        keys = ["day", "hour_start", "center_rank"]
        partial_aggs = aggregate(
            assigned, keys, n_readings="count(*)", radius="max(dist)"
        )
        merge_aggregates(
            commit, CENTER_LOAD, partial_aggs, n_readings="sum", radius="max"
        )

    deduplicated = deduplicate_readings(
        feed.filter("observed_at IS NOT NULL"), "observed_at"
    )
    hour = period_start("observed_at", timedelta(hours=1))
    return start_job(
        deduplicated.selectExpr("x", "y", f"{hour} AS hour_start"),
        store,
        process_batch,
        every,
    )


def read_center_load(store: Store) -> DataFrame:
    """Read ``hour_start, center_rank, n_readings, radius`` per center and hour with readings."""
    return store.read(CENTER_LOAD).drop("day")


def _downsample_points(points: DataFrame, spacing: float | None) -> DataFrame:
    """Keep one point per sketch cell, or per distinct position if ``spacing`` is None.

    Cell sizes are powers of two, so the grids of all batches nest and errors do not accumulate.
    """
    if spacing is None:
        cells = with_sql_columns(points, _i="x", _j="y")
    else:
        cell_size = operand(
            2.0 ** math.floor(math.log2(min(spacing, 1e12) * SKETCH_CELL_RATIO))
        )
        # Compute floor() as a double to avoid integer overflow on very fine grids.
        floor_sql = "rint({0}) - IF(rint({0}) > {0}, 1, 0)"
        cells = with_sql_columns(
            points,
            _i=floor_sql.format(f"x / {cell_size}"),
            _j=floor_sql.format(f"y / {cell_size}"),
        )
    agg_exprs = {c: f"min_by({c}, point_id)" for c in ("point_id", "x", "y")}
    return aggregate(cells, ["_i", "_j"], **agg_exprs).drop("_i", "_j")


def start_kcenter(
    feed: DataFrame, k: int, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``k`` readings in ``LIVE_CENTERS`` with a covering radius within 2.5x of optimal.

    A reading's distance to its nearest center is at most 1.25 times the *spacing*, the minimum
    distance between two centers. The only state is ``SKETCH``, which holds one reading per cell of
    a grid scaled to the spacing. Every sketch point lies within that spacing of a center, so the
    state size depends only on ``k``.
    """
    validate_count("k", k, minimum=1)

    def process_batch(readings: DataFrame, commit: Commit) -> None:
        candidates = store.read(SKETCH).union(readings)
        centers = farthest_first(candidates, k)
        kth_center = centers.filter(f"center_rank = {k}").first()
        commit.replace(
            SKETCH,
            _downsample_points(candidates, kth_center.dist if kth_center else None),
        )
        live_centers = centers.selectExpr(
            "center_rank", "point_id AS reading_id", "x", "y"
        )
        commit.replace(LIVE_CENTERS, live_centers)

    points = filter_valid_points(feed).selectExpr("reading_id AS point_id", "x", "y")
    return start_job(points, store, process_batch, every)
