"""Density grids over a live feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pointscope.arguments import validate_count, validate_radius
from pointscope.functions.time import to_micros, micros_between
from pointscope.operators import grid
from pointscope.operators.pairs import prefilter_near_probes
from pointscope.plans.frames import merge_counts, aggregate, with_sql_columns
from pointscope.plans.lineage import materialize, new_scratch_path, write_table
from pointscope.plans.skew import salted_join
from pointscope.sources.merges import merge_aggregates, merge_rows
from pointscope.sources.store import Commit, Store, Table
from pointscope.streaming.runner import deduplicate_readings, start_job
from pointscope.streaming.zones import (
    assign_zones,
    partition_predicate,
    nearby_zones_predicate,
)

LIVE_CELLS = Table(
    "cells",
    "i BIGINT, j BIGINT, size BIGINT, first_seen TIMESTAMP, last_seen TIMESTAMP, zone INT",
    partition_by=("zone",),
)
WINDOW_CELLS = Table(
    "window_cells",
    "start_micros BIGINT, i BIGINT, j BIGINT, size BIGINT, zone INT",
    partition_by=("start_micros", "zone"),
)
WINDOW_COUNTS = Table(
    "window_counts",
    "window_start TIMESTAMP, n_points BIGINT, n_late BIGINT, n_sure BIGINT, n_uncertain BIGINT",
)
NOVELTY_ALERTS = Table(
    "alerts", "reading_id BIGINT, n3 BIGINT, n7 BIGINT, status STRING", appended=True
)


def _cells_as_points(cells: DataFrame) -> DataFrame:
    return with_sql_columns(cells, x="i", y="j")


def _assign_cell_zones(cells: DataFrame) -> DataFrame:
    return assign_zones(_cells_as_points(cells), 3).drop("x", "y")


def _filter_nearby_cells(
    stored_cells: DataFrame, probe_cells: DataFrame, radius: int
) -> DataFrame:
    """Return a superset of the stored cells within ``radius`` (at most 6) of any probe cell."""
    probes = _cells_as_points(probe_cells)
    nearby = prefilter_near_probes(
        _cells_as_points(stored_cells.filter(nearby_zones_predicate(probes, 3))),
        probes,
        radius,
    )
    return nearby.drop("x", "y", "zone")


def start_cell_counts(
    feed: DataFrame, d: float, store: Store, every: str | None = None
) -> StreamingQuery:
    """Count readings per cell, including arbitrarily late data; see ``read_live_cells``."""
    cells = aggregate(
        grid.assign_cells(deduplicate_readings(feed, "observed_at"), d),
        ["i", "j"],
        size="count(*)",
        first_seen="min(observed_at)",
        last_seen="max(observed_at)",
    )

    def process_batch(updated_cells: DataFrame, commit: Commit) -> None:
        merge_rows(commit, LIVE_CELLS, _assign_cell_zones(updated_cells), ["i", "j"])

    return start_job(cells, store, process_batch, every, output_mode="update")


def read_live_cells(store: Store) -> DataFrame:
    """Read ``i, j, size, first_seen, last_seen`` for each non-empty cell."""
    return store.read(LIVE_CELLS).drop("zone")


def start_window_counts(
    feed: DataFrame,
    d: float,
    m: int,
    store: Store,
    length: timedelta,
    slide: timedelta,
    lateness: timedelta,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain grid outlier counts per sliding window of ``observed_at`` in ``WINDOW_COUNTS``.

    A reading that arrived more than ``lateness`` after it was observed only counts in ``n_late``.
    Using the reading's own timestamps instead of a watermark makes the result independent of
    micro-batch boundaries, and allows results to be emitted for open windows too.

    Totals are updated incrementally: each micro-batch computes deltas by classifying only the
    cells within three cells of an updated cell, before and after the update.
    """
    validate_radius("d", d)
    validate_count("m", m)
    window = F.window(
        "observed_at",
        *(f"{to_micros(duration)} microseconds" for duration in (length, slide)),
    )
    is_late = f"{micros_between('observed_at', 'arrived_at')} > {to_micros(lateness)}"
    keys = ["start_micros"]
    count_cols = ["n_points", "n_late", "n_sure", "n_uncertain"]

    def process_batch(readings: DataFrame, commit: Commit) -> None:
        windowed = readings.withColumn("start_micros", F.unix_micros(window["start"]))
        agg_exprs = {
            "size": f"count_if(NOT {is_late})",
            "n_late": f"count_if({is_late})",
        }
        batch_counts = materialize(
            aggregate(grid.assign_cells(windowed, d), [*keys, "i", "j"], **agg_exprs)
        )
        increments = batch_counts.filter("size > 0").drop("n_late")
        stored_cells = store.read(WINDOW_CELLS).filter(
            partition_predicate(increments, "start_micros", "start_micros")
        )
        deltas = grid.compute_count_deltas(
            _filter_nearby_cells(stored_cells, increments, 6), increments, m, keys
        )
        deltas = merge_counts(
            [deltas, batch_counts.select(*keys, "n_late")], keys, *count_cols
        )
        window_deltas = deltas.selectExpr(
            "timestamp_micros(start_micros) AS window_start", *count_cols
        )
        merge_aggregates(
            commit, WINDOW_COUNTS, window_deltas, **dict.fromkeys(count_cols, "sum")
        )
        merge_aggregates(
            commit, WINDOW_CELLS, _assign_cell_zones(increments), size="sum"
        )

    deduplicated = deduplicate_readings(
        feed.filter("observed_at IS NOT NULL"), "observed_at", "arrived_at"
    )
    return start_job(deduplicated, store, process_batch, every)


def start_novelty_alerts(
    feed: DataFrame,
    points: DataFrame,
    d: float,
    m: int,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Append readings that may be outliers among the stored ``points`` to ``NOVELTY_ALERTS``.

    Neighbor counts include the reading itself but no other readings. The grid of ``points`` is
    built once, at startup.
    """
    status_expr = grid.cell_status_sql(m)
    cells = _assign_cell_zones(grid.cell_counts(points, d))
    stored_cells = write_table(
        cells, new_scratch_path(store.spark), store.spark, ["zone"]
    )

    def process_batch(readings: DataFrame, commit: Commit) -> None:
        batch_cells = readings.select("i", "j").distinct()
        neighborhoods = grid.cell_neighborhoods(
            _filter_nearby_cells(stored_cells, batch_cells, 3), centers=batch_cells
        )
        neighbor_counts = salted_join(
            readings, neighborhoods, ["i", "j"], "left"
        ).selectExpr(
            "reading_id", "coalesce(n3, 0) + 1 AS n3", "coalesce(n7, 0) + 1 AS n7"
        )
        commit.add(
            NOVELTY_ALERTS,
            with_sql_columns(neighbor_counts, status=status_expr).filter(f"n3 <= {m}"),
        )

    with_cells = grid.assign_cells(deduplicate_readings(feed), d).drop("x", "y")
    return start_job(with_cells, store, process_batch, every)
