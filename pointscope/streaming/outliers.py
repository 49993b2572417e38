"""Exact streaming outlier detection that handles out-of-order readings.

Both jobs append readings to a history table and maintain a table of outlier flags. New readings
can only increase neighbor counts, so each micro-batch evaluates just two small sets against the
history: new readings that their clique cell does not already prove to be inliers, and flagged
readings with a neighbor in the batch. The history is stored in tables rather than per-key state,
so skewed data is spread across tasks as in any batch join. The tables are partitioned, and each
micro-batch reads only the zones and periods near its own readings.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pointscope.arguments import validate_count, validate_radius
from pointscope.functions.time import to_micros, micros_between, period_number
from pointscope.operators.outliers import CLIQUE_COLUMNS, assign_cliques
from pointscope.operators.pairs import prefilter_near_probes, join_within_radius
from pointscope.plans.frames import aggregate, with_sql_columns
from pointscope.plans.lineage import materialize
from pointscope.plans.skew import top_n_per_group
from pointscope.sources.merges import merge_rows
from pointscope.sources.store import Commit, Store, Table
from pointscope.streaming.runner import deduplicate_readings, start_job
from pointscope.streaming.zones import (
    assign_zones,
    partition_predicate,
    nearby_zones_predicate,
)

_READING_SCHEMA = "reading_id BIGINT, x DOUBLE, y DOUBLE, zone INT"

ARRIVALS = Table(
    "arrivals", f"{_READING_SCHEMA}, arrived_at TIMESTAMP", ("zone",), appended=True
)
ALERTS = Table(
    "alerts", f"{ARRIVALS.schema}, cleared_at TIMESTAMP", ARRIVALS.partition_by
)

# The period length equals the look-back, so neighbors are in the same or the previous period.
OBSERVATIONS = Table(
    "observations",
    f"{_READING_SCHEMA}, observed_at TIMESTAMP, period BIGINT",
    partition_by=("period", "zone"),
    appended=True,
)
FLAGS = Table(
    "flags", f"{OBSERVATIONS.schema}, neighbors BIGINT", OBSERVATIONS.partition_by
)


def _get_outlier_candidates(
    new_candidates: DataFrame, affected_flags: DataFrame, columns: list[str]
) -> DataFrame:
    """Return the readings to evaluate; ``_stored`` marks those with an existing flag to update."""
    existing = with_sql_columns(
        affected_flags.select(columns).distinct(), _stored="true"
    )
    return materialize(
        with_sql_columns(new_candidates.select(columns), _stored="false").union(
            existing
        )
    )


def _merge_flags(
    commit: Commit, table: Table, evaluated: DataFrame, flag_condition: str
) -> None:
    updates = with_sql_columns(evaluated, flagged=flag_condition).filter(
        "flagged OR _stored"
    )
    merge_rows(commit, table, updates, ["reading_id"], keep="flagged")


def start_live_outliers(
    feed: DataFrame, d: float, m: int, store: Store, every: str | None = None
) -> StreamingQuery:
    """Alert on each reading that is an outlier when it arrives; see ``read_alerts``."""
    validate_radius("d", d)
    validate_count("m", m)

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        # Only the first m + 1 readings at a position can raise or clear an alert.
        order_by = "arrived_at, reading_id"
        pruned = top_n_per_group(batch, ["x", "y"], order_by, m + 1, "_place").drop(
            "_place"
        )
        readings = commit.add(ARRIVALS, assign_zones(pruned, d))
        zone_filter = nearby_zones_predicate(readings, d)
        new_candidates = top_n_per_group(
            assign_cliques(readings, d), CLIQUE_COLUMNS, order_by, m, "_place"
        )
        alert_pairs = join_within_radius(
            store.read(ALERTS).filter(zone_filter), readings, d
        )
        affected_alerts = alert_pairs.filter(
            "cleared_at IS NULL OR other_arrived_at < cleared_at"
        )
        candidates = _get_outlier_candidates(
            new_candidates, affected_alerts, readings.columns
        )

        history = prefilter_near_probes(
            store.read(ARRIVALS).filter(zone_filter), candidates, d
        )
        pairs = join_within_radius(candidates, history.unionByName(readings), d)
        earliest_neighbors = top_n_per_group(
            pairs, ["reading_id"], "other_arrived_at", m + 1, "_place"
        )
        cleared_at_expr = f"max(other_arrived_at) FILTER (WHERE _place = {m + 1})"
        evaluated = aggregate(
            earliest_neighbors, candidates.columns, cleared_at=cleared_at_expr
        )
        _merge_flags(
            commit, ALERTS, evaluated, "cleared_at IS NULL OR cleared_at > arrived_at"
        )

    return start_job(
        deduplicate_readings(feed, "arrived_at"), store, process_batch, every
    )


def read_alerts(store: Store) -> DataFrame:
    """Read the alerts as ``reading_id, raised_at, cleared_at``.

    ``raised_at`` is the reading's arrival time, and ``cleared_at`` is the arrival time of the
    neighbor that made it an inlier. Uncleared alerts are the exact outliers of the feed so far.
    """
    return store.read(ALERTS).selectExpr(
        "reading_id", "arrived_at AS raised_at", "cleared_at"
    )


def start_sliding_outliers(
    feed: DataFrame,
    d: float,
    m: int,
    store: Store,
    look_back: timedelta,
    every: str | None = None,
) -> StreamingQuery:
    """Flag readings that are outliers in their trailing ``look_back`` window; see ``read_flags``."""
    validate_radius("d", d)
    validate_count("m", m)
    age_expr = micros_between("other_observed_at", "observed_at")

    def join_within_window(probes: DataFrame, targets: DataFrame) -> DataFrame:
        exploded_probes = with_sql_columns(
            probes, _period="explode(array(period - 1, period))"
        )
        targets = targets.selectExpr("x", "y", "observed_at", "period AS _period")
        pairs = join_within_radius(exploded_probes, targets, d, ["_period"])
        return pairs.filter(f"{age_expr} BETWEEN 0 AND {to_micros(look_back)}")

    def process_batch(readings: DataFrame, commit: Commit) -> None:
        if readings.isEmpty():
            return
        commit.add(OBSERVATIONS, readings)
        period_filter = partition_predicate(
            readings, "period", "period - 1", "period", "period + 1"
        )
        partition_filter = f"{period_filter} AND {nearby_zones_predicate(readings, d)}"
        cliques = assign_cliques(readings, d)
        order_by = "observed_at, reading_id"
        new_candidates = top_n_per_group(
            cliques, ["period", *CLIQUE_COLUMNS], order_by, m, "_place"
        )
        affected_flags = join_within_window(
            store.read(FLAGS).filter(partition_filter), readings
        )
        candidates = _get_outlier_candidates(
            new_candidates, affected_flags, readings.columns
        )

        history = prefilter_near_probes(
            store.read(OBSERVATIONS).filter(partition_filter), candidates, d
        )
        pairs = join_within_window(candidates, history.unionByName(readings))
        evaluated = aggregate(pairs, candidates.columns, neighbors="count(*)")
        _merge_flags(commit, FLAGS, evaluated, f"neighbors <= {m}")

    deduplicated = deduplicate_readings(
        feed.filter("observed_at IS NOT NULL"), "observed_at"
    )
    with_periods = with_sql_columns(
        deduplicated, period=period_number("observed_at", look_back)
    )
    return start_job(assign_zones(with_periods, d), store, process_batch, every)


def read_flags(store: Store) -> DataFrame:
    """Read the flagged readings as ``reading_id, observed_at, neighbors``."""
    return store.read(FLAGS).select("reading_id", "observed_at", "neighbors")
