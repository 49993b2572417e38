"""Convert events to points, with time on one axis and a measured value on the other."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pointscope.functions.geometry import is_valid_position
from pointscope.operators.points import as_points
from pointscope.plans.frames import aggregate, with_sql_columns
from pointscope.plans.lineage import materialize
from pointscope.plans.skew import salted_join

# Both timestamps are TIMESTAMP_NTZ, so the result is independent of the session time zone.
MICROS_SINCE_ORIGIN = (
    "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '2024-01-01 00:00:00', ts)"
)


def event_points(events: DataFrame, strict: bool = False) -> DataFrame:
    """Return ``event_id``, hours since the start of 2024 as ``x``, and the value as ``y``."""
    with_hours = with_sql_columns(
        events, hours=f"double({MICROS_SINCE_ORIGIN}) / 3600000000D"
    )
    return as_points(with_hours, "hours", "value", ["event_id"], strict)


def scaled_event_points(events: DataFrame) -> DataFrame:
    """Return ``event_id, event_type, x, y``, with both axes min-max scaled to [0, 1] per type.

    Also adds ``type_key``, a non-null grouping key, so events with a null type form their own group.
    """
    valid_events = events.filter(
        f"ts IS NOT NULL AND {is_valid_position('0D', 'value')}"
    )
    type_key = "coalesce('=' || event_type, '')"
    unscaled = with_sql_columns(
        valid_events, type_key=type_key, x=MICROS_SINCE_ORIGIN, y="value"
    )
    ranges = aggregate(
        unscaled,
        ["type_key"],
        x0="min(x)",
        y0="min(y)",
        dx="max(x) - min(x)",
        dy="max(y) - min(y)",
    )
    return salted_join(unscaled, materialize(ranges), ["type_key"]).selectExpr(
        "event_id",
        "event_type",
        "type_key",
        *(f"IF(d{c} = 0, 0D, double({c} - {c}0) / double(d{c})) AS {c}" for c in "xy"),
    )
