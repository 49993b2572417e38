"""Spatial partitioning of a stream's history, so a micro-batch reads only nearby partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pointscope.functions.geometry import MIN_RADIUS, operand
from pointscope.plans.frames import with_sql_columns

# Zones are squares ZONE_WIDTH radii wide. Zone indices wrap modulo ZONES_PER_AXIS on each axis,
# which bounds the partition count regardless of the data's spatial extent.
ZONE_WIDTH = 512
ZONES_PER_AXIS = 32

# Maximum number of partitions in an IN list. A batch that touches more falls back to a full scan.
MAX_LISTED = 4_096


def _zone_expr(x: str, y: str, radius: float) -> str:
    side = operand(ZONE_WIDTH * max(float(radius), MIN_RADIUS))
    column, row = (
        f"pmod(floor(({c}) / {side} + 0.5D), {ZONES_PER_AXIS})" for c in (x, y)
    )
    return f"int({column} * {ZONES_PER_AXIS} + {row})"


def assign_zones(rows: DataFrame, radius: float) -> DataFrame:
    """Add the ``zone`` partition column, derived from each row's coordinates."""
    return with_sql_columns(rows, zone=_zone_expr("x", "y", radius))


def partition_predicate(rows: DataFrame, column: str, *exprs: str) -> str:
    """Build a SQL pruning predicate matching ``column`` to the integer ``exprs`` of any row."""
    distinct_df = rows.selectExpr(f"explode(array({', '.join(exprs)}))").distinct()
    values = [str(row[0]) for row in distinct_df.limit(MAX_LISTED + 1).collect()]
    return (
        "true"
        if len(values) > MAX_LISTED
        else f"{column} IN ({', '.join(values) or 'NULL'})"
    )


def nearby_zones_predicate(rows: DataFrame, radius: float) -> str:
    """Build a SQL pruning predicate for zones that may hold points within two radii of any row."""
    margin = operand(3 * max(float(radius), MIN_RADIUS))
    corners = (
        _zone_expr(f"x {a} {margin}", f"y {b} {margin}", radius)
        for a in "-+"
        for b in "-+"
    )
    return partition_predicate(rows, "zone", *corners)
