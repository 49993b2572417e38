"""Spark SQL expression builders for 2-D geometry.

A one-bit rounding difference can move a point to another cell or break a distance tie, so each
formula is defined once here, and ``kernels.geometry`` uses the same order of operations.
"""

from __future__ import annotations

import math
from numbers import Integral

from pointscope.arguments import Setting, validate_radius, is_column_name

COORDINATE_LIMIT = 1e9

# Doubles near the coordinate limit are 1.2e-7 apart, so finer grids cannot separate points.
MIN_RADIUS = 1e-6

# Base-2 exponents covering all useful lengths, from about MIN_RADIUS to beyond the coordinate span.
FINEST_OCTAVE, COARSEST_OCTAVE = -20, 31

# Upper bound on how much rounding error in ``x / side`` can widen a cell, summed over both edges.
CELL_ROUNDING = 2.5e-7

# Just under 1 / sqrt(2), the side of a square with a diagonal of 1.
CLIQUE_SIDE_RATIO = 0.707


def operand(setting: Setting) -> str:
    """Render a setting as SQL: a quoted column name or a full-precision numeric literal."""
    if is_column_name(setting):
        return f"`{setting}`"
    return str(setting) if isinstance(setting, Integral) else f"{float(setting)!r}D"


def is_valid_position(x: str = "x", y: str = "y") -> str:
    """Return a predicate that both coordinates are in range (false for NaN, null for null)."""
    limit = operand(COORDINATE_LIMIT)
    return (
        f"({x} >= -{limit} AND {x} <= {limit} AND {y} >= -{limit} AND {y} <= {limit})"
    )


def length(dx: str, dy: str) -> str:
    """Return SQL for the Euclidean length of a vector."""
    return f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))"


def distance(
    x1: str = "x", y1: str = "y", x2: str = "other_x", y2: str = "other_y"
) -> str:
    """Return SQL for the Euclidean distance between two points."""
    return length(f"{x1} - {x2}", f"{y1} - {y2}")


# Bounding box aggregates, and the minimum and maximum distance from (x, y) to the box. Rounding is
# monotonic, so these are exact bounds on the computed distance to every point in the box.
BOX_AGGREGATES = {
    "min_x": "min(x)",
    "max_x": "max(x)",
    "min_y": "min(y)",
    "max_y": "max(y)",
}
BOX_MIN_DISTANCE = length(
    "greatest(min_x - x, x - max_x, 0D)", "greatest(min_y - y, y - max_y, 0D)"
)
BOX_MAX_DISTANCE = length(
    "greatest(x - min_x, max_x - x)", "greatest(y - min_y, max_y - y)"
)


def cell_side(d: float) -> float:
    """Return the side length of the grid cells used by ``cell_index``."""
    return d / (2 * math.sqrt(2))


def cell_index(coordinate: str, d: Setting) -> str:
    """Return SQL for the grid index of a coordinate, for cells of side ``d / (2 * sqrt(2))``.

    With this side length, the 3x3 block around a point lies inside its radius-``d`` disc, and the
    disc lies inside the 7x7 block.
    """
    if not is_column_name(d):
        validate_radius("d", d)
    scaled = f"{coordinate} / ({operand(d)} / {operand(2 * math.sqrt(2))})"
    if is_column_name(d) or d >= MIN_RADIUS:
        return f"floor({scaled})"
    # Raise on overflow, because floor() would silently clamp the index.
    overflow_error = "raise_error('d is too small for coordinates of this size')"
    return f"IF(abs({scaled}) < {operand(2.0**62)}, floor({scaled}), {overflow_error})"


def clique_side(d: float) -> float:
    """Return the side length of *clique cells*, whose diagonal is just under ``d >= MIN_RADIUS``.

    Any two points in the same clique cell are neighbors.
    """
    return d * CLIQUE_SIDE_RATIO - CELL_ROUNDING


def clique_index(coordinate: str, d: Setting) -> str:
    """Return SQL for the index of a coordinate in the grid of clique cells."""
    side = f"{operand(d)} * {operand(CLIQUE_SIDE_RATIO)} - {operand(CELL_ROUNDING)}"
    return f"floor({coordinate} / ({side}))"


def clique_reach(d: float) -> int:
    """Return the maximum offset between two neighbors along one axis, in clique cells."""
    return math.ceil((d + CELL_ROUNDING) / clique_side(d))


def tile_key(i: str, j: str) -> str:
    """Pack two indices into one BIGINT join key, which sorts and hashes faster than a pair.

    Keys collide only for indices a multiple of 2**32 apart, and joins filter those rows out by
    distance. The key is non-nullable, which stops the optimizer from pushing its expression down
    into scan filters.
    """
    return f"coalesce(shiftleft({i}, 32) ^ (({j}) & 4294967295), 0)"
