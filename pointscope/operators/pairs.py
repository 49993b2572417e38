"""Distance joins, implemented as equi-joins on square tiles.

*Probes* are the query points and *targets* are the points being searched. Rows on one side are
assigned to their home tile. Rows on the other side are replicated to the tiles (at most four) that
their search radius overlaps, so every pair within the radius is matched exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointscope.arguments import Setting, validate_radius
from pointscope.functions.geometry import MIN_RADIUS, distance, operand, tile_key
from pointscope.plans.frames import (
    prefix_other_columns,
    with_sql_columns,
    explode_tiles,
)
from pointscope.plans.lineage import materialize
from pointscope.plans.sizing import is_small
from pointscope.plans.skew import salt_hot_keys

# In multiples of the radius. Wider tiles shuffle fewer replicated rows but compute more distances.
TILE_WIDTH = 3

# Maximum number of tiles that ``prefilter_near_probes`` will broadcast.
MAX_VICINITY_TILES = 2_000_000


def _tile_index_sql(coordinate: str, scale: Setting) -> str:
    tile_size = (
        f"greatest(double({operand(scale)}) * {TILE_WIDTH}, {operand(MIN_RADIUS)})"
    )
    return f"floor(({coordinate}) / {tile_size})"


def assign_home_tiles(df: DataFrame, scale: Setting) -> DataFrame:
    """Add ``_tile``, the tile containing each row, sized for search radii up to ``scale``."""
    return with_sql_columns(
        df, _tile=tile_key(_tile_index_sql("x", scale), _tile_index_sql("y", scale))
    )


def explode_overlapping_tiles(
    df: DataFrame, radius: Setting, scale: Setting | None = None
) -> DataFrame:
    """Replicate each row to every ``_tile`` that its search radius may overlap."""
    scale = radius if scale is None else scale
    # Pad the radius: rounding or underflow can make a computed distance less than the true one.
    padded_radius = f"({operand(radius)} * 1.000000001D + 1e-150D)"

    def tile_range_sql(coordinate: str) -> list[str]:
        return [
            _tile_index_sql(f"{coordinate} {sign} {padded_radius}", scale)
            for sign in "-+"
        ]

    return explode_tiles(df, tile_range_sql("x"), tile_range_sql("y"))


def join_tiles(
    probes: DataFrame, targets: DataFrame, join_keys: list[str], radius: Setting
) -> DataFrame:
    """Join tiled probes to the targets within ``radius``, adding ``other_*`` and ``dist``."""
    # Force a sort-merge join: Spark's size estimates ignore tile replication, so it could
    # otherwise broadcast a table that is too large.
    pairs = probes.join(
        prefix_other_columns(targets, join_keys).hint("merge"), join_keys
    )
    return with_sql_columns(pairs, dist=distance()).filter(f"dist <= {operand(radius)}")


def join_hot_tiles(
    probes: DataFrame,
    targets: DataFrame,
    join_keys: list[str],
    radius: Setting,
    probe_load: DataFrame | None = None,
    target_load: DataFrame | None = None,
) -> DataFrame:
    """Run ``join_tiles``, salting the hot tiles on both sides to spread them across tasks."""
    targets, probes, salted_keys = salt_hot_keys(
        targets, probes, join_keys, load=target_load
    )
    probes, targets, salted_keys = salt_hot_keys(
        probes, targets, salted_keys, load=probe_load
    )
    return join_tiles(probes, targets, salted_keys, radius).drop(
        *salted_keys[len(join_keys) :]
    )


def join_within_radius(
    sparse_points: DataFrame,
    targets: DataFrame,
    radius: Setting,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join each row to the targets within ``radius``, adding their ``other_*`` and ``dist``.

    ``sparse_points`` must have bounded local density. Each target then matches a bounded number
    of rows, so the join stays linear regardless of how dense the targets are.
    """
    tiled_inputs = assign_home_tiles(targets, radius), explode_overlapping_tiles(
        sparse_points, radius
    )
    targets, probes, join_keys = salt_hot_keys(*tiled_inputs, ["_tile", *by])
    return join_tiles(probes, targets, join_keys, radius).drop(
        *set(join_keys) - set(by)
    )


def anti_join_within_radius(
    points: DataFrame, sparse_points: DataFrame, radius: float
) -> DataFrame:
    """Return the points with no ``sparse_points`` row within ``radius``, ignoring self-matches."""
    replicated = explode_overlapping_tiles(
        sparse_points.select("point_id", "x", "y"), radius
    )
    left, right, join_keys = salt_hot_keys(
        assign_home_tiles(points, radius), replicated, ["_tile"]
    )
    conditions = [f"{key} = other_{key}" for key in join_keys]
    conditions += ["point_id != other_point_id", f"{distance()} <= {operand(radius)}"]
    return left.join(
        prefix_other_columns(right), F.expr(" AND ".join(conditions)), "anti"
    ).select(points.columns)


def prefilter_near_probes(df: DataFrame, probes: DataFrame, radius: float) -> DataFrame:
    """Return a superset of the rows within ``radius`` of a probe along both axes.

    Uses a broadcast semi-join to avoid shuffling ``df``, which helps when a few probes are joined
    to a large table. Returns all rows if ``df`` is small or the probes cover too many tiles.
    """
    if is_small(df):
        return df
    probe_tiles = materialize(
        explode_overlapping_tiles(probes, radius).select("_tile").distinct()
    )
    if probe_tiles.count() > MAX_VICINITY_TILES:
        return df
    return (
        assign_home_tiles(df, radius)
        .join(F.broadcast(probe_tiles), "_tile", "semi")
        .drop("_tile")
    )


def radius_join(points: DataFrame, d: float) -> DataFrame:
    """Return all ordered pairs within ``d``, including self-pairs: ``point_id, neighbor_id, dist``.

    The output is quadratic in the number of co-located points. If only counts are needed, use
    ``neighbor_counts``.
    """
    validate_radius("d", d)
    points = points.select("point_id", "x", "y")
    pairs = join_hot_tiles(
        explode_overlapping_tiles(points, d), assign_home_tiles(points, d), ["_tile"], d
    )
    return pairs.selectExpr("point_id", "other_point_id AS neighbor_id", "dist")
