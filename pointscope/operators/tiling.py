"""Spatial partitioning into compact tiles with roughly equal point counts.

This is sort-tile-recursive packing (Leutenegger et al., 1997) with exact ranks: the positions are
split into vertical strips of equal weight, and each strip into the same number of tiles. Duplicate
points at one position cannot be split, so their weight is capped at a value just large enough to
make that position the last in its tile.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointscope.arguments import validate_count
from pointscope.kernels.batches import get_coordinates
from pointscope.operators.points import count_positions
from pointscope.plans.frames import aggregate, with_sql_columns
from pointscope.plans.lineage import materialize, scratch_scope
from pointscope.plans.ranking import add_exclusive_prefix_sum

# Each tile's first position is sent to every task; this limit keeps a tiling within 16 MB.
MAX_TILES_PER_SIDE = 1_024


class Tiling(NamedTuple):
    """Start positions of strips and tiles, stored as complex numbers to sort lexicographically."""

    # The first position of each strip, as x + yi.
    strips: np.ndarray
    # For each strip, the first position of each of its tiles, as y + xi.
    tiles: list[np.ndarray]

    def locate(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return the 1-based tile ID of each position."""
        strip_ids = np.searchsorted(self.strips[1:], x + 1j * y, "right")
        tile_ids = np.cumsum([1, *map(len, self.tiles)], dtype=np.int32)[strip_ids]
        for strip_id in np.unique(strip_ids):
            in_strip = strip_ids == strip_id
            tile_ids[in_strip] += np.searchsorted(
                self.tiles[strip_id][1:], y[in_strip] + 1j * x[in_strip], "right"
            )
        return tile_ids


def _bucket_index_sql(
    cumulative_weight: str, total_weight: int | str, n_buckets: int
) -> str:
    return f"CAST({cumulative_weight} AS DECIMAL(20)) * {n_buckets} DIV {total_weight}"


def plan_tiles(points: DataFrame, side: int) -> Tiling:
    """Compute at most ``side * side`` non-empty tiles, which may touch but do not overlap.

    Excluding its most frequent position, no tile holds more than ``1 + 2 / side`` times an even
    share of the points. Tile widths and heights sum to at most ``side`` times those of the whole
    table.
    """
    validate_count("side", side, minimum=2)
    if side > MAX_TILES_PER_SIDE:
        raise ValueError(f"side must be at most {MAX_TILES_PER_SIDE}, got {side!r}")
    with scratch_scope(points.sparkSession):
        positions = materialize(count_positions(points))
        n_points = positions.selectExpr("coalesce(sum(copies), 0)").first()[0]
        # Each point has weight side * side, so an even share has weight n_points. The weight of
        # a single position is capped at two shares.
        weight_sql = f"bigint(least(CAST(copies AS DECIMAL(20)) * {side * side}, {2 * n_points}))"
        weighted = positions.selectExpr("x", "y", f"{weight_sql} AS weight")
        total_weight = weighted.selectExpr("coalesce(sum(weight), 1)").first()[0]
        cumulative_by_x = add_exclusive_prefix_sum(
            weighted, ["x", "y"], "weight", "before"
        )
        with_strip = cumulative_by_x.selectExpr(
            "x",
            "y",
            "weight",
            f"{_bucket_index_sql('before', total_weight, side)} AS strip",
        )
        with_strip = materialize(with_strip)

        strips = aggregate(
            with_strip, ["strip"], total="sum(weight)", first="min(struct(x, y))"
        )
        strips = materialize(
            with_sql_columns(strips, start="sum(total) OVER (ORDER BY strip) - total")
        )
        cumulative_by_y = add_exclusive_prefix_sum(
            with_strip, ["strip", "y", "x"], "weight", "before"
        )
        bucketed = cumulative_by_y.join(F.broadcast(strips), "strip")
        bucketed = with_sql_columns(
            bucketed, level=_bucket_index_sql("before - start", "total", side)
        )
        tiles = aggregate(bucketed, ["strip", "level"], first="min(struct(y, x))")
        strips, tiles = (
            df.select("strip", "first.*").toArrow() for df in (strips, tiles)
        )

    x, y = get_coordinates(strips)
    tiles = tiles.sort_by([(name, "ascending") for name in ("strip", "y", "x")])
    strip_offsets = np.flatnonzero(np.diff(tiles["strip"].to_numpy())) + 1
    tile_starts = tiles["y"].to_numpy() + 1j * tiles["x"].to_numpy()
    return Tiling(np.sort(x + 1j * y), np.split(tile_starts, strip_offsets))


def assign_tiles(df: DataFrame, tiling: Tiling) -> DataFrame:
    """Add each row's ``tile`` without a shuffle. Tiles are numbered consecutively from 1."""

    @F.arrow_udf("int")
    def locate_tile(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array(tiling.locate(x.to_numpy(), y.to_numpy()))

    return df.withColumn("tile", locate_tile("x", "y"))
