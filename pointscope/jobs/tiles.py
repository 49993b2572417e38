"""Store points in balanced tile partitions so that area queries read only the relevant tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointscope.functions.geometry import BOX_AGGREGATES
from pointscope.operators.tiling import assign_tiles, plan_tiles
from pointscope.plans.frames import aggregate
from pointscope.sources.merges import get_affected_partitions
from pointscope.sources.store import Store, Table

TILED_POINTS = Table("tiled_points", partition_by=("tile",))
TILES = Table(
    "tiles",
    "tile INT, n_points BIGINT, min_x DOUBLE, max_x DOUBLE, min_y DOUBLE, max_y DOUBLE",
)

# Empty table that provides the result schema when an area intersects no tiles.
_TILED_POINTS_SCHEMA_TABLE = Table("tiled_columns")


def publish_tiles(points: DataFrame, side: int, store: Store) -> DataFrame:
    """Overwrite ``TILED_POINTS`` (all columns, partitioned by tile) and ``TILES`` (bounding boxes).

    There are at most ``side * side`` tiles; see ``plan_tiles``. Returns the points as written.
    """
    tiled_df = assign_tiles(points, plan_tiles(points, side))
    with store.commit() as commit:
        written_df = commit.replace(TILED_POINTS, tiled_df)
        commit.replace(
            TILES,
            aggregate(written_df, ["tile"], n_points="count(*)", **BOX_AGGREGATES),
        )
        commit.replace(_TILED_POINTS_SCHEMA_TABLE, written_df.limit(0))
    return written_df


def read_area(
    store: Store, min_x: float, max_x: float, min_y: float, max_y: float
) -> DataFrame:
    """Read the points in an inclusive bounding box, pruning tiles that do not intersect it."""
    intersecting_tiles = store.read(TILES).filter(
        (F.col("min_x") <= max_x)
        & (F.col("max_x") >= min_x)
        & (F.col("min_y") <= max_y)
        & (F.col("max_y") >= min_y)
    )
    if not (partitions := get_affected_partitions(intersecting_tiles, TILED_POINTS)):
        return store.read(_TILED_POINTS_SCHEMA_TABLE)
    points = store.read(TILED_POINTS, partitions)
    return points.filter(
        F.col("x").between(min_x, max_x) & F.col("y").between(min_y, max_y)
    )
