"""Tests that tiles are balanced, compact and disjoint, and that area reads prune unrelated tiles."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from pointscope.jobs import tiles
from pointscope.operators.tiling import plan_tiles
from pointscope.queries.jobs import balanced_tiling_job
from pointscope.sources.tables import load_points
from tests.samples import PointSet, make_edge_case_points, collect_sorted

POINT_SETS = {
    "awkward": make_edge_case_points(),
    "vertical line": PointSet.of([(-0.0 if y % 2 else 0.0, y) for y in range(700)]),
    "adjacent piles": PointSet.of(
        [(x, 1) for x in range(9)] * 70 + [(x / 9, 0) for x in range(99)]
    ),
    "fewer points than tiles": PointSet.of([(x % 5, x // 5) for x in range(40)]),
    "one position": PointSet.of([(3, 3)] * 50),
}


def _validate_tile_boxes(xy, tile_ids, tiles_per_axis):
    tile_points = [xy[tile_ids == tile_id] for tile_id in range(1, tile_ids.max() + 1)]
    assert len(tile_points) <= tiles_per_axis * tiles_per_axis and sum(
        map(len, tile_points)
    ) == len(xy)
    position_counts = [Counter(map(tuple, coords)) for coords in tile_points]
    assert sum(map(len, position_counts)) == len(set(map(tuple, xy)))
    size_limit = (1 + 2 / tiles_per_axis) * len(xy) / tiles_per_axis**2
    assert all(
        counts.total() - max(counts.values()) <= size_limit
        for counts in position_counts
    )
    boxes = [(coords.min(0), coords.max(0)) for coords in tile_points]
    assert all(
        (a[1] <= b[0]).any() or (b[1] <= a[0]).any() for a, b in combinations(boxes, 2)
    )
    assert (
        sum(np.ptp(coords, axis=0).sum() for coords in tile_points)
        <= tiles_per_axis * np.ptp(xy, axis=0).sum()
    )
    return [
        (len(coords), *np.ravel(box, order="F"))
        for coords, box in zip(tile_points, boxes)
    ]


@pytest.mark.parametrize("name", POINT_SETS)
def test_tiles_are_balanced_compact_and_disjoint(other_layout, name):
    point_set = POINT_SETS[name]
    _validate_tile_boxes(
        point_set.xy,
        plan_tiles(point_set.frame(other_layout), 16).locate(*point_set.xy.T),
        16,
    )


def test_read_area_scans_only_overlapping_tiles(spark, store, bag, points):
    annotated_df = points.selectExpr("*", "string(point_id) AS note")
    tiled_pdf = tiles.publish_tiles(annotated_df, 4, store).toPandas()
    boxes = _validate_tile_boxes(
        tiled_pdf[["x", "y"]].to_numpy(), tiled_pdf.tile.to_numpy(), 4
    )
    assert [row[1:] for row in collect_sorted(store.read(tiles.TILES))] == boxes

    area_df = tiles.read_area(store, -100, -91, -100, -80)
    expected_ids = bag.ids[((bag.xy >= -100) & (bag.xy <= (-91, -80))).all(axis=1)]
    assert collect_sorted(area_df, "point_id", "note") == [
        (n, str(n)) for n in expected_ids
    ]
    assert 0 < len(area_df.inputFiles()) <= 2
    out_of_bounds_df = tiles.read_area(store, 2e9, 3e9, 0, 1)
    assert out_of_bounds_df.isEmpty() and out_of_bounds_df.columns == area_df.columns

    assert tiles.publish_tiles(annotated_df.limit(0), 4, store).isEmpty()
    assert tiles.read_area(store, -100, -91, -100, -80).isEmpty()


def test_query_tiles_every_valid_point(spark, data_dir):
    tiled_df = balanced_tiling_job(spark, data_dir)
    assert collect_sorted(tiled_df.drop("tile")) == collect_sorted(
        load_points(spark, data_dir)
    )
    tiled_pdf = tiled_df.toPandas()
    _validate_tile_boxes(
        tiled_pdf[["x", "y"]].to_numpy(), tiled_pdf.tile.to_numpy(), 16
    )
