"""Hierarchical density-based clustering that selects the most stable clusters across all radii.

This follows HDBSCAN (Campello et al., 2013), with a radius that doubles at each *level*. Points
whose critical radius has been reached are assigned to grid cells as wide as the radius, and
adjacent cells form a cluster. Points within the radius are therefore always connected, and points
over 2.83 radii apart are never connected directly. The grids are nested, so the clusters of all
levels form a tree and point pairs are never enumerated. The levels cover every radius, and a point
is only processed from the level at which it becomes dense.

One task builds all levels for an *area*: a spatial partition with a bounded number of positions.
A connected component of cells within an area is a *piece*. Only pieces and boundary cells are
shuffled, to merge the pieces of each level into global components called *regions*.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pointscope.arguments import validate_count
from pointscope.functions.geometry import FINEST_OCTAVE, operand
from pointscope.kernels.batches import (
    get_coordinates,
    union_tagged_tables,
    append_columns,
)
from pointscope.kernels.cells import CellGrid
from pointscope.kernels.graphs import component_roots_by_name
from pointscope.kernels.kdtree import KDTree
from pointscope.operators.components import (
    find_connected_components,
    map_to_component_ids,
)
from pointscope.operators.grid import join_block_pairs
from pointscope.operators.regions import (
    assign_regions,
    repartition_round_robin,
    plan_regions,
)
from pointscope.operators.scores import kth_distance
from pointscope.plans.frames import aggregate, with_sql_columns, union_all
from pointscope.plans.lineage import materialize, scratch_scope
from pointscope.plans.skew import salted_join

# Radius at level 0, independent of the data.
BASE_RADIUS = 2.0**FINEST_OCTAVE

CELL_COLUMNS = ["level", "i", "j"]

# Bit offsets of a piece id, which packs the area, level and first row index from high to low bits.
AREA_SHIFT, LEVEL_SHIFT = 40, 32

HIERARCHY_SCHEMA = (
    "kind STRING, piece BIGINT, level BIGINT, above BIGINT, size BIGINT, first_id BIGINT, "
    "i BIGINT, j BIGINT, point_id BIGINT, critical_radius DOUBLE, x DOUBLE, y DOUBLE"
)
LABEL_COLUMN_TYPES = {
    "cluster_id": "BIGINT",
    "cluster_radius": "DOUBLE",
    "stability": "DOUBLE",
}


def _compute_top_level(points: DataFrame) -> int:
    """Return the level whose radius covers the full extent of the data."""
    extent = points.selectExpr("greatest(max(x) - min(x), max(y) - min(y))").first()[0]
    return math.ceil(math.log2(max(2 * (extent or 0) / BASE_RADIUS, 1)))


def _build_area_hierarchy(
    rows: pa.Table, top_level: int, areas: KDTree, schema: pa.Schema
) -> pa.Table:
    """Build the hierarchy of one area as ``HIERARCHY_SCHEMA`` rows of three kinds.

    A 'piece' row references its parent in ``above``, or itself at the top level. A 'rim' row is a
    boundary cell that may be adjacent to another area's cell. A 'position' row references the first
    piece that contains it, and has ``x, y`` set only if several points share the position.
    """
    rows = rows.sort_by("point_id")
    ids, entry_level, copies = (
        rows[name].to_numpy() for name in ("point_id", "_level", "copies")
    )
    area, (x, y) = rows["_region"][0].as_py(), get_coordinates(rows)
    base_indices = [np.floor(axis / BASE_RADIUS).astype(np.int64) for axis in (x, y)]

    # At the next level, each cell is represented by its first row, weighted by the cell's point count.
    cell_rows = roots = np.empty(0, np.int64)
    weight = copies.copy()
    piece = np.full(len(ids), -1)
    entry_piece = np.full(len(ids), -1)
    pieces = [(roots,) * 4]
    parents_by_level = []
    boundary_cells = [(roots,) * 4]
    for level in range(entry_level.min(), top_level + 1):
        new_rows = np.flatnonzero(entry_level == level)
        members = np.sort(np.append(cell_rows, new_rows))
        i, j = (index[members] >> level for index in base_indices)
        grid = CellGrid(np.zeros_like(members), i, j, 1)
        cell_rows, i, j = members[grid.first], i[grid.first], j[grid.first]
        weight[cell_rows] = grid.totals(weight[members])
        root = cell_rows[component_roots_by_name(cell_rows, *grid.pairs())]
        piece[members] = (area << AREA_SHIFT | level << LEVEL_SHIFT) + root[grid.cell]
        entry_piece[new_rows] = piece[new_rows]
        parents_by_level.append(piece[roots])

        roots, root_index = np.unique(root, return_inverse=True)
        size = np.bincount(root_index, weight[cell_rows]).astype(np.int64)
        pieces.append((piece[roots], np.full(len(roots), level), size, ids[roots]))
        cell_width = BASE_RADIUS * 2**level
        low, high = (
            areas.locate((i + offset) * cell_width, (j + offset) * cell_width)
            for offset in (-1, 2)
        )
        boundary = np.flatnonzero(low != high)
        boundary_cells.append(
            (
                piece[cell_rows[boundary]],
                np.full(len(boundary), level),
                i[boundary],
                j[boundary],
            )
        )

    def to_table(levels: list[tuple], *names: str) -> pa.Table:
        return pa.table(
            list(map(np.concatenate, zip(*levels))), ["piece", "level", *names]
        )

    duplicate_coords = {
        name: pa.array(axis, mask=copies == 1) for name, axis in zip("xy", (x, y))
    }
    parents = np.concatenate([*parents_by_level, piece[roots]])
    return union_tagged_tables(
        schema,
        piece=append_columns(to_table(pieces, "size", "first_id"), above=parents),
        rim=to_table(boundary_cells, "i", "j"),
        position=append_columns(
            rows.select(["point_id", "critical_radius"]),
            piece=entry_piece,
            **duplicate_coords,
        ),
    )


def _merge_pieces(boundary_cells: DataFrame) -> DataFrame:
    """Return the component mapping that merges pieces with shared or adjacent cells."""
    boundary_cells = boundary_cells.selectExpr(*CELL_COLUMNS, "piece AS node")
    adjacent = join_block_pairs(
        boundary_cells,
        aggregate(boundary_cells, CELL_COLUMNS, node="min(node)"),
        1,
        ["level"],
    )
    edges = (
        adjacent.where("node != other_node")
        .select("level", "node", "other_node")
        .distinct()
    )
    # Areas with nearby ids are spatially close, so the area id serves as a piece's grid coordinate.
    coords = {
        f"{prefix}i": f"shiftright({prefix}node, {AREA_SHIFT})"
        for prefix in ("", "other_")
    }
    return materialize(
        find_connected_components(
            with_sql_columns(edges, **coords, j="0", other_j="0"), ["level"]
        )
    )


def _build_cluster_tree(
    pieces: DataFrame, merges: DataFrame, min_size: int
) -> DataFrame:
    """Return each ``region`` of at least ``min_size`` points, with its ``parent``'s ``first_id``."""
    regions = aggregate(
        pieces,
        ["region", "level"],
        size="sum(size)",
        first_id="min(first_id)",
        above="min(above)",
    )
    regions = materialize(regions.where(f"size >= {min_size}"))
    parent_lookup = regions.selectExpr("region AS above", "first_id AS parent")
    return salted_join(
        map_to_component_ids(regions, "above", merges), parent_lookup, ["above"]
    ).drop("above")


def _iter_level_spans(tree: DataFrame) -> Iterator[tuple[int, float]]:
    """Yield each level after which a region changes, with the ``1 / radius`` span ending there."""
    totals = aggregate(
        tree, ["level"], n="count(*)", size="sum(size)", up="count(DISTINCT parent)"
    )
    totals_by_level = {row.level: row for row in totals.collect()}
    span = 0.0
    for level, row in sorted(totals_by_level.items()):
        span += 1 / (BASE_RADIUS * 2 ** (level + 1))
        next_row = totals_by_level.get(level + 1)
        if not (
            next_row
            and row.n == row.up == next_row.n
            and row["size"] == next_row["size"]
        ):
            yield level, span
            span = 0.0


def _select_stable_regions(tree: DataFrame) -> DataFrame:
    """Return the regions at least as stable as their best subclusters, with their ``stability``.

    Stability is the sum, over a cluster's points, of the ``1 / radius`` span for which they belong
    to it. A region with a single child continues that child's cluster; multiple children mean the
    cluster has split.
    """
    if_single_child = "IF(count(child_stability) = 1, {}, {})"
    inherited_sql = if_single_child.format("max(child_stability)", "0")
    best_subclusters_sql = "coalesce(sum(greatest(child_stability, child_inside)), 0)"
    scored_levels = [
        with_sql_columns(tree.drop("level", "size"), stability="0D", inside="0D").limit(
            0
        )
    ]
    for level, span in _iter_level_spans(tree):
        children = scored_levels[-1].selectExpr(
            "parent AS first_id",
            "stability AS child_stability",
            "inside AS child_inside",
        )
        regions = aggregate(
            union_all([tree.where(f"level = {level}"), children]),
            ["first_id"],
            region="max(region)",
            parent="max(parent)",
            stability=f"max(size) * {operand(span)} + {inherited_sql}",
            inside=if_single_child.format("max(child_inside)", best_subclusters_sql),
        )
        scored_levels.append(materialize(regions))
    stable = union_all(scored_levels).where("stability >= inside")
    return stable.selectExpr("region", "first_id AS cluster_id", "stability")


def _build_hierarchy(points: DataFrame, m: int, areas: KDTree) -> DataFrame:
    """Build the hierarchy of every area, adding each position at the first level where it is dense."""
    top_level = _compute_top_level(points)
    schema = to_arrow_schema(StructType.fromDDL(HIERARCHY_SCHEMA))
    # Use the bit length because, unlike a logarithm, it is exact at powers of two.
    units_sql = f"greatest(ceil(critical_radius / {operand(BASE_RADIUS)}) - 1, 0)"
    level_sql = f"least(length(ltrim('0', bin({units_sql}))), {top_level})"
    assigned = assign_regions(kth_distance(points, m, "critical_radius"), areas)
    partitioned = repartition_round_robin(assigned, "_region", areas.n_leaves)
    with_level = with_sql_columns(
        partitioned, _level=f"IF(critical_radius IS NULL, {top_level + 1}, {level_sql})"
    )
    groups = with_level.groupBy("_task", "_region")
    return groups.applyInArrow(
        lambda rows: _build_area_hierarchy(rows, top_level, areas, schema),
        HIERARCHY_SCHEMA,
    )


def _propagate_labels(pieces: pa.Table) -> pa.Table:
    """Give each piece of an area the labels of its highest labeled ancestor, including itself."""
    pieces = pieces.sort_by("piece")
    ids = pieces["piece"].to_numpy()
    ancestor = np.searchsorted(ids, pieces["above"].to_numpy())
    highest = np.where(
        pieces["stability"].is_valid().to_numpy(), np.arange(len(ids)), -1
    )
    for _ in range(
        AREA_SHIFT - LEVEL_SHIFT
    ):  # Pointer jumping: each pass doubles the levels covered
        highest = np.maximum(highest, highest[ancestor])
        ancestor = ancestor[ancestor]
    labels = pieces.select(list(LABEL_COLUMN_TYPES)).take(highest[highest >= 0])
    return append_columns(labels, piece=ids[highest >= 0])


def _label_pieces(
    hierarchy: DataFrame, n_areas: int, min_cluster_size: int
) -> DataFrame:
    """Return the most stable cluster for each ``piece`` that belongs to one."""
    merges = _merge_pieces(hierarchy.where("kind = 'rim'"))
    pieces = hierarchy.where("kind = 'piece'").select(
        "piece", "level", "above", "size", "first_id"
    )
    pieces = materialize(
        map_to_component_ids(with_sql_columns(pieces, region="piece"), "region", merges)
    )
    stable = _select_stable_regions(
        materialize(_build_cluster_tree(pieces, merges, min_cluster_size))
    )

    # When stable regions are nested, the outermost is at least as stable as its descendants.
    scored = salted_join(pieces, stable, ["region"], "left")
    scored = with_sql_columns(
        scored, cluster_radius=f"{operand(BASE_RADIUS)} * pow(2, level)"
    )
    area_sql = f"shiftright(piece, {AREA_SHIFT})"
    groups = repartition_round_robin(
        scored.select("piece", "above", *LABEL_COLUMN_TYPES), area_sql, n_areas
    ).groupBy("_task")
    fields = ", ".join(
        f"{name} {data_type}" for name, data_type in LABEL_COLUMN_TYPES.items()
    )
    return groups.applyInArrow(_propagate_labels, f"{fields}, piece BIGINT")


def density_cluster_hierarchy(
    points: DataFrame, m: int, min_cluster_size: int
) -> DataFrame:
    """Label each point with the most stable cluster that contains it, or nulls for noise.

    Returns ``point_id, critical_radius`` and the cluster's ``cluster_id`` (its lowest point id),
    ``cluster_radius`` (the largest radius at which it is a separate cluster) and ``stability``.
    """
    validate_count("min_cluster_size", min_cluster_size, minimum=1)
    points = points.select("point_id", "x", "y")
    areas = plan_regions(points)
    with scratch_scope(points.sparkSession) as keep:
        hierarchy = keep(_build_hierarchy(points, m, areas))
        labels = keep(_label_pieces(hierarchy, areas.n_leaves, min_cluster_size))

    positions = hierarchy.where("kind = 'position'")
    shared_columns = ["critical_radius", "piece"]
    singletons = (
        positions.where("x IS NULL")
        .select("point_id", *shared_columns)
        .join(labels, "piece", "left")
    )
    duplicates = (
        positions.where("x IS NOT NULL")
        .select("x", "y", *shared_columns)
        .join(labels, "piece", "left")
    )
    labeled = union_all([singletons, salted_join(points, duplicates, ["x", "y"])])
    return labeled.select("point_id", "critical_radius", *LABEL_COLUMN_TYPES)
