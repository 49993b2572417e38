"""Density-based clustering of inlier points into arbitrarily shaped clusters."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pointscope.arguments import validate_count, validate_radius
from pointscope.functions.geometry import (
    BOX_AGGREGATES,
    MIN_RADIUS,
    clique_index,
    clique_reach,
    distance,
    length,
    operand,
)
from pointscope.kernels.batches import (
    get_coordinates,
    sort_groups,
    union_tagged_tables,
    append_columns,
)
from pointscope.kernels.cells import CellGrid
from pointscope.kernels.graphs import component_roots_by_name
from pointscope.operators.components import (
    LINK_COLUMNS,
    label_adjacent_cells,
    find_connected_components,
    map_to_component_ids,
)
from pointscope.operators.grid import aggregate_blocks, join_block_pairs, cell_counts
from pointscope.operators.neighbors import count_within
from pointscope.operators.outliers import exact_outliers
from pointscope.operators.pairs import join_within_radius
from pointscope.operators.patches import (
    PATCH,
    cells_outside_patch_sql,
    apply_in_patches,
)
from pointscope.plans.frames import aggregate, with_sql_columns, union_all
from pointscope.plans.lineage import materialize
from pointscope.plans.skew import salted_join, top_n_per_group

# Number of positions sampled per cell for comparison with neighboring cells. If the samples do not
# link a pair and either cell is larger, fall back to an exact search over all their positions.
CARRIED_POSITIONS = 256

# Schema fields for the per-patch cluster rows; see ``build_partial_clusters``.
PART_FIELDS = [
    "kind STRING",
    *(f"{name} BIGINT" for name in (*LINK_COLUMNS, "lowest", "size")),
]


def dense_cell_regions(points: DataFrame, d: float, m: int) -> DataFrame:
    """Return each region of adjacent inlier cells with its lowest cell ``i, j``, counts and bounds."""
    validate_count("m", m)
    cells = cell_counts(points, d)
    dense_cells = aggregate_blocks(cells, cells, 1, n3="sum(other_size)").where(
        f"n3 > {m}"
    )
    regions = aggregate(
        label_adjacent_cells(dense_cells.drop("n3")),
        ["region"],
        _lowest="min(struct(i, j))",
        n_cells="count(*)",
        n_points="sum(size)",
        max_i="max(i)",
        min_j="min(j)",
        max_j="max(j)",
    )
    return regions.select("_lowest.*", "n_cells", "n_points", "max_i", "min_j", "max_j")


def _assign_clique_cells(points: DataFrame, d: float) -> DataFrame:
    return with_sql_columns(points, i=clique_index("x", d), j=clique_index("y", d))


class CoreCells(NamedTuple):
    """Core points grouped by clique cell ``i, j``."""

    # One row per distinct position, with its minimum ``point_id`` and point count (``copies``).
    positions: DataFrame
    # One row per cell: minimum id (``node``), sampled positions (``carried``) and their bounding box.
    cells: DataFrame


def build_core_cells(inliers: DataFrame, d: float, by: Sequence[str] = ()) -> CoreCells:
    """Materialize each group's deduplicated core positions and a per-cell summary."""
    positions = aggregate(
        inliers, [*by, "x", "y"], point_id="min(point_id)", copies="count(*)"
    )
    positions = materialize(_assign_clique_cells(positions, d))
    cell_keys = [*by, "i", "j"]
    cells = aggregate(
        top_n_per_group(
            positions, cell_keys, "point_id", CARRIED_POSITIONS + 1, "_place"
        ),
        cell_keys,
        node="min(point_id)",
        carried="collect_list(struct(x, y))",
        has_more=f"count(*) > {CARRIED_POSITIONS}",
        **BOX_AGGREGATES,
    )
    return CoreCells(positions, materialize(cells))


def _verify_candidate_links(
    candidates: DataFrame,
    cores: CoreCells,
    other_cores: CoreCells,
    d: float,
    by: Sequence[str],
) -> DataFrame:
    """Return the candidate cell pairs where a position in one cell has a neighbor in the other."""
    cell_keys = [*by, "i", "j"]
    sources, targets = (
        side.positions.select(*cell_keys, "x", "y") for side in (cores, other_cores)
    )
    probes = materialize(salted_join(sources, candidates, cell_keys))
    targets = targets.withColumnsRenamed({"i": "other_i", "j": "other_j"})
    matched = count_within(probes, targets, {"_found": d}, [*by, "other_i", "other_j"])
    return matched.select(candidates.columns).distinct()


def link_cells(
    cores: CoreCells,
    d: float,
    by: Sequence[str] = (),
    other_cores: CoreCells | None = None,
) -> DataFrame:
    """Return the cell pairs in each group that have core positions within ``d`` of each other.

    The second cell comes from ``other_cores``. If that is omitted, ``cores`` is self-joined and
    each pair is returned once.
    """

    def near_other_box_sql(min_prefix: str, max_prefix: str) -> str:
        gaps = (
            f"greatest({min_prefix}{c} - other_max_{c}, other_min_{c} - {max_prefix}{c}, 0D)"
            for c in "xy"
        )
        return f"{length(*gaps)} <= {operand(d)}"

    within_radius = f"{distance('p.x', 'p.y', 'q.x', 'q.y')} <= {operand(d)}"
    has_neighbor = f"{near_other_box_sql('p.', 'p.')} AND exists(other_carried, q -> {within_radius})"
    is_linked = (
        f"{near_other_box_sql('min_', 'max_')} AND exists(carried, p -> {has_neighbor})"
    )
    cell_pairs = join_block_pairs(
        cores.cells, (other_cores or cores).cells, clique_reach(d), by
    )
    cell_pairs = cell_pairs if other_cores else cell_pairs.where("node < other_node")
    flagged_pairs = with_sql_columns(
        cell_pairs, _linked=is_linked, _partial="has_more OR other_has_more"
    )
    flagged_pairs = materialize(
        flagged_pairs.select(*by, *LINK_COLUMNS, "_linked", "_partial")
    )
    links = flagged_pairs.where("_linked").select(*by, *LINK_COLUMNS)
    candidates = flagged_pairs.where("_partial AND NOT _linked").select(links.columns)
    if candidates.isEmpty():
        return links
    return links.union(
        _verify_candidate_links(candidates, cores, other_cores or cores, d, by)
    )


def _find_nearest_cores(
    rows: pa.Table, grid: CellGrid, outliers: np.ndarray, is_core: np.ndarray, d: float
) -> np.ndarray:
    """Return the nearest core row within ``d`` for each row index in ``outliers``, or -1 if none.

    Ties are broken by the lowest row index.
    """
    nearest = np.full(len(rows), -1)
    min_dist = np.full(len(rows), np.inf)
    for probe, row, dist in grid.within(*get_coordinates(rows), outliers, d):
        hits = np.flatnonzero(is_core[row])
        hits = hits[np.lexsort((row[hits], dist[hits]))]
        probe, best = np.unique(probe[hits], return_index=True)
        row, dist = row[hits[best]], dist[hits[best]]
        is_better = (dist < min_dist[probe]) | (dist == min_dist[probe]) & (
            row < nearest[probe]
        )
        nearest[probe[is_better]], min_dist[probe[is_better]] = (
            row[is_better],
            dist[is_better],
        )
    return nearest[outliers]


def _cluster_patches_in_task(
    rows: pa.Table, d: float, m: int, day: str | None, schema: pa.Schema
) -> pa.Table:
    """Compute the ``build_partial_clusters`` rows for complete patches within a single task.

    Cells that are connected within a patch share the same ``node``.
    """
    by, reach = [day] if day else [], clique_reach(d)
    rows, plane = sort_groups(rows, [*PATCH, *by], "point_id")
    i, j, copies, cells_outside = (
        rows[name].to_numpy() for name in ("i", "j", "copies", "_outside")
    )
    full_grid = CellGrid(plane, i, j, reach)
    # Positions more than ``reach`` cells outside the patch may have neighbors beyond the margin.
    is_core = (full_grid.count_neighbors(*get_coordinates(rows), copies, d, m) > m) & (
        cells_outside <= reach
    )

    core_rows = np.flatnonzero(is_core)
    grid, (x, y) = CellGrid(
        plane[core_rows], i[core_rows], j[core_rows], reach
    ), get_coordinates(rows.take(core_rows))
    first_rows = core_rows[grid.first]
    cells = rows.select([*by, "i", "j"]).take(first_rows)
    min_ids = rows["point_id"].to_numpy()[first_rows]
    root = component_roots_by_name(min_ids, *grid.linked(x, y, *grid.pairs(), d))
    node = min_ids[root]
    in_patch = cells_outside[first_rows] <= 0

    cell_stats = append_columns(
        cells, node=node, lowest=min_ids, size=grid.totals(copies[core_rows])
    )
    root_columns = {
        "other_i": i[first_rows[root]],
        "other_j": j[first_rows[root]],
        "other_node": node,
    }
    needs_link = (cells_outside[first_rows] > -reach) & (min_ids != node)
    parts = {
        "cell": cell_stats.filter(in_patch),
        "link": append_columns(cells, node=min_ids, **root_columns).filter(needs_link),
    }
    if day:
        src, dst = grid.pairs(next_plane=True)
        is_next_day = in_patch[src]
        for name, offset in {**dict.fromkeys(PATCH, 0), day: 1}.items():
            values = rows[name].to_numpy().astype(np.int64)[first_rows]
            is_next_day &= values[src] + offset == values[dst]
        src, dst = grid.linked(x, y, src[is_next_day], dst[is_next_day], d)
        day_links = append_columns(
            cells.select(by).take(src), node=node[src], other_node=node[dst]
        )
        parts["overnight"] = day_links.group_by(
            day_links.column_names, use_threads=False
        ).aggregate([])
    else:
        outliers = np.flatnonzero(~is_core & (cells_outside <= 0))
        nearest = _find_nearest_cores(rows, full_grid, outliers, is_core, d)
        row_nodes = np.zeros_like(i)
        row_nodes[core_rows] = node[grid.cell]
        outlier_positions = rows.select(["i", "j", "x", "y"]).take(outliers)
        parts["outlier"] = append_columns(
            outlier_positions, node=pa.array(row_nodes[nearest], mask=nearest < 0)
        )
    return union_tagged_tables(schema, **parts)


def _attach_nearest_cores(outliers: DataFrame, cores: CoreCells, d: float) -> DataFrame:
    """Return each outlier's ``i, j, x, y`` and the ``node`` of its nearest core point within ``d``."""
    nearest_core = aggregate(
        join_within_radius(outliers, cores.positions, d, PATCH),
        [*PATCH, "point_id"],
        _core="min(struct(dist, other_point_id, other_i AS i, other_j AS j))",
    )
    border_points = nearest_core.select(*PATCH, "point_id", "_core.i", "_core.j")
    border_nodes = border_points.join(cores.cells, [*PATCH, "i", "j"]).select(
        "point_id", "node"
    )
    return _assign_clique_cells(
        outliers.join(border_nodes, "point_id", "left"), d
    ).drop("point_id")


def _cluster_patches_by_joins(
    points: DataFrame, d: float, m: int, day: str | None
) -> DataFrame:
    """Compute the ``build_partial_clusters`` rows with joins, for patches of any size.

    Each cell is a separate ``node``.
    """
    by = [*PATCH, day] if day else PATCH
    cells_outside = cells_outside_patch_sql(d)
    outliers = materialize(exact_outliers(points, d, m, by).drop("neighbors"))
    inliers = points.join(outliers, [*PATCH, "point_id"], "anti")
    cores = build_core_cells(
        inliers.where(f"{cells_outside} <= {clique_reach(d)}"), d, by
    )
    patch_positions = cores.positions.where(f"{cells_outside} <= 0")
    cells = aggregate(
        patch_positions, [*by, "i", "j"], lowest="min(point_id)", size="sum(copies)"
    )
    parts = {
        "cell": with_sql_columns(cells, node="lowest"),
        "link": link_cells(cores, d, by),
    }
    if day:
        next_day_cores = CoreCells(
            *(with_sql_columns(df, **{day: f"`{day}` - 1"}) for df in cores)
        )
        parts["overnight"] = link_cells(cores, d, by, next_day_cores)
    else:
        parts["outlier"] = _attach_nearest_cores(
            outliers.where(f"{cells_outside} <= 0"), cores, d
        )
    return union_all(
        with_sql_columns(df, kind=f"'{kind}'") for kind, df in parts.items()
    ).drop(*PATCH)


def build_partial_clusters(
    points: DataFrame, d: float, m: int, day: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the per-patch clusters and the mapping from their node ids to global cluster ids.

    The ``kind`` column gives the type of each cluster row. A 'cell' row holds a clique cell
    ``i, j`` with the count (``size``), minimum id (``lowest``) and ``node`` of its core points.
    A 'link' row connects two nodes in the same cluster.

    If ``day`` names a non-null date column, each day is clustered separately, and an 'overnight'
    row pairs a ``node`` on that day with an ``other_node`` within ``d`` on the next day. Otherwise,
    an 'outlier' row holds ``i, j, x, y`` and the ``node`` of the nearest core point within ``d``,
    if any.
    """
    validate_count("m", m)
    points = with_sql_columns(points, x="double(x)", y="double(y)")
    by = [day] if day else []
    schema_ddl = ", ".join(
        [*PART_FIELDS, f"`{day}` DATE" if day else "x DOUBLE, y DOUBLE"]
    )
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def deduplicate_positions(rows: DataFrame) -> DataFrame:
        return aggregate(
            rows, [*by, "x", "y"], point_id="min(point_id)", copies="count(*)"
        )

    parts, oversized_patches = apply_in_patches(
        points,
        deduplicate_positions,
        d,
        m,
        lambda rows: _cluster_patches_in_task(rows, d, m, day, schema),
        schema_ddl,
    )
    if oversized_patches is not None:
        parts = union_all(
            [parts, _cluster_patches_by_joins(oversized_patches, d, m, day)]
        )
    parts = materialize(parts)
    return parts, materialize(
        find_connected_components(parts.where("kind = 'link'"), by)
    )


def density_clusters(points: DataFrame, d: float, m: int) -> DataFrame:
    """Run exact DBSCAN and return ``point_id, role, cluster_id``.

    Inliers are 'core' points. Core points connected by hops of at most ``d`` form a cluster, whose
    id is its minimum core point id. An outlier is a 'border' point of its nearest core point's
    cluster if that point is within ``d``, and 'noise' otherwise. The graph is built on clique cells
    rather than points, so a dense area adds a few links per cell instead of one per point pair.
    """
    validate_radius("d", d, minimum=MIN_RADIUS)
    points = points.select("point_id", "x", "y")
    parts, merges = build_partial_clusters(points, d, m)
    assignments = parts.where("kind != 'link'").select("i", "j", "x", "y", "node")
    clustered = map_to_component_ids(
        assignments.where("node IS NOT NULL"), "node", merges
    )
    cell_labels = aggregate(
        union_all([clustered, assignments.where("node IS NULL")]),
        ["i", "j"],
        _cluster="max(node) FILTER (WHERE x IS NULL)",
        _outliers="collect_list(struct(x, y, node)) FILTER (WHERE x IS NOT NULL)",  # at most m per cell
    )
    labeled = salted_join(_assign_clique_cells(points, d), cell_labels, ["i", "j"])
    return with_sql_columns(
        labeled, _own="get(filter(_outliers, o -> o.x = x AND o.y = y), 0)"
    ).selectExpr(
        "point_id",
        "IF(_own IS NULL, 'core', IF(_own.node IS NULL, 'noise', 'border')) AS role",
        "IF(_own IS NULL, _cluster, _own.node) AS cluster_id",
    )
