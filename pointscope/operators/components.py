"""Connected components for graphs whose nodes lie in grid cells and link only to nearby cells.

Links are partitioned into square tiles, and each tile is resolved by a single task. The remaining
cross-tile links are relabeled with component ids and resolved recursively on coarser tiles. The
number of iterations is logarithmic in the area and independent of path length.

A tile with too many links for one task is first contracted using joins: each node is relabeled
with the id of its lowest-hash neighbor, which merges a constant fraction of the nodes in
expectation (Lacki, Mirrokni and Wlodarczyk, 2018).
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointscope.kernels.graphs import connected_components
from pointscope.operators.grid import join_block_pairs
from pointscope.plans.frames import aggregate, with_sql_columns
from pointscope.plans.lineage import materialize
from pointscope.plans.sizing import is_small
from pointscope.plans.skew import salted_join

# Each tile spans 2**TILE_BITS cells (or tiles from the previous level) per side.
TILE_BITS = 7

# Maximum number of links in a tile processed by a single task.
TILE_LINKS = 2_000_000

LINK_COLUMNS = ["i", "j", "node", "other_i", "other_j", "other_node"]


def _merge_tile(links: pa.Table) -> pa.Table:
    node, root = connected_components(
        links["node"].to_numpy(), links["other_node"].to_numpy()
    )
    return pa.table({"_member": node, "_root": root}).filter(node != root)


def map_to_component_ids(rows: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids."""
    joined = salted_join(
        rows, merges.withColumnRenamed("_member", column), [column], "left"
    )
    return with_sql_columns(joined, **{column: f"coalesce(_root, `{column}`)"}).drop(
        "_root"
    )


def _relabel_endpoints(links: DataFrame, merges: DataFrame) -> DataFrame:
    return map_to_component_ids(
        map_to_component_ids(links, "node", merges), "other_node", merges
    )


def _merge_within_tiles(
    links: DataFrame, tile: Sequence[str], step: int = 0
) -> DataFrame:
    """Return the node-to-root mapping for intra-tile links, contracting oversized tiles first."""
    if (
        is_small(links)
        or links.groupBy(*tile).count().filter(f"count > {TILE_LINKS}").isEmpty()
    ):
        tiles = links.groupBy(*tile)
        return materialize(
            tiles.applyInArrow(_merge_tile, "_member BIGINT, _root BIGINT")
        )

    endpoints = ["node", "other_node"]
    hashed_endpoints = ", ".join(
        f"struct(xxhash64({endpoint}, {step}) AS lot, {endpoint} AS id)"
        for endpoint in endpoints
    )
    candidates = links.select(
        F.explode(F.array(endpoints)).alias("_member"), *endpoints
    )
    candidates = with_sql_columns(candidates, offer=f"least({hashed_endpoints})")
    labels = materialize(aggregate(candidates, ["_member"], _root="min(offer).id"))
    contracted = _relabel_endpoints(links, labels).filter("node != other_node")
    contracted = with_sql_columns(
        contracted,
        node="least(node, other_node)",
        other_node="greatest(node, other_node)",
    )
    label_merges = _merge_within_tiles(
        materialize(contracted.distinct()), tile, step + 1
    )

    labeled = materialize(
        map_to_component_ids(
            labels.withColumnRenamed("_root", "_name"), "_name", label_merges
        )
    )
    with_roots = salted_join(
        labeled, aggregate(labeled, ["_name"], _root="min(_member)"), ["_name"]
    )
    return materialize(with_roots.filter("_member != _root").drop("_name"))


def find_connected_components(links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the node-to-root mapping used by ``map_to_component_ids``.

    ``links`` must have the ``LINK_COLUMNS``: the cell and node id of each endpoint. Node ids must
    be unique, and a component's id is its minimum node id.
    """
    # Center tiles on the origin so that positive and negative indices converge to a single tile.
    tile_exprs = {
        name: f"shiftright({name} + {1 << (TILE_BITS - 1)}, {TILE_BITS})"
        for name in ("i", "j", "other_i", "other_j")
    }
    crosses_tiles = "(i != other_i OR j != other_j)"
    links = materialize(
        with_sql_columns(links.select(*by, *LINK_COLUMNS), **tile_exprs)
    )
    local_links = links.filter(f"NOT {crosses_tiles}").drop("other_i", "other_j")
    merges = _merge_within_tiles(local_links, [*by, "i", "j"])
    if links.filter(crosses_tiles).isEmpty():
        return merges
    cross_tile_merges = find_connected_components(
        _relabel_endpoints(links.filter(crosses_tiles), merges).distinct(), by
    )
    remapped = map_to_component_ids(
        merges.withColumnRenamed("_root", "_local"), "_local", cross_tile_merges
    )
    return remapped.withColumnRenamed("_local", "_root").unionByName(cross_tile_merges)


def label_adjacent_cells(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add an arbitrary ``region`` id shared by cells connected through sides or corners."""
    cells = materialize(with_sql_columns(cells, node="monotonically_increasing_id()"))
    nodes = cells.select(*by, "i", "j", "node")
    links = join_block_pairs(nodes, nodes, 1, by).filter("node < other_node")
    return map_to_component_ids(
        cells, "node", find_connected_components(links, by)
    ).withColumnRenamed("node", "region")
