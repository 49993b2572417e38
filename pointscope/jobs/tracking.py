"""Track density-based clusters across days as they appear, merge, split and disappear."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pointscope.arguments import validate_radius
from pointscope.functions.geometry import MIN_RADIUS
from pointscope.functions.time import utc_date
from pointscope.operators.clusters import build_partial_clusters
from pointscope.operators.components import (
    find_connected_components,
    map_to_component_ids,
)
from pointscope.plans.frames import (
    merge_counts,
    aggregate,
    prefix_other_columns,
    with_sql_columns,
)
from pointscope.plans.lineage import materialize, scratch_scope
from pointscope.plans.skew import salted_join
from pointscope.sources.store import Store, Table

CLUSTERS = Table(
    "tracked_clusters",
    "cluster_id BIGINT, observed_day DATE, n_points BIGINT, n_before BIGINT, n_after BIGINT, "
    "track_id BIGINT",
)
LINKS = Table(
    "cluster_links", "observed_day DATE, cluster_id BIGINT, next_cluster_id BIGINT"
)

DAY_KEYS = ["observed_day"]


def _build_daily_clusters(partial_clusters: DataFrame, merges: DataFrame) -> DataFrame:
    """Return each day's clusters (``node``) with ``n_points`` and their lowest-id point's cell."""
    cells = partial_clusters.filter("kind = 'cell'")
    keys = ["node", *DAY_KEYS]
    cell_aggs = {axis: f"min_by({axis}, lowest)" for axis in "ij"}
    nodes = materialize(
        aggregate(cells, keys, size="sum(size)", lowest="min(lowest)", **cell_aggs)
    )
    labeled = map_to_component_ids(nodes, "node", merges)
    return materialize(aggregate(labeled, keys, n_points="sum(size)", **cell_aggs))


def _link_consecutive_days(partial_clusters: DataFrame, merges: DataFrame) -> DataFrame:
    """Return distinct links from each day's clusters (``node``) to the next's (``other_node``)."""
    edges = partial_clusters.filter("kind = 'overnight'").select(
        *DAY_KEYS, "node", "other_node"
    )
    return materialize(
        map_to_component_ids(
            map_to_component_ids(edges, "node", merges), "other_node", merges
        ).distinct()
    )


def _with_track_ids(clusters: DataFrame, links: DataFrame) -> DataFrame:
    cluster_cells = clusters.select("node", "i", "j")
    links_with_cells = salted_join(
        salted_join(links, cluster_cells, ["node"]),
        prefix_other_columns(cluster_cells),
        ["other_node"],
    )
    tracked = map_to_component_ids(
        with_sql_columns(clusters, track_id="node"),
        "track_id",
        find_connected_components(links_with_cells),
    )
    endpoints = [
        links.selectExpr("node", "1 AS n_after"),
        links.selectExpr("other_node AS node", "1 AS n_before"),
    ]
    degrees = merge_counts([cluster_cells, *endpoints], ["node"], "n_before", "n_after")
    return tracked.join(degrees, "node").selectExpr(
        "node AS cluster_id", *DAY_KEYS, "n_points", "n_before", "n_after", "track_id"
    )


def track_clusters(points: DataFrame, d: float, m: int, store: Store) -> DataFrame:
    """Write ``CLUSTERS`` and their ``LINKS`` in one commit, and return the clusters.

    A point is a core point if more than ``m`` points from the same UTC day lie within ``d``. A
    cluster is a connected component of one day's core points, with edges of length at most ``d``,
    and is identified by its lowest point id. Clusters on consecutive days are linked if two of
    their core points are within ``d``. ``n_before`` and ``n_after`` count those links, and
    ``track_id`` is the lowest cluster id reachable through them. Points with a null timestamp are
    ignored. All days are processed together on a cell grid.
    """
    validate_radius("d", d, minimum=MIN_RADIUS)
    timestamped_df = points.filter("observed_at IS NOT NULL")
    dated_df = timestamped_df.selectExpr(
        "point_id", "x", "y", f"{utc_date('observed_at')} AS observed_day"
    )
    with scratch_scope(store.spark), store.commit() as commit:
        partial_clusters, merges = build_partial_clusters(dated_df, d, m, *DAY_KEYS)
        links = _link_consecutive_days(partial_clusters, merges)
        commit.replace(
            CLUSTERS,
            _with_track_ids(_build_daily_clusters(partial_clusters, merges), links),
        )
        commit.replace(LINKS, links.toDF(*DAY_KEYS, "cluster_id", "next_cluster_id"))
    return store.read(CLUSTERS)
