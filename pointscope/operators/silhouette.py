"""Per-cluster silhouette scores (Rousseeuw, 1987), estimated without all pairwise distances.

Points are binned into a fine grid around their cluster's mean, with cells that grow with distance
from the mean. Each cluster's cells are then reduced to a fixed number of weighted centroids, called
*proxies*. The errors from replacing points with their centroid cancel to first order. Unlike
sampling, this cannot miss the few distant points that may dominate a mean distance.

Each cluster is compared only with its candidate nearest clusters (the ``rival`` column). The mean
distance to a cluster is at least the distance to its mean, and at most that distance plus its
spread. These bounds prune all but a few neighboring clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from pointscope.arguments import validate_count
from pointscope.functions.geometry import distance
from pointscope.kernels.silhouette import (
    build_proxies,
    is_nearest_cluster_candidate,
    mean_silhouette,
)
from pointscope.operators.centers import nearest_center
from pointscope.operators.nearest import nearest_neighbors
from pointscope.plans.frames import aggregate, with_sql_columns, union_all
from pointscope.plans.lineage import materialize, scratch_scope
from pointscope.plans.sizing import get_shuffle_partitions
from pointscope.plans.skew import salted_join

# Cluster statistics are broadcast for up to this many clusters. Above that, shuffle joins are used.
MAX_BROADCAST_CLUSTERS = 2_000

# The search for neighboring clusters starts with this many nearest means and grows by this factor.
SEARCH_WIDTH = 8

# A cell's side is at most its distance from the cluster mean divided by this. No point lies farther
# than n times the spread, so a cluster has at most about 150,000 cells per doubling of n.
FINENESS = 128

CLUSTER = ["center_rank"]


def _to_matrix(table: pa.Table, *columns: str) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in columns])


def _aggregate_cluster_cells(
    members: DataFrame, can_broadcast: bool
) -> tuple[DataFrame, DataFrame]:
    """Return per-cluster statistics and each cluster's weighted grid cells.

    The statistics are ``n_points``, the mean, and ``spread`` (the average distance from the mean).
    """

    def join_to_members(cluster_stats: DataFrame) -> DataFrame:
        if can_broadcast:
            return members.join(F.broadcast(cluster_stats), CLUSTER)
        return salted_join(members, cluster_stats, CLUSTER)

    means = aggregate(members, CLUSTER, mean_x="avg(x)", mean_y="avg(y)")
    dist_to_mean = distance("x", "y", "mean_x", "mean_y")
    shapes = aggregate(
        join_to_members(means),
        means.columns,
        n_points="count(*)",
        spread=f"avg({dist_to_mean})",
    )
    shapes = materialize(shapes)
    cell_size = f"pow(2, floor(log2(greatest({dist_to_mean}, spread / 2, 1e-150D) / {FINENESS})))"
    binned = with_sql_columns(join_to_members(shapes), side=cell_size)
    binned = with_sql_columns(
        binned, i="floor((x - mean_x) / side)", j="floor((y - mean_y) / side)"
    )
    cell_keys = [*CLUSTER, "side", "i", "j"]
    cells = aggregate(binned, cell_keys, x="avg(x)", y="avg(y)", weight="count(*)")
    return shapes, cells.drop("side", "i", "j")


def _group_by_cluster(rows: DataFrame) -> GroupedData:
    """Group by cluster, using all shuffle partitions.

    The groups are compute-heavy, so Spark must not coalesce the partitions based on byte size.
    """
    return rows.repartition(get_shuffle_partitions(rows), *CLUSTER).groupBy(CLUSTER)


def _build_cluster_proxies(cells: DataFrame, n_proxies: int) -> DataFrame:
    """Return each cluster's ``proxies`` as a flattened array of ``x, y, weight`` triples."""

    def summarize_cluster(cluster: pa.Table) -> pa.Table:
        sorted_cells = cluster.sort_by([("x", "ascending"), ("y", "ascending")])
        proxies = build_proxies(_to_matrix(sorted_cells, "x", "y", "weight"), n_proxies)
        return pa.table(
            {"center_rank": cluster["center_rank"][:1], "proxies": [proxies.ravel()]}
        )

    schema = "center_rank INT, proxies ARRAY<DOUBLE>"
    return materialize(_group_by_cluster(cells).applyInArrow(summarize_cluster, schema))


def _unflatten_proxies(proxies: pa.ListScalar) -> np.ndarray:
    return proxies.values.to_numpy().reshape(-1, 3)


def _neighbor_clusters_by_broadcast(
    shapes: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Return candidate ``center_rank, rival`` pairs by comparing every proxy with all clusters."""
    stats_table = shapes.toArrow()
    ranks = stats_table["center_rank"].to_numpy()
    cluster_stats = _to_matrix(stats_table, "mean_x", "mean_y", "spread")

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rank, proxies in chain.from_iterable(
            zip(*batch.columns) for batch in batches
        ):
            is_other = ranks != rank.as_py()
            candidates = ranks[is_other][
                is_nearest_cluster_candidate(
                    _unflatten_proxies(proxies), cluster_stats[is_other]
                )
            ]
            yield pa.record_batch(
                {"center_rank": pa.repeat(rank, len(candidates)), "rival": candidates}
            )

    return summaries.mapInArrow(find_candidates, "center_rank INT, rival INT")


def _neighbor_clusters_by_search(shapes: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return candidate ``center_rank, rival`` pairs using k-NN joins of proxies to cluster means.

    A proxy's search is repeated with a larger ``k`` while its ``k``-th result is still a candidate.
    """
    means = shapes.selectExpr("center_rank AS point_id", "mean_x AS x", "mean_y AS y")
    spreads = shapes.selectExpr("bigint(center_rank) AS neighbor_id", "spread")
    to_position_sql = "i -> struct(proxies[i] AS x, proxies[i + 1] AS y)"
    positions_sql = f"array_distinct(transform(sequence(0, size(proxies) - 3, 3), {to_position_sql}))"
    probes = summaries.selectExpr("center_rank", f"inline({positions_sql})")
    upper_bound_sql = "min(IF(neighbor_id = center_rank, NULL, dist + spread))"
    upper_bound_sql += " OVER (PARTITION BY center_rank, x, y)"
    results, k = [], 1
    while not results or not probes.isEmpty():
        k *= SEARCH_WIDTH
        nearest = materialize(nearest_neighbors(probes, means, k))
        with_bounds = with_sql_columns(
            salted_join(nearest, spreads, ["neighbor_id"]), reach=upper_bound_sql
        )
        results.append(materialize(with_bounds.filter("dist <= reach")))
        probes = results[-1].filter(f"neighbor_rank = {k}").select(probes.columns)
    pairs = union_all(results).selectExpr("center_rank", "int(neighbor_id) AS rival")
    return pairs.filter("rival != center_rank").distinct()


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute one cluster's silhouette, streaming its neighbors in batches to bound memory use."""
    first_batch = next(batches)
    neighbor_proxies = (
        _unflatten_proxies(p)
        for batch in chain([first_batch], batches)
        for p in batch["rival_proxies"]
    )
    score = mean_silhouette(
        _unflatten_proxies(first_batch["proxies"][0]), neighbor_proxies
    )
    yield pa.record_batch(
        {"center_rank": first_batch["center_rank"][:1], "silhouette": [score]}
    )


def cluster_silhouette(
    points: DataFrame, centers: DataFrame, n_proxies: int = 1024
) -> DataFrame:
    """Return ``center_rank, n_points, silhouette`` for each non-empty cluster.

    Points are assigned to their nearest center. A point's silhouette is ``(b - a) / max(a, b)``,
    where ``a`` is its mean distance to the rest of its cluster and ``b`` is its smallest mean
    distance to another cluster; a singleton cluster scores 0. The count is exact. The cluster's
    mean silhouette is an estimate that improves with ``n_proxies``, and is null if there is no
    other cluster. Any number of centers is supported.
    """
    validate_count("n_proxies", n_proxies, minimum=1)
    can_broadcast = centers.count() <= MAX_BROADCAST_CLUSTERS
    find_neighbor_clusters = (
        _neighbor_clusters_by_broadcast
        if can_broadcast
        else _neighbor_clusters_by_search
    )
    with scratch_scope(points.sparkSession) as keep:
        members = materialize(
            nearest_center(points.select("x", "y"), centers).drop("dist")
        )
        shapes, cells = _aggregate_cluster_cells(members, can_broadcast)
        summaries = _build_cluster_proxies(cells, n_proxies)
        neighbor_summaries = summaries.selectExpr(
            "center_rank AS rival", "proxies AS rival_proxies"
        )
        cluster_pairs = (
            find_neighbor_clusters(shapes, summaries)
            .join(neighbor_summaries, "rival")
            .join(summaries, CLUSTER)
        )
        scores = _group_by_cluster(cluster_pairs).applyInArrow(
            _score, "center_rank INT, silhouette DOUBLE"
        )
        return keep(
            shapes.select("center_rank", "n_points").join(scores, CLUSTER, "left")
        )
