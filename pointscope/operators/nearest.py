"""Exact k-nearest-neighbor joins with no distance limit.

Each probe is first searched within its own region. The local result gives an upper bound on the
distance to its true neighbors, and other regions are searched only if they lie within that bound.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from pointscope.arguments import validate_count
from pointscope.functions.geometry import BOX_AGGREGATES
from pointscope.kernels.batches import (
    to_list_array,
    get_coordinates,
    rank_within_group,
    append_columns,
)
from pointscope.kernels.kdtree import KDTree, choose_leaf_size
from pointscope.operators.regions import (
    assign_regions,
    repartition_round_robin,
    plan_regions,
)
from pointscope.plans.frames import aggregate, cogroup, with_sql_columns, extend_schema
from pointscope.plans.lineage import materialize
from pointscope.plans.sizing import get_shuffle_partitions
from pointscope.plans.skew import salted_join, salt_hot_keys, top_n_per_group

# Regions with many more probes than this are salted across several tasks.
GROUP_PROBES = 200_000

TARGET = "point_id LONG, x DOUBLE, y DOUBLE, copies LONG"

# Columns that a single-region search adds to a probe: its nearest neighbors in that region, the
# resulting search radius, and the other regions within that radius.
FINDINGS = "nearest ARRAY<STRUCT<dist: DOUBLE, point_id: LONG>>, _reach DOUBLE, _abroad ARRAY<LONG>"


def _search_region(
    probes: pa.Table, targets: pa.Table, k: int, regions: KDTree
) -> pa.Table:
    """Add the ``FINDINGS`` columns, limiting the search radius to each probe's ``_bound``."""
    (x, y), search_radius = get_coordinates(probes), probes["_bound"].to_numpy().copy()
    empty = np.empty(0, np.int64)
    probe_idx, ids, dist = empty, empty, np.empty(0)
    if len(x) and targets.num_rows:
        targets = targets.sort_by("point_id")
        repeats = np.minimum(targets["copies"].to_numpy(), k)
        targets = targets.take(np.repeat(np.arange(targets.num_rows), repeats))
        probe_idx, target_idx, dist = KDTree(
            *get_coordinates(targets), choose_leaf_size(k)
        ).nearest(x, y, k, search_radius)
        ids = targets["point_id"].to_numpy()[target_idx]
    is_kth = rank_within_group(probe_idx) == k - 1
    search_radius[probe_idx[is_kth]] = dist[is_kth]

    overlaps = [(empty, empty), *regions.leaves_in_reach(x, y, search_radius, k)]
    overlap_probe_idx, region = (np.concatenate(column) for column in zip(*overlaps))
    is_remote = region != probes["_region"].to_numpy()[overlap_probe_idx]
    neighbors = pa.StructArray.from_arrays([dist, ids], ["dist", "point_id"])
    return append_columns(
        probes,
        nearest=to_list_array(probe_idx, neighbors, len(x)),
        _reach=search_radius,
        _abroad=to_list_array(
            overlap_probe_idx[is_remote], pa.array(region[is_remote]), len(x)
        ),
    )


def _search_distinct_positions(
    probes: pa.Table, targets: pa.Table, k: int, regions: KDTree
) -> pa.Table:
    """Run ``_search_region`` once per distinct position; probes there share the same ``_bound``."""
    x, y = get_coordinates(probes)
    _, first_idx, position_idx = np.unique(
        x + 1j * y, return_index=True, return_inverse=True
    )
    results = _search_region(probes.take(first_idx), targets, k, regions)
    results = results.drop_columns(probes.column_names).take(position_idx)
    return append_columns(
        probes, **{c: results[c].combine_chunks() for c in results.column_names}
    )


class NeighborIndex:
    """Index of target points, partitioned by region, for k-nearest-neighbor searches.

    Searches add the column ``nearest``: up to ``k`` pairs ``(dist, point_id)`` in ascending order.
    """

    def __init__(
        self, targets: DataFrame, k: int, source: DataFrame, share: float = 1.0
    ):
        """Index ``point_id, x, y, copies``, with at most ``k`` rows per position.

        Each row represents ``copies`` points. Regions are planned from the ``source`` of the
        targets, which is cheaper to scan, or from a random fraction (``share``) of it.
        """
        validate_count("k", k, minimum=1)
        self._k = k
        self._regions = plan_regions(source, share)
        targets = targets.selectExpr(
            "bigint(point_id) AS point_id",
            "double(x) AS x",
            "double(y) AS y",
            "bigint(copies) AS copies",
        )
        self._targets = materialize(assign_regions(targets, self._regions))
        self._measure_regions()

    def search(self, probes: DataFrame, result_expr: str = "nearest") -> DataFrame:
        """Add ``nearest`` to rows with ``x`` and ``y`` columns, preserving duplicate rows.

        The SQL expression ``result_expr`` replaces the neighbor arrays as early as possible.
        """
        assigned = with_sql_columns(
            assign_regions(probes, self._regions), _bound="double('inf')"
        )
        return self.finish(self._visit(assigned), probes.columns, result_expr)

    def search_targets(self, result_expr: str = "nearest") -> DataFrame:
        """Run ``search`` with the targets as probes, including self-matches."""
        return self.finish(
            self.search_at_home(), ["point_id", "x", "y", "copies"], result_expr
        )

    def search_at_home(
        self,
        extend: Callable[[pa.Table], pa.Table] = lambda results: results,
        *fields: str,
    ) -> DataFrame:
        """Return the targets with the ``FINDINGS`` from their own regions, as input to ``finish``.

        ``extend`` may add extra ``fields`` while all the results for a region are in one task.
        """
        k, regions = self._k, self._regions

        def search(region_targets: pa.Table) -> pa.Table:
            probes = append_columns(
                region_targets, _bound=np.full(region_targets.num_rows, np.inf)
            )
            results = _search_region(probes, region_targets, k, regions)
            return extend(results.drop_columns(["_task", "_region", "_bound"]))

        groups = repartition_round_robin(
            self._targets, "_region", regions.n_leaves
        ).groupBy("_task", "_region")
        return groups.applyInArrow(search, ", ".join([TARGET, FINDINGS, *fields]))

    def _measure_regions(self) -> None:
        """Replace the sampled bounding boxes with those of all targets, so routing is exact."""
        region_stats = aggregate(
            self._targets, ["_region"], **BOX_AGGREGATES, n="count(*)"
        ).toArrow()
        boxes = np.tile(
            [[np.inf], [-np.inf], [np.inf], [-np.inf], [0]], self._regions.n_leaves
        )
        boxes[:, region_stats["_region"].to_numpy()] = [
            c.to_numpy() for c in region_stats.columns[1:]
        ]
        self._regions.set_leaf_boxes(*boxes)

    def _visit(self, probes: DataFrame) -> DataFrame:
        """Search each probe's ``_region`` and add the ``FINDINGS`` columns."""
        k, regions = self._k, self._regions
        probes, targets, keys = salt_hot_keys(
            probes, self._targets, ["_region"], GROUP_PROBES
        )
        n_tasks = max(
            regions.n_leaves, get_shuffle_partitions(probes) if keys[1:] else 1
        )
        probes, targets = (
            repartition_round_robin(side, " + ".join(keys), n_tasks)
            for side in (probes, targets)
        )
        schema = extend_schema(probes, FINDINGS)

        def search(region_probes: pa.Table, region_targets: pa.Table) -> pa.Table:
            # Timestamps arrive in the session time zone and must be returned in UTC.
            return _search_distinct_positions(
                region_probes, region_targets, k, regions
            ).cast(to_arrow_schema(schema))

        results = cogroup(probes, targets, ["_task", *keys]).applyInArrow(
            search, schema
        )
        return results.drop("_task", "_bound", *keys)

    def finish(
        self, local_results: DataFrame, columns: list[str], result_expr: str = "nearest"
    ) -> DataFrame:
        """Merge each probe's local results with those from other regions in its search radius."""
        routed = materialize(
            with_sql_columns(
                with_sql_columns(local_results, _travels="size(_abroad) > 0"),
                _answer=f"IF(_travels, NULL, {result_expr})",
                nearest="IF(_travels, nearest, NULL)",
                _reach="IF(_travels, _reach, NULL)",
            )
        )
        unresolved = routed.where("_travels")
        remote_probes = unresolved.selectExpr(
            "x", "y", "_reach", "explode(_abroad) AS _region"
        )
        remote_probes = aggregate(
            remote_probes, ["x", "y", "_region"], _bound="max(_reach)"
        )
        remote_results = aggregate(
            self._visit(remote_probes),
            ["x", "y"],
            _more="flatten(collect_list(nearest))",
        )
        joined = salted_join(
            unresolved.select(*columns, "nearest"), remote_results, ["x", "y"]
        )
        top_k_sql = f"slice(sort_array(concat(nearest, _more)), 1, {self._k})"
        merged = with_sql_columns(joined, nearest=top_k_sql).drop("_more")
        resolved = routed.where("NOT _travels").select(*columns, "_answer")
        return with_sql_columns(merged, nearest=result_expr).union(resolved)


def nearest_neighbors(probes: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Join each probe to its ``k`` nearest points, adding ``neighbor_rank, neighbor_id, dist``."""
    # Only the k lowest ids at a position can be neighbors, so drop the remaining duplicates.
    candidates = top_n_per_group(
        points.select("point_id", "x", "y"), ["x", "y"], "point_id", k, "_copy"
    )
    results = NeighborIndex(with_sql_columns(candidates, copies="1"), k, points).search(
        probes
    )
    ranked = results.select(
        *probes.columns, F.posexplode("nearest").alias("_place", "_hit")
    )
    neighbor_columns = {
        "neighbor_rank": "_place + 1",
        "neighbor_id": "_hit.point_id",
        "dist": "_hit.dist",
    }
    return with_sql_columns(ranked, **neighbor_columns).drop("_place", "_hit")
