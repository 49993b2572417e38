"""Iterative outlier removal (peeling) until every remaining point has enough remaining neighbors.

A thin line of points can take thousands of rounds to peel, too many to run one Spark job per round.
Instead, each square *area* runs all rounds locally, assuming that outside points remain unless
their removal has been reported. Areas then exchange the removal rounds of their boundary points,
and only areas that received updates are recomputed. Removal rounds can only decrease, and they
converge to the exact values.
"""

from __future__ import annotations

import itertools

import pyarrow as pa
from pyspark.sql import DataFrame

from pointscope.arguments import validate_count, validate_radius
from pointscope.functions.geometry import MIN_RADIUS, tile_key
from pointscope.kernels.graphs import peel_low_degree_nodes
from pointscope.operators.outliers import count_around_candidates, outlier_candidates
from pointscope.operators.pairs import join_within_radius
from pointscope.plans.frames import aggregate, cogroup, with_sql_columns, union_all
from pointscope.plans.lineage import materialize, scratch_scope

# An area is AREA_WIDTH / (m + 1) clique cells wide, which bounds the number of links it contains.
AREA_WIDTH = 1_024


def _build_candidate_links(points: DataFrame, d: float, m: int) -> DataFrame:
    """Return the neighbor pairs among candidates for removal.

    Points in a clique of more than ``m`` points are never removed, so they are not candidates.
    """
    area_width = max(AREA_WIDTH // (m + 1), 1)
    candidate_counts = count_around_candidates(
        outlier_candidates(points, d, m), points, d
    )
    area_key = tile_key(f"floor(_ci / {area_width})", f"floor(_cj / {area_width})")
    candidates = materialize(
        candidate_counts.selectExpr(
            "point_id", "x", "y", "neighbors", f"{area_key} AS area"
        )
    )
    pairs = join_within_radius(candidates, candidates.drop("neighbors"), d)
    return pairs.select("area", "point_id", "neighbors", "other_area", "other_point_id")


def _peel_areas_until_stable(links: DataFrame, m: int) -> DataFrame:
    """Peel each area locally and propagate boundary removals between areas until convergence."""

    def peel_area(links: pa.Table, external_removals: pa.Table) -> pa.Table:
        removed = peel_low_degree_nodes(
            *(
                links[name].to_numpy()
                for name in ("point_id", "neighbors", "other_point_id")
            ),
            m,
            *(
                external_removals[name].to_numpy()
                for name in ("point_id", "peel_round")
            ),
        )
        return pa.table(list(removed), ["point_id", "peel_round", "neighbors"])

    external_neighbors = links.filter("area != other_area").selectExpr(
        "area", "other_point_id AS point_id"
    )
    known_removals = with_sql_columns(external_neighbors, peel_round="0").limit(0)
    active_links, external_removals, results = links, known_removals, []
    for iteration in itertools.count():
        external_removals = aggregate(
            external_removals, ["area", "point_id"], peel_round="min(peel_round)"
        )
        areas = cogroup(active_links, external_removals, ["area"])
        removed = areas.applyInArrow(
            peel_area, "point_id BIGINT, peel_round INT, neighbors BIGINT"
        )
        results.append(with_sql_columns(materialize(removed), _turn=str(iteration)))
        reported_removals = external_neighbors.join(results[-1], "point_id").select(
            known_removals.columns
        )
        updates = materialize(reported_removals.subtract(known_removals))
        if updates.isEmpty():
            break
        known_removals = known_removals.union(updates)
        active_links, external_removals = (
            df.join(updates, "area", "semi") for df in (links, known_removals)
        )
    return aggregate(
        union_all(results),
        ["point_id"],
        peel_round="max_by(peel_round, _turn)",
        neighbors="max_by(neighbors, _turn)",
    )


def peel_outliers(points: DataFrame, d: float, m: int) -> DataFrame:
    """Return the points removed by peeling: ``point_id, peel_round, neighbors``.

    ``peel_round`` starts at 1, and ``neighbors`` is the remaining neighbor count at removal.
    """
    validate_radius("d", d, minimum=MIN_RADIUS)
    validate_count("m", m)
    with scratch_scope(points.sparkSession) as keep:
        links = materialize(
            _build_candidate_links(points.select("point_id", "x", "y"), d, m)
        )
        return keep(_peel_areas_until_stable(links, m))
