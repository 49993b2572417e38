"""Point coverage by discs centered on existing sites or on selected representatives."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pointscope.arguments import validate_radius
from pointscope.functions.geometry import (
    COORDINATE_LIMIT,
    MIN_RADIUS,
    clique_reach,
    operand,
)
from pointscope.operators.neighbors import count_matches, match_discs
from pointscope.operators.outliers import CLIQUE_COLUMNS, assign_cliques
from pointscope.operators.pairs import anti_join_within_radius, join_within_radius
from pointscope.operators.points import distinct_points
from pointscope.plans.frames import merge_counts, aggregate, with_sql_columns, union_all
from pointscope.plans.lineage import materialize, scratch_scope
from pointscope.plans.skew import salted_join

# Sites whose reaches differ by less than this factor are searched on the same tiles.
REACH_CLASS_RATIO = 8


def _compute_reach_bounds(sites: DataFrame) -> list[float]:
    """Return ascending upper bounds for bucketing sites by reach.

    Each bucket requires a copy of the positions, so the number of buckets is kept small.
    """
    clamped_reach = f"greatest(reach, {operand(MIN_RADIUS)})"
    binned_sites = with_sql_columns(sites, octave=f"ceil(log2({clamped_reach}))")
    # Collects at most 51 rows: one per power of two between the minimum radius and maximum reach.
    log_bins = aggregate(
        binned_sites, ["octave"], widest=f"max({clamped_reach})", n="count(*)"
    ).collect()
    n_sites = n_remaining = sum(log_bin.n for log_bin in log_bins)
    bounds = [max((log_bin.widest for log_bin in log_bins), default=MIN_RADIUS)]
    for log_bin in sorted(log_bins, reverse=True):
        # Searching a few short-reach sites on large tiles is cheaper than adding a bucket for them.
        if (
            log_bin.widest * REACH_CLASS_RATIO <= bounds[0]
            and n_remaining > n_sites / 10
        ):
            bounds.insert(0, log_bin.widest)
        n_remaining -= log_bin.n
    return bounds


def filter_active_sites(sites: DataFrame) -> DataFrame:
    """Return the sites whose ``reach`` is a number from 0 to 1e9."""
    return sites.filter(f"reach >= 0 AND reach <= {operand(COORDINATE_LIMIT)}")


def covered_positions(sites: DataFrame, points: DataFrame) -> DataFrame:
    """Return ``site_id, x, y, copies`` for each position that an active site covers.

    Sites with the same position and reach are deduplicated, keeping the lowest id.
    """
    discs = aggregate(sites, ["x", "y", "reach"], site_id="min(site_id)")
    matches = match_discs(discs, points, _compute_reach_bounds(sites))
    position_cols = ["x", "y", "copies"]
    pair_matches = matches.pairs.selectExpr(
        "site_id", *(f"other_{name} AS {name}" for name in position_cols)
    )
    box_matches = (
        salted_join(members, hits.select("_tile", "site_id"), ["_tile"])
        for hits, members in matches.boxes
    )
    return union_all([pair_matches, *box_matches]).select("site_id", *position_cols)


def site_coverage(sites: DataFrame, points: DataFrame) -> DataFrame:
    """Count the points each site covers, in total (``n_covered``) and exclusively (``n_only``).

    A site covers the points within its ``reach``. Sites whose reach is not a number from 0 to 1e9
    are excluded.
    """
    sites = filter_active_sites(sites)
    disc_keys = ["x", "y", "reach"]
    discs = aggregate(sites, disc_keys, site_id="min(site_id)", n_sites="count(*)")
    matches = match_discs(discs, points, _compute_reach_bounds(sites))

    site_aggs = {"site_id": "min(site_id)", "n_sites": "sum(n_sites)"}
    coverage_parts = [
        matches.pairs.selectExpr(
            *site_aggs, "other_x AS x", "other_y AS y", "other_copies AS copies"
        ),
        *(
            salted_join(members, aggregate(hits, ["_tile"], **site_aggs), ["_tile"])
            for hits, members in matches.boxes
        ),
    ]
    position_coverage = aggregate(
        union_all(coverage_parts), ["x", "y", "copies"], **site_aggs
    )
    exclusive = position_coverage.filter("n_sites = 1").selectExpr(
        "site_id", "copies AS n_only"
    )
    covered = salted_join(
        sites,
        count_matches(matches, disc_keys, {"n_covered": "reach"}),
        disc_keys,
        "left",
    )
    return merge_counts([covered, exclusive], ["site_id"], "n_covered", "n_only")


def choose_representatives(points: DataFrame, d: float) -> DataFrame:
    """Select points more than ``d`` apart such that every point is within ``d`` of one of them.

    Clique cells are colored so that cells of the same color are more than ``d`` apart. For each
    color in turn, every cell selects its lowest-id uncovered point, which covers the whole cell.
    """
    validate_radius("d", d, minimum=MIN_RADIUS)
    stride = clique_reach(d) + 1
    cliques = assign_cliques(distinct_points(points).drop("copies"), d)
    uncovered = with_sql_columns(
        cliques, _color=f"pmod(_ci, {stride}) * {stride} + pmod(_cj, {stride})"
    )
    min_id_aggs = {
        "point_id": "min(point_id)",
        "x": "min_by(x, point_id)",
        "y": "min_by(y, point_id)",
    }
    representatives = []
    with scratch_scope(points.sparkSession) as retain_result:
        for color in range(stride * stride):
            selected = aggregate(
                uncovered.filter(f"_color = {color}"), CLIQUE_COLUMNS, **min_id_aggs
            )
            remaining = materialize(anti_join_within_radius(uncovered, selected, d))
            representatives.append(remaining.filter(f"_color = {color}"))
            uncovered = remaining.filter(f"_color > {color}")
        return retain_result(union_all(representatives).select("point_id", "x", "y"))


def radius_net(points: DataFrame, d: float) -> DataFrame:
    """Assign each point to its nearest representative from ``choose_representatives``.

    Returns ``point_id, representative_id, dist``.
    """
    points = points.select("point_id", "x", "y")
    pairs = join_within_radius(choose_representatives(points, d), points, d)
    nearest = aggregate(pairs, ["other_point_id"], _best="min(struct(dist, point_id))")
    return nearest.selectExpr(
        "other_point_id AS point_id",
        "_best.point_id AS representative_id",
        "_best.dist AS dist",
    )
