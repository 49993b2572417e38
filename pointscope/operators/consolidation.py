"""Distributed site selection that gives the same result as sequential greedy set cover.

Points covered by the same set of sites form one weighted *patch*. A site's *gain*, the total weight
of its uncovered patches, never increases. A site that outranks all others on each of its uncovered
patches is therefore guaranteed to be selected with that gain, regardless of other selections. In
each round, groups of nearby sites make all such selections in parallel, and only dependencies that
cross groups require another round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pointscope.functions.geometry import COORDINATE_LIMIT, MIN_RADIUS, operand
from pointscope.kernels.set_cover import settle_sites
from pointscope.operators.coverage import filter_active_sites, covered_positions
from pointscope.plans.frames import merge_counts, aggregate, with_sql_columns
from pointscope.plans.lineage import materialize, scratch_scope
from pointscope.plans.skew import salted_join, top_n_per_group

# Target number of (site, patch) rows per group. Sites with more rows are evaluated by aggregation.
GROUP_ROWS = 250_000

# Initial tile side length, as a multiple of the median reach. The length doubles each round.
FIRST_TILE_REACHES = 256


def _build_coverage_patches(sites: DataFrame, points: DataFrame) -> DataFrame:
    """Return ``site_id, patch, weight`` for each patch that a site covers."""
    coverage = materialize(covered_positions(sites, points))
    # Identify each set of sites by a 128-bit digest to avoid collecting lists of site ids.
    digest_exprs = {
        f"digest{seed}": f"bit_xor(xxhash64({seed}, site_id))" for seed in (0, 1)
    }
    positions = aggregate(coverage, ["x", "y", "copies"], **digest_exprs)
    patches = aggregate(
        positions, list(digest_exprs), example="min(struct(x, y))", weight="sum(copies)"
    )
    patches = patches.selectExpr(
        "example.*", "weight", "monotonically_increasing_id() AS patch"
    )
    coverage = salted_join(coverage, materialize(patches), ["x", "y"])
    return coverage.select("site_id", "patch", "weight")


def _group_sites(coverage: DataFrame, sites: DataFrame, side: float) -> DataFrame:
    """Group sites by tile and return ``site_id, gain, is_wide, team``.

    ``team`` is the group key. Tiles with too many rows are hash-partitioned into several groups.
    """
    gains = aggregate(coverage, ["site_id"], gain="sum(weight)", n_rows="count(*)")
    tile_indices = ", ".join(f"floor({axis} / {operand(side)} + 0.5)" for axis in "xy")
    tiled = gains.join(
        sites.selectExpr("site_id", f"xxhash64({tile_indices}) AS tile"), "site_id"
    )
    tiled = materialize(with_sql_columns(tiled, is_wide=f"n_rows > {GROUP_ROWS}"))
    group_counts = aggregate(
        tiled, ["tile"], n_teams=f"1 + sum(if(is_wide, 0, n_rows)) DIV {GROUP_ROWS}"
    )
    group_key = "xxhash64(tile, is_wide, if(is_wide, site_id, pmod(xxhash64(site_id), n_teams)))"
    grouped = with_sql_columns(
        salted_join(tiled, group_counts, ["tile"]), team=group_key
    )
    return grouped.select("site_id", "gain", "is_wide", "team")


def _with_best_competitor(candidates: DataFrame) -> DataFrame:
    """Add the top-ranked site from any other group on the same patch, with gain 0 if there is none."""
    best_per_group = aggregate(
        candidates,
        ["patch", "team"],
        bid="min(struct(-gain AS priority, site_id, team))",
    )
    ranked = top_n_per_group(best_per_group, ["patch"], "bid", 2, "place")
    top_two = aggregate(
        ranked, ["patch"], top="min(bid)", next="min(if(place = 2, bid, NULL))"
    )
    joined = with_sql_columns(
        salted_join(candidates, top_two, ["patch"]),
        rival="if(top.team = team, next, top)",
    )
    return joined.selectExpr(
        *candidates.columns,
        "coalesce(-rival.priority, 0) AS rival_gain",
        "coalesce(rival.site_id, site_id) AS rival_id",
    )


def _select_dominant_sites(
    coverage: DataFrame, sites: DataFrame, side: float
) -> DataFrame:
    """Return ``site_id, n_added`` for one round, always including the top-ranked site overall."""
    candidates = materialize(
        salted_join(coverage, _group_sites(coverage, sites, side), ["site_id"])
    )
    candidates = _with_best_competitor(candidates)
    groups = candidates.filter("NOT is_wide").groupBy("team")
    selected = groups.applyInArrow(settle_sites, "site_id BIGINT, n_added BIGINT")
    is_dominant = "bool_and(rival_gain + int(rival_id < site_id) <= gain)"
    wide_sites = aggregate(
        candidates.filter("is_wide"), ["site_id", "gain"], wins=is_dominant
    )
    return selected.union(wide_sites.filter("wins").drop("wins"))


def consolidate_sites(sites: DataFrame, points: DataFrame) -> DataFrame:
    """Select a subset of sites with the same total coverage; return ``site_id, is_kept, n_added``.

    Greedily selects the site that covers the most uncovered points, breaking ties by lowest id,
    until no site adds coverage. ``n_added`` is the number of newly covered points, or 0 for
    redundant sites. Sites whose reach is not a number from 0 to 1e9 are excluded.
    """
    spark = sites.sparkSession
    sites = filter_active_sites(sites)
    median_reach = sites.selectExpr("percentile_approx(nullif(reach, 0), 0.5)").first()[
        0
    ]
    side = FIRST_TILE_REACHES * max(median_reach or 0.0, MIN_RADIUS)
    with scratch_scope(spark) as retain_result:
        with scratch_scope(spark) as retain:
            coverage = retain(_build_coverage_patches(sites, points))
        round_counts = [sites.selectExpr("site_id", "0L AS n_added")]
        while not coverage.isEmpty():
            with scratch_scope(spark) as retain:
                round_counts.append(
                    retain(_select_dominant_sites(coverage, sites, side))
                )
                covered_patches = salted_join(
                    coverage, round_counts[-1], ["site_id"], "semi"
                ).select("patch")
                coverage = retain(
                    salted_join(coverage, covered_patches.distinct(), ["patch"], "anti")
                )
            side = min(2 * side, 4 * COORDINATE_LIMIT)
        totals = merge_counts(round_counts, ["site_id"], "n_added")
        return retain_result(
            totals.selectExpr("site_id", "n_added > 0 AS is_kept", "n_added")
        )
