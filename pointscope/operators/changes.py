"""Apply a change log of inserts, position updates and deletes to a table of points."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pointscope.operators.outliers import (
    CLIQUE_COLUMNS,
    MAX_SPARSE_M,
    exact_outliers,
    outlier_candidates,
)
from pointscope.operators.pairs import prefilter_near_probes, join_within_radius
from pointscope.operators.points import filter_valid_points
from pointscope.plans.frames import aggregate, with_sql_columns, union_all
from pointscope.plans.lineage import materialize
from pointscope.plans.skew import top_n_per_group

# The ``move`` column is -1 for removed rows, 1 for added rows and 0 for unchanged rows.
MOVE_FILTER_BY_STATE = {"old": "<= 0", "new": ">= 0"}


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each point, breaking ties by highest ``change_id``."""
    order = "changed_at DESC, change_id DESC"
    return top_n_per_group(changes, ["point_id"], order, 1, "_place").drop("_place")


def _flag_outliers(
    unchanged: DataFrame, deltas: DataFrame, d: float, m: int
) -> DataFrame:
    """Return ``point_id, out_old, out_new`` for rows that are outliers in the old or new state."""
    all_rows = with_sql_columns(unchanged, move="0").unionByName(deltas)
    if (
        m > MAX_SPARSE_M
    ):  # candidates can be densely clustered, making the radius join too expensive
        return union_all(
            exact_outliers(
                all_rows.filter(f"move {move_filter}").drop("move"), d, m
            ).selectExpr("point_id", f"true AS out_{state}")
            for state, move_filter in MOVE_FILTER_BY_STATE.items()
        )
    # Adding rows can only increase neighbor counts, so any outlier is also an outlier among the
    # rows with the same ``move`` value.
    candidates = union_all(
        [
            with_sql_columns(
                outlier_candidates(unchanged, d, m).drop(*CLIQUE_COLUMNS), move="0"
            ),
            exact_outliers(deltas, d, m, ["move"]).drop("neighbors").distinct(),
        ]
    )
    flag_exprs = {
        f"out_{state}": f"move {move_filter} AND count_if(other_move {move_filter}) <= {m}"
        for state, move_filter in MOVE_FILTER_BY_STATE.items()
    }
    flagged = aggregate(
        join_within_radius(candidates, all_rows.drop("point_id"), d),
        candidates.columns,
        **flag_exprs,
    )
    return flagged.filter("out_old OR out_new").select("point_id", *flag_exprs)


def outlier_status_changes(
    points: DataFrame, changes: DataFrame, d: float, m: int
) -> DataFrame:
    """Return the points that are outliers either before or after the changes, but not both.

    ``old_status`` and ``new_status`` are 'outlier', 'inlier', or 'absent' for a point without a
    valid position.
    """
    latest_changes = materialize(get_latest_changes(changes))
    old_points = points.select("point_id", "x", "y")
    upserts = filter_valid_points(latest_changes.filter("NOT is_delete")).select(
        old_points.columns
    )
    applied_changes = latest_changes.filter("change_id IS NOT NULL")
    removed = old_points.join(applied_changes, "point_id", "semi")
    deltas = materialize(
        with_sql_columns(removed, move="-1").union(with_sql_columns(upserts, move="1"))
    )
    # Only points within d of a change can change status, and all their neighbors lie within 2 * d of it.
    unchanged = materialize(
        prefilter_near_probes(old_points, deltas, 2 * d).join(
            applied_changes, "point_id", "anti"
        )
    )
    # Unchanged points exist in both states, so only changed points need presence flags.
    presence = deltas.selectExpr("point_id", "move < 0 AS in_old", "move > 0 AS in_new")
    flags = union_all([_flag_outliers(unchanged, deltas, d, m), presence])
    statuses = aggregate(
        flags,
        ["point_id"],
        **{
            f"{state}_status": f"CASE WHEN bool_or(out_{state}) THEN 'outlier' "
            f"WHEN NOT bool_or(in_{state}) THEN 'absent' ELSE 'inlier' END"
            for state in MOVE_FILTER_BY_STATE
        },
    )
    return statuses.filter("(old_status = 'outlier') != (new_status = 'outlier')")
