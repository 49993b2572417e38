"""Tests for daily clusters and their links against manual and brute-force results."""

from datetime import date

import numpy as np

from pointscope.jobs import tracking
from pointscope.operators import clusters
from tests import brute_force
from tests.samples import PointSet, collect_sorted
from tests.traffic import bytes_per_point


def _run_tracking(spark, store, point_set, days, d, m):
    rows = list(zip(point_set.ids.tolist(), *point_set.xy.T.tolist(), days))
    points = spark.createDataFrame(
        rows, "point_id BIGINT, x DOUBLE, y DOUBLE, day BIGINT"
    )
    day_boundary_expr = "timestamp_seconds(day * 86400 + pmod(point_id, 2) * 86399)"
    points = points.selectExpr("*", f"{day_boundary_expr} AS observed_at")
    cluster_rows = tracking.track_clusters(points, d, m, store).collect()
    history = sorted(
        (cluster_id, (day - date(1970, 1, 1)).days, *rest)
        for cluster_id, day, *rest in cluster_rows
    )
    return history, collect_sorted(
        store.read(tracking.LINKS), "cluster_id", "next_cluster_id"
    )


def test_tracking_handles_cluster_merge_missing_day_and_empty_rerun(spark, store):
    point_set = PointSet.of([(x, 0) for x in (0, 0, 10, 10, 5, 5, 5, 5, 5)])
    history, links = _run_tracking(
        spark, store, point_set, [0, 0, 0, 0, 1, 1, 3, 3, None], 5.0, 1
    )
    merged_clusters = [(1, 0, 2, 0, 1, 1), (3, 0, 2, 0, 1, 1), (5, 1, 2, 2, 0, 1)]
    assert history == [*merged_clusters, (7, 3, 2, 0, 0, 7)] and links == [
        (1, 5),
        (3, 5),
    ]
    assert _run_tracking(spark, store, point_set[:0], [], 5.0, 1) == ([], [])


def test_tracking_matches_brute_force_with_truncated_cell_positions(
    spark, store, bag, monkeypatch
):
    monkeypatch.setattr(clusters, "CARRIED_POSITIONS", 1)
    days = np.random.default_rng(0).choice([0, 1, 2, 4], len(bag))
    assert _run_tracking(
        spark, store, bag, days.tolist(), 10.0, 2
    ) == brute_force.track_clusters(bag, days, 10.0, 2)


def test_clusters_and_links_cross_patch_boundaries(
    spark, store, bag, small_patches, monkeypatch
):
    monkeypatch.setattr(clusters, "CARRIED_POSITIONS", 1)
    days = np.random.default_rng(1).choice([0, 1, 2, 4], len(bag))
    assert _run_tracking(
        spark, store, bag, days.tolist(), 12.0, 2
    ) == brute_force.track_clusters(bag, days, 12.0, 2)


def test_tracking_does_not_shuffle_points_per_step(spark, store, tmp_path):
    def run_job(points):
        timestamped_df = points.selectExpr(
            "*", "timestamp_seconds(point_id % 3 * 86400) AS observed_at"
        )
        return tracking.track_clusters(timestamped_df, 10.0, 5, store)

    assert bytes_per_point(spark, tmp_path, run_job) < 110
