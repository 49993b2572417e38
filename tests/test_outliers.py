"""Tests for exact outlier detection, outlier reports and parameter calibration."""

import math

import numpy as np
import pytest

from pointscope.operators import calibration, outliers
from pointscope.operators.changes import outlier_status_changes
from pointscope.plans import sizing
from pointscope.sources.tables import SCHEMAS
from tests import brute_force
from tests.samples import (
    FIFTEEN_POINTS,
    PointSet,
    collect_by_key,
    frame,
    collect_sorted,
)
from tests.traffic import bytes_per_point, rows_read_per_point

# Maps (d, m) to (n_cells, n_exact, n_sure, n_uncertain) for the worked example.
EXPECTED_COUNTS = {
    (1, 0): (11, 0, 0, 0),
    (1, 1): (11, 2, 0, 2),
    (1, 2): (11, 8, 0, 8),
    (1, 3): (11, 9, 7, 4),
    (1, 15): (11, 15, 15, 0),
    (0.5, 2): (11, 8, 8, 3),
    (2, 4): (10, 3, 1, 8),
}


def test_worked_example(spark):
    points = PointSet.of(FIFTEEN_POINTS).frame(spark)
    sweep_rows = collect_sorted(
        calibration.sweep_parameters(points, [0.5, 1.0, 2.0], [0, 1, 2, 3, 4, 15])
    )
    assert EXPECTED_COUNTS.items() <= {row[:2]: row[2:] for row in sweep_rows}.items()
    top_rows = outliers.top_outliers(points, 1, 3, 20).collect()
    assert [row.point_id for row in top_rows] == [2, 13, 5, 6, 11, 12, 14, 15, 1]


@pytest.mark.parametrize(
    ("positions", "d", "m", "expected"),
    [
        pytest.param(
            [(0, 0), (3, 4), (20, 20)], 5, 1, (3, 1, 1, 2), id="distance exactly d"
        ),
        pytest.param([(1, 1)] * 3 + [(9, 9)], 1, 2, (4, 1, 1, 0), id="copies count"),
        pytest.param(
            [(-0.1, -0.1), (0.1, 0.1), (-0.4, 0.1)], 1, 2, (3, 0, 0, 2), id="negative"
        ),
        pytest.param(
            [(0.1, 0.1), (1.1, 1.1)], 1, 1, (2, 2, 0, 2), id="corner of the block"
        ),
        pytest.param([], 1, 1, (0, 0, 0, 0), id="no points"),
    ],
)
def test_report_edge_cases(spark, positions, d, m, expected):
    assert collect_sorted(
        outliers.outlier_report(PointSet.of(positions).frame(spark), d, m)
    ) == [expected]


@pytest.mark.parametrize(
    ("d", "m"), [(0, 2), (1e-6, 1), (5, 4), (10, 64), (10, 400), (3e9, 10**9)]
)
def test_exact_outliers_match_brute_force(points, bag, salting, d, m):
    neighbor_counts = bag.neighbors(d)
    actual = collect_by_key(outliers.exact_outliers(points, d, m), "neighbors")
    assert actual == bag.keyed(neighbor_counts, neighbor_counts <= m)


def test_exact_outliers_preserve_duplicates_and_signed_zero(spark):
    df = frame(spark, "tag STRING, x DOUBLE, y DOUBLE", [(None, -0.0, 1.0)] * 3)
    actual = outliers.exact_outliers(df, 1, 3).collect()
    assert [(r.tag, math.copysign(1, r.x), r.neighbors) for r in actual] == [
        (None, -1, 3)
    ] * 3


def test_many_duplicate_positions_avoid_quadratic_work(spark):
    ids_df = spark.range(1_000_001)
    skewed_df = ids_df.selectExpr(
        "id AS point_id", "IF(id = 7, 1.1D, 0D) AS x", "0D AS y"
    )
    assert collect_sorted(outliers.exact_outliers(skewed_df, 1, 1)) == [(7, 1.1, 0, 1)]


@pytest.mark.parametrize("larger_m", [9, 120])
def test_exact_outliers_use_per_group_neighbors_and_parameters(points, bag, larger_m):
    param_exprs = (
        "IF(point_id % 2 = 0, 8D, 20D) AS d",
        f"IF(point_id % 2 = 0, 2, {larger_m}) AS m",
    )
    outliers_df = outliers.exact_outliers(
        points.selectExpr("*", *param_exprs), "d", "m", ["d", "m"]
    )
    expected = {}
    for group, d, m in [
        (bag[bag.ids % 2 == 0], 8, 2),
        (bag[bag.ids % 2 == 1], 20, larger_m),
    ]:
        expected |= group.keyed(group.neighbors(d), group.neighbors(d) <= m)
    assert collect_by_key(outliers_df, "neighbors") == expected


@pytest.mark.parametrize(("d", "m"), [(-1, 1), (math.nan, 1), (1, -1), (1, 2.0)])
def test_invalid_parameters_are_rejected(points, d, m):
    with pytest.raises(ValueError, match="must be"):
        outliers.exact_outliers(points, d, m)


def test_resolve_uncertain_returns_exact_neighbor_counts(points, bag):
    n3, n7 = brute_force.block_totals(bag, 10)
    resolved = collect_by_key(outliers.resolve_uncertain(points, 10, 5), "neighbors")
    assert resolved == bag.keyed(bag.neighbors(10), (n3 <= 5) & (n7 > 5))


def test_tolerant_outliers_stay_within_tolerance(points, bag):
    actual = collect_by_key(outliers.tolerant_outliers(points, 10, 5, slack=1), "x")
    required, allowed = (
        bag.keyed(bag.xy[:, 0], bag.neighbors(d) <= 5) for d in (11, 10)
    )
    assert required.items() <= actual.items() <= allowed.items()


def test_suggested_radii_yield_target_outlier_percentages(spark, points, bag):
    critical_radii = np.sort(bag.distances)[:, 5]
    rows = collect_sorted(calibration.radius_for_outlier_share(points, 5, [1, 10]))
    assert [row[:2] for row in rows] == [(1, len(bag)), (10, len(bag))]
    for percent, n_points, d in rows:
        assert (
            (critical_radii > d).sum() - 1
            <= n_points * percent / 100
            <= (critical_radii >= d).sum() + 1
        )
    assert calibration.radius_for_outlier_share(bag[:5].frame(spark), 5, [1]).isEmpty()


def test_tuning_resolves_conflicting_labels_as_anomalous(spark):
    points = PointSet.of([(0, 0), (0, 1), (0, 2), (50, 0), (90, 0)]).frame(spark)
    label_rows = [
        (1, False),
        (1, None),
        (2, None),
        (4, True),
        (4, False),
        (5, False),
        (99, True),
    ]
    labels_df = frame(spark, SCHEMAS["point_labels"], label_rows)
    assert collect_sorted(
        calibration.tune_parameters(points, labels_df, [5], [0, 1, 2])
    ) == [
        (5, 0, 0, 0, 1, 2, 0, False),
        (5, 1, 1, 1, 0, 1, 2 / 3, True),
        (5, 2, 1, 1, 0, 1, 2 / 3, False),
    ]


def test_status_changes_include_unmodified_points(spark, salting):
    points = PointSet.of([(0, 0), (0, 1), (50, 0), (90, 0), (200, 0)]).frame(spark)
    changelog = [
        (1, 2, False, None, 50.0, 1.0, 20),
        (2, 2, True, None, None, None, 10),
        (3, 4, False, None, math.nan, 0.0, 10),
        (4, 6, False, None, 300.0, 0.0, 10),
        (5, 5, False, None, 400.0, 0.0, 10),
    ]
    changes_df = outlier_status_changes(
        points, frame(spark, SCHEMAS["point_changes"], changelog * 2), 2, 1
    )
    assert collect_sorted(changes_df) == [
        (1, "inlier", "outlier"),
        (3, "outlier", "inlier"),
        (4, "outlier", "absent"),
        (6, "absent", "outlier"),
    ]


@pytest.mark.parametrize("m", [5, outliers.MAX_SPARSE_M + 1])
def test_status_changes_match_snapshot_diff(spark, points, bag, m):
    # Delete 10% of the points, move 10% to a single position and shift another 10% slightly.
    updated = PointSet(bag.ids, bag.xy.copy())
    updated.xy[1::10] = (-120, 90)
    updated.xy[2::10] *= 0.9
    buckets = np.arange(len(bag)) % 10
    changelog = [
        (n, int(bag.ids[n]), bool(buckets[n] == 0), None, *updated.xy[n].tolist(), 10)
        for n in np.flatnonzero(buckets < 3).tolist()
    ]
    old_status, new_status = (
        snapshot.keyed(np.where(snapshot.neighbors(10) <= m, "outlier", "inlier"))
        for snapshot in (bag, updated[buckets > 0])
    )
    statuses = [
        (point_id, old_status[point_id], new_status.get(point_id, "absent"))
        for point_id in old_status
    ]
    changes_df = outlier_status_changes(
        points, frame(spark, SCHEMAS["point_changes"], changelog), 10, m
    )
    assert collect_sorted(changes_df) == [
        row for row in statuses if row.count("outlier") == 1
    ]


def test_status_changes_with_duplicate_and_null_ids(spark):
    rows = [
        (1, 0, 0),
        (1, 0, 0),
        (2, 50, 0),
        (2, 50, 0),
        (None, 90, 0),
        (3, 90, 1),
        (4, 200, 0),
    ]
    points = frame(spark, "point_id LONG, x DOUBLE, y DOUBLE", rows)
    changelog = [
        (1, 1, True, None, None, None, 10),
        (2, 5, False, None, 50.0, 1.0, 10),
        (3, 6, False, None, 91.0, 0.0, 10),
        (None, 4, True, None, None, None, 10),
    ]
    changes_df = outlier_status_changes(
        points, frame(spark, SCHEMAS["point_changes"], changelog), 2, 2
    )
    assert collect_sorted(changes_df) == [
        (1, "outlier", "absent"),
        (2, "outlier", "inlier"),
        (3, "outlier", "inlier"),
        (None, "outlier", "inlier"),
    ]


def test_status_changes_with_empty_changelog_or_table(spark, points):
    changelog_df = frame(
        spark, SCHEMAS["point_changes"], [(1, 7, False, None, 0.0, 0.0, 10)]
    )
    assert outlier_status_changes(points, changelog_df.limit(0), 10, 5).isEmpty()
    inserted_df = outlier_status_changes(points.limit(0), changelog_df, 10, 5)
    assert collect_sorted(inserted_df) == [(7, "absent", "outlier")]


def test_status_changes_share_unchanged_point_scans_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "SMALL_INPUT_BYTES", -1)
    deletes = [(n, n, True, None, None, None, 10) for n in range(1, 1_000)]
    changelog_df = frame(spark, SCHEMAS["point_changes"], deletes)
    reads = rows_read_per_point(
        spark, tmp_path, lambda df: outlier_status_changes(df, changelog_df, 10, 5)
    )
    assert reads < 6


def test_sweep_counts_every_cell_and_point_once_across_patches(
    points, bag, small_patches
):
    radii, thresholds = [2.5, 5.0, 12.0], [0, 3, 10]
    n_cells = {d: len(np.unique(brute_force.cells(bag, d), axis=0)) for d in radii}
    expected = [
        (
            d,
            m,
            n_cells[d],
            (bag.neighbors(d) <= m).sum(),
            *brute_force.grid_counts(bag, d, m),
        )
        for d in radii
        for m in thresholds
    ]
    sweep_df = calibration.sweep_parameters(points, radii, thresholds)
    assert (
        sweep_df.dtypes[:2] == [("d", "double"), ("m", "int")]
        and collect_sorted(sweep_df) == expected
    )


def test_sweep_returns_zero_counts_for_empty_input(spark, bag):
    sweep_df = calibration.sweep_parameters(bag[:0].frame(spark), [1.0], [2])
    assert collect_sorted(sweep_df) == [(1.0, 2, 0, 0, 0, 0)]


def test_sweep_does_not_shuffle_points_per_radius(spark, tmp_path):
    def run_sweep(points):
        return calibration.sweep_parameters(points, [2.5, 5.0, 10.0, 20.0], [3, 10])

    assert bytes_per_point(spark, tmp_path, run_sweep) < 100
