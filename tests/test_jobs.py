"""Tests for batch job outputs, reruns and failure recovery."""

import math
import subprocess
import sys
from datetime import date, datetime, timezone
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkException

from pointscope.jobs import batches, corrections, daily, publish, reports
from pointscope.operators.grid import cell_counts
from pointscope.operators.points import filter_valid_points
from pointscope.sources.tables import SCHEMAS
from pointscope.sources.text import read_points
from tests import brute_force
from tests.samples import (
    FIFTEEN_POINTS,
    PointSet,
    make_edge_case_points,
    frame,
    collect_sorted,
)


def _write_points_file(path, positions, *bad_lines):
    path.write_text("\n".join([*bad_lines, *(f"{x},{y}" for x, y in positions)]))
    return str(path)


def test_outlier_report_from_text_file(spark, tmp_path):
    path = _write_points_file(tmp_path / "input.txt", FIFTEEN_POINTS, "x,y")
    report = reports.build_outlier_report(spark, path, d=1, m=3, top=1, parts=3)
    assert collect_sorted(report.rows) == [
        ("bad", 0, 1, None, None, None, None),
        ("cell", 1, 1, None, None, 1, 2),
        ("exact", 0, 9, None, None, None, None),
        ("outlier", 1, 1, 0.5, 4.1, None, None),
        ("points", 0, 15, None, None, None, None),
        ("sure", 0, 7, None, None, None, None),
        ("uncertain", 0, 4, None, None, None, None),
    ]
    assert report.arguments["parts"] == 3
    assert list(report.seconds) == ["load", "exact outliers", "grid outliers"]
    with pytest.raises(PySparkException, match="bad line"):
        reports.build_outlier_report(spark, path, 1, 3, 1, 3, strict=True)


def test_auto_radius_report_from_text_file(spark, tmp_path):
    point_set = make_edge_case_points(extremes=False)
    report = reports.build_auto_radius_report(
        spark, _write_points_file(tmp_path / "in.txt", point_set.xy, ""), 10, 30, 4
    )
    rows = collect_sorted(report.rows)
    centers = PointSet.of([row[1:3] for row in rows])
    distances = point_set.distances_to(centers)
    radius = distances.min(1).max()
    assert [row[0] for row in rows] == list(range(1, 31)) and not distances.min(0).any()
    counts = brute_force.grid_counts(point_set, radius, 10)
    assert {row[3:] for row in rows} == {(len(point_set), 1, radius, *counts)}
    assert radius <= 3 * np.sort(centers.distances)[:, 1].min()
    assert list(report.seconds) == [
        "load",
        "coreset",
        "centers",
        "radius",
        "grid outliers",
    ]


@pytest.fixture
def lines(spark):
    rows = [("good", "g", n, f"{x},{y}") for n, (x, y) in enumerate(FIFTEEN_POINTS, 1)]
    rows += [
        ("dirty", "d", 1, "1,2"),
        ("dirty", "d", 2, "1;2"),
        ("flat", "f", 1, "1,1"),
    ]
    return frame(spark, SCHEMAS["point_lines"], rows)


def _make_run_requests(spark, job, runs):
    return frame(
        spark,
        SCHEMAS["run_requests"],
        [(n, job, *run) for n, run in enumerate(runs, 1)],
    )


def test_outlier_batch_isolates_failures_and_skips_completed_runs(spark, lines, store):
    runs = [
        ("good", " 1e0", "03", "2", "1"),
        ("good", "1", "3", "0", "9"),
        ("good", "1", " 3", "2", "1"),
        ("Good", "1", "3", "2", "1"),
        ("dirty", "1", "3", "2", "1"),
    ]
    batches.run_outlier_batch(_make_run_requests(spark, "outliers", runs), lines, store)
    runs[0] = ("dirty", "1", "3", "2", "1")
    runs.append(("flat", "1e9", "999999999", "999999999", "1"))
    results = batches.run_outlier_batch(
        _make_run_requests(spark, "outliers", runs), lines, store
    )
    assert collect_sorted(results) == [
        (1, "ok", 15, 9, 7, 4),
        (2, "ok", 15, 9, 7, 4),
        (3, "bad_arguments", None, None, None, None),
        (4, "not_found", None, None, None, None),
        (5, "bad_input", None, None, None, None),
        (6, "ok", 1, 1, 1, 0),
    ]
    listings = store.read(batches.OUTLIER_LISTINGS)
    assert collect_sorted(listings, "run_id", "item", "item_rank", "x", "j") == [
        (1, "cell", 1, None, 2),
        (1, "cell", 2, None, 11),
        (1, "outlier", 1, 0.5, None),
        (1, "outlier", 2, 3.21, None),
        (6, "cell", 1, None, 0),
        (6, "outlier", 1, 1.0, None),
    ]


def test_auto_radius_batch(spark, lines, store):
    runs = [
        (name, None, "3", k, "2")
        for name, k in [("good", "3"), ("flat", "3"), ("good", "0")]
    ]
    for _ in range(2):
        results = batches.run_auto_radius_batch(
            _make_run_requests(spark, "auto_radius", runs), lines, store
        )
    assert collect_sorted(results) == [
        (1, "ok", 15, 1.846104005737488, 2, 7),
        (2, "zero_radius", None, None, None, None),
        (3, "bad_arguments", None, None, None, None),
    ]


def _make_points_df(spark, rows):
    records = [
        (n, 7, x, y, observed_at, f"note {n}")
        for n, (x, y, observed_at) in enumerate(rows, 1)
    ]
    return frame(spark, SCHEMAS["points"], records)


def test_export_routes_each_row_to_one_table_and_overwrites_on_rerun(spark, store):
    positions = [(0.1, 1e-7), (0.3, 0.0), (9.0, 9.0), (math.nan, 0.0)]
    points = _make_points_df(spark, [(x, y, None) for x, y in positions])
    publish.export_clean_points(points, 1, 0, store)
    statuses = publish.export_clean_points(points, 1, 1, store)
    assert collect_sorted(statuses) == [
        (1, "kept"),
        (2, "kept"),
        (3, "outlier"),
        (4, "invalid"),
    ]
    assert (
        collect_sorted(store.read(publish.CLEAN_POINTS)) == collect_sorted(points)[:2]
    )
    assert collect_sorted(store.read(publish.QUARANTINE), "note") == [
        ("note 3",),
        ("note 4",),
    ]
    assert spark.read.parquet(store.location(publish.CLEAN_POINTS)).count() == 2
    text_points = read_points(spark, store.location(publish.CLEAN_POINTS_TEXT))
    assert collect_sorted(text_points, "x", "y") == [(0.1, 1e-7), (0.3, 0.0)]


def test_export_from_second_process_does_not_duplicate_rows(spark, store, tmp_path):
    points = _make_points_df(spark, [(x, 0.0, None) for x in (0.0, 0.5, 9.0)])
    points.write.parquet(f"{tmp_path}/points")
    publish.export_clean_points(points, 1, 0, store)
    command = [
        sys.executable,
        "-m",
        "pointscope",
        "export",
        f"{tmp_path}/points",
        "1",
        "1",
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(
            "PYSPARK_SUBMIT_ARGS", "--conf spark.ui.enabled=false pyspark-shell"
        )
        patch.chdir(Path(__file__).parents[1])
        stdout = subprocess.check_output([*command, store.path], text=True, timeout=300)
    output_paths = dict(
        line.split("\t") for line in stdout.splitlines() if "\t" in line
    )
    assert output_paths["kept"] == store.location(publish.CLEAN_POINTS)
    assert (
        collect_sorted(spark.read.parquet(output_paths["kept"]))
        == collect_sorted(points)[:2]
    )
    assert collect_sorted(
        spark.read.parquet(output_paths["quarantine"]), "point_id"
    ) == [(3,)]
    assert read_points(spark, output_paths["kept_text"]).count() == 2


def test_daily_backfill_resumes_and_refresh_overwrites_single_day(
    spark, store, monkeypatch
):
    first_day = date(2025, 3, 3)
    second_day = date(2025, 3, 4)
    before_midnight = datetime(2025, 3, 3, 23, 59, tzinfo=timezone.utc)
    midnight = datetime(2025, 3, 4, tzinfo=timezone.utc)
    rows = [(0.0, 0.0, before_midnight), (0.0, 0.0, midnight), (0.0, 0.0, None)]
    original_refresh = daily.refresh_days

    def interrupt_on_second_day(points, days, *args):
        if days == [second_day]:
            raise KeyboardInterrupt
        original_refresh(points, days, *args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(daily, "refresh_days", interrupt_on_second_day)
        daily.backfill(_make_points_df(spark, rows), 1, 1, store, days_per_commit=1)
    assert collect_sorted(daily.read_daily_outliers(store)) == [(1, first_day, 1)]
    resumed = daily.backfill(_make_points_df(spark, rows), 1, 1, store)
    assert collect_sorted(resumed) == [(1, first_day, 1), (2, second_day, 1)]

    daily.refresh_days(_make_points_df(spark, rows * 2), [first_day], 1, 1, store)
    assert collect_sorted(daily.read_daily_outliers(store)) == [(2, second_day, 1)]
    assert store.read(daily.OUTLIERS).count() == 1


# change_id, point_id, is_delete, dataset_id, x, y, changed_at
CHANGES = [
    (1, 1, True, None, None, None, 10),
    (2, 1, False, 8, 50.0, 0.0, 20),
    (3, 2, False, 8, 70.0, 0.0, 10),
    (4, 2, True, None, None, None, 10),
    (5, 3, False, None, None, 1e300, 10),
    (6, 8, False, 8, 0.1, 0.1, 10),
    (7, 9, True, None, None, None, 10),
]


@pytest.mark.parametrize(
    "deliveries",
    [
        [CHANGES * 2],
        [CHANGES[1::2], CHANGES[::2], CHANGES],
        [CHANGES[::2], CHANGES[1::2]],
    ],
    ids=["at once", "newest first and replayed", "oldest first"],
)
def test_merged_table_and_grid_are_independent_of_batching(spark, store, deliveries):
    points = _make_points_df(spark, [(x, 0.0, None) for x in (0.0, 10.0, 20.0, 30.0)])
    for batch in deliveries:
        corrections.create_point_table(points, store, grid_d=10, bucket_points=2)
        corrections.merge_changes(frame(spark, SCHEMAS["point_changes"], batch), store)
    table = corrections.read_point_table(store)
    assert collect_sorted(table) == [
        (1, 8, 50, 0, None, "note 1"),
        (3, None, None, 1e300, None, "note 3"),
        (4, 7, 30, 0, None, "note 4"),
        (8, 8, 0.1, 0.1, None, None),
    ]
    assert collect_sorted(corrections.read_grid(store)) == collect_sorted(
        cell_counts(filter_valid_points(table), 10)
    )


def test_merge_is_atomic_and_rewrites_only_affected_buckets(spark, store, monkeypatch):
    points = _make_points_df(spark, [(float(x), 0.0, None) for x in range(40)])
    corrections.create_point_table(points, store, grid_d=10, bucket_points=10)
    deletes = frame(spark, SCHEMAS["point_changes"], CHANGES[:1])

    def interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(corrections, "_update_grid", interrupt)
        corrections.merge_changes(deletes, store)
    before = corrections.read_point_table(store)
    assert collect_sorted(before) == collect_sorted(points)

    corrections.merge_changes(deletes, store)
    after = corrections.read_point_table(store)
    assert collect_sorted(after) == collect_sorted(points)[1:]
    assert (
        len(after.inputFiles()) == 5
        and len({*after.inputFiles()} - {*before.inputFiles()}) == 1
    )
