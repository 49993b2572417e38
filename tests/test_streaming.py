"""Tests that streaming matches batch results despite out-of-order data, duplicates and crashes."""

from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pointscope.plans.frames import with_sql_columns
from pointscope.sources.store import Store
from pointscope.streaming import centers, files, grids, outliers, zones
from pointscope.streaming.runner import read_feed
from tests import brute_force
from tests.samples import PointSet, make_edge_case_points, collect_sorted

HOUR = timedelta(hours=1)


@dataclass
class Feed:
    """Test readings with timestamps in whole epoch hours; some have a null event time."""

    bag: PointSet
    observed: np.ndarray
    arrived: np.ndarray
    is_timed: np.ndarray

    def table(self) -> pa.Table:
        def to_timestamps(hours, mask=None):
            return pa.array(hours * 3_600_000_000, pa.timestamp("us", "UTC"), mask=mask)

        return pa.table(
            {
                "reading_id": self.bag.ids,
                "x": self.bag.xy[:, 0],
                "y": self.bag.xy[:, 1],
                "observed_at": to_timestamps(self.observed, ~self.is_timed),
                "arrived_at": to_timestamps(self.arrived),
            }
        )


@pytest.fixture(scope="module")
def feed():
    point_set = make_edge_case_points(extremes=False)
    rng = np.random.default_rng(7)
    event_hours = rng.integers(-10, 60, len(point_set))
    arrival_hours = event_hours + rng.integers(-1, 9, len(point_set))
    return Feed(
        point_set, event_hours, arrival_hours, rng.random(len(point_set)) > 0.05
    )


@pytest.fixture(autouse=True)
def small_zones(monkeypatch):
    """Shrink zones so that neighboring points often fall across zone boundaries."""
    monkeypatch.setattr(zones, "ZONE_WIDTH", 7)
    monkeypatch.setattr(zones, "ZONES_PER_AXIS", 3)


@pytest.fixture
def crash_once(monkeypatch):
    """Return a runner that fails a job after a micro-batch is written but before it commits."""

    def run(start_query):
        def fail_to_publish(self, number, label):
            raise OSError("simulated crash")

        expect_crash = pytest.raises(StreamingQueryException, match="simulated")
        with monkeypatch.context() as patch, expect_crash:
            patch.setattr(Store, "_publish", fail_to_publish)
            start_query().awaitTermination()

    return run


@pytest.fixture
def deliver(spark, feed, tmp_path, crash_once):
    """Return a runner that streams the feed as two overlapping files, across a restart and a crash."""

    def run(start_job):
        input_dir = tmp_path / "feed"
        input_dir.mkdir()
        table = feed.table().take(np.random.default_rng(8).permutation(len(feed.bag)))
        invalid = table[:2].set_column(0, "reading_id", [[-9001, -9002]])
        invalid = invalid.set_column(1, "x", [[None, float("nan")]])

        def start_query():
            return start_job(read_feed(spark, input_dir))

        pq.write_table(
            pa.concat_tables([table[:500], table[:20], invalid]),
            input_dir / "1.parquet",
        )
        start_query().awaitTermination()
        pq.write_table(table[400:], input_dir / "2.parquet")
        crash_once(start_query)
        start_query().awaitTermination()

    return run


def _collect_with_epoch_hours(df):
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    return collect_sorted(
        with_sql_columns(
            df, **{name: f"unix_seconds({name}) DIV 3600" for name in timestamp_cols}
        )
    )


def test_cell_counts(feed, store, deliver):
    deliver(lambda stream: grids.start_cell_counts(stream, 10, store))
    cells, cell_indices = np.unique(
        brute_force.cells(feed.bag, 10), axis=0, return_inverse=True
    )
    expected = []
    for index, cell in enumerate(cells):
        event_hours = feed.observed[(cell_indices == index) & feed.is_timed]
        time_range = min(event_hours, default=None), max(event_hours, default=None)
        expected.append((*cell, (cell_indices == index).sum(), *time_range))
    assert _collect_with_epoch_hours(grids.read_live_cells(store)) == expected


def test_window_counts(feed, store, deliver):
    deliver(
        lambda stream: grids.start_window_counts(
            stream, 25, 5, store, 24 * HOUR, 12 * HOUR, 6 * HOUR
        )
    )
    is_late = feed.arrived - feed.observed > 6
    expected = []
    for start in range(-24, 60, 12):
        in_window = (
            feed.is_timed & (start <= feed.observed) & (feed.observed < start + 24)
        )
        on_time = feed.bag[in_window & ~is_late]
        counts = brute_force.grid_counts(on_time, 25, 5)
        expected.append((start, len(on_time), (in_window & is_late).sum(), *counts))
    assert _collect_with_epoch_hours(store.read(grids.WINDOW_COUNTS)) == expected


def test_novelty_alerts(spark, feed, store, deliver, salting):
    reference_points = make_edge_case_points(seed=1)
    deliver(
        lambda stream: grids.start_novelty_alerts(
            stream, reference_points.frame(spark), 10, 5, store
        )
    )
    n3, n7 = (
        total + 1 for total in brute_force.block_totals(feed.bag, 10, reference_points)
    )
    alerts = zip(feed.bag.ids, n3, n7, np.where(n7 <= 5, "sure", "uncertain"))
    assert collect_sorted(store.read(grids.NOVELTY_ALERTS)) == [
        row for row in alerts if row[1] <= 5
    ]


def test_live_outliers(feed, store, deliver, salting):
    deliver(lambda stream: outliers.start_live_outliers(stream, 10, 5, store))
    sixth_neighbor_arrivals = np.sort(
        np.where(feed.bag.distances <= 10, feed.arrived, np.inf)
    )[:, 5]
    expected = [
        (reading_id, raised_at, cleared_at if cleared_at < np.inf else None)
        for reading_id, raised_at, cleared_at in zip(
            feed.bag.ids, feed.arrived, sixth_neighbor_arrivals
        )
        if cleared_at > raised_at
    ]
    assert _collect_with_epoch_hours(outliers.read_alerts(store)) == expected


def test_sliding_outliers(feed, store, deliver):
    deliver(
        lambda stream: outliers.start_sliding_outliers(stream, 25, 5, store, 24 * HOUR)
    )
    point_set = feed.bag[feed.is_timed]
    event_hours = feed.observed[feed.is_timed]
    age_hours = event_hours[:, None] - event_hours
    counts = ((point_set.distances <= 25) & (0 <= age_hours) & (age_hours <= 24)).sum(1)
    expected = [row for row in zip(point_set.ids, event_hours, counts) if row[2] <= 5]
    assert _collect_with_epoch_hours(outliers.read_flags(store)) == expected


@pytest.mark.parametrize("job", ["live", "sliding", "windows"])
def test_small_batch_with_late_data_reads_only_affected_partitions(
    spark, tmp_path, job
):
    store = Store(spark, tmp_path / "store")
    input_dir = tmp_path / "feed"
    start_job, job_args, unrelated_partitions = {
        "live": (outliers.start_live_outliers, [], ["zone=3"]),
        "sliding": (outliers.start_sliding_outliers, [HOUR], ["zone=3", "period=50"]),
        "windows": (
            grids.start_window_counts,
            [HOUR] * 3,
            ["start_micros=180000000000", "zone=3"],
        ),
    }[job]
    positions = [(0, 0), (0, 1), (70, 0), (70, 0), (1, 0), (1, 1)]
    hours = np.array([0, 50, 50, 0, 0, 100])
    readings = Feed(PointSet.of(positions), hours, hours, np.ones(6, bool)).table()
    input_dir.mkdir()
    pq.write_table(readings[:4], input_dir / "history.parquet")
    start_job(read_feed(spark, input_dir), 10, 1, store, *job_args).awaitTermination()
    # Corrupt the unrelated partitions so that the job fails if it reads them.
    unrelated_files = [
        file
        for name in unrelated_partitions
        for file in Path(store.path).rglob(f"{name}/**/part-*")
    ]
    for file in unrelated_files:
        file.write_bytes(bytes(file.stat().st_size))
    pq.write_table(readings[4:], input_dir / "batch.parquet")
    start_job(read_feed(spark, input_dir), 10, 1, store, *job_args).awaitTermination()
    assert unrelated_files and store.has_commit("batch-1")


def test_center_load(spark, feed, store, deliver):
    fixed_centers = PointSet.of([(0, 0), (100, 0)])
    deliver(
        lambda stream: centers.start_center_load(
            stream, fixed_centers.centers(spark), store
        )
    )
    distances = feed.bag[feed.is_timed].distances_to(fixed_centers)
    distances_by_key = {}
    for hour, row in zip(feed.observed[feed.is_timed], distances):
        distances_by_key.setdefault((hour, row.argmin() + 1), []).append(row.min())
    expected = sorted(
        (*key, len(dists), max(dists)) for key, dists in distances_by_key.items()
    )
    assert _collect_with_epoch_hours(centers.read_center_load(store)) == expected


def test_kcenter_covers_the_feed_from_a_small_sketch(feed, store, deliver):
    deliver(lambda stream: centers.start_kcenter(stream, 4, store))
    rows = collect_sorted(store.read(centers.LIVE_CENTERS))
    selected_centers = feed.bag[np.searchsorted(feed.bag.ids, [row[1] for row in rows])]
    assert rows == list(
        zip(range(1, 5), selected_centers.ids, *selected_centers.xy.T, strict=True)
    )
    min_center_distance = np.sort(selected_centers.distances)[:, 1].min()
    assert (
        feed.bag.distances_to(selected_centers).min(1).max()
        <= 1.25 * min_center_distance
    )
    assert store.read(centers.SKETCH).count() < len(feed.bag) / 3


def test_files_are_ingested_exactly_once_with_stable_ids(tmp_path, store, crash_once):
    input_dir = tmp_path / "landing zone"
    (input_dir / "a+b é" / "deeper").mkdir(parents=True)
    (input_dir / "a+b é" / "one %20.txt").write_text("1,2\n1,2\nx,y\n")
    initial_rows = collect_sorted(files.load_files(input_dir, store))
    assert [row[1:] for row in initial_rows] == [("a+b é", "one %20.txt", 1, 2)] * 2

    (input_dir / "a+b é" / "deeper" / "two.txt").write_text("-3,9")
    (input_dir / "loose.txt").write_text("\n")
    crash_once(lambda: files.start_file_ingest(input_dir, store))
    files.load_files(input_dir, store)
    final_rows = collect_sorted(files.load_files(input_dir, store))
    assert (
        final_rows[:2] == initial_rows
        and len({row[0] for row in final_rows}) == len(final_rows) == 3
    )
    quarantined_rows = collect_sorted(store.read(files.QUARANTINE), "file_name", "line")
    assert quarantined_rows == [("loose.txt", ""), ("one %20.txt", "x,y")]
    totals = collect_sorted(files.read_totals(store))
    assert totals == [("", 0, 1, None, None, None, None), ("a+b é", 3, 1, -3, 1, 2, 9)]


def test_committed_batch_is_not_reapplied_after_crash(tmp_path, store, monkeypatch):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "one.txt").write_text("1,2")
    original_publish = Store._publish

    def publish_and_fail(self, number, label):
        original_publish(self, number, label)
        raise OSError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "_publish", publish_and_fail)
        files.load_files(tmp_path / "in", store)
    assert files.load_files(tmp_path / "in", store).count() == 1
