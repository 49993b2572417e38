"""Tests for dataset reports, cluster summaries and file validation against manual or brute-force results."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointscope.jobs import publish
from pointscope.queries import kcenter, outliers
from pointscope.queries.common import TOP_N, D, NUM_CENTERS, M
from pointscope.sources.text import validate_files
from tests import brute_force
from tests.samples import collect_sorted

N_DATASETS = 3


@pytest.fixture(scope="module")
def folder(points, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    datasets_df = points.withColumn("dataset_id", F.pmod("point_id", F.lit(N_DATASETS)))
    datasets_df.write.parquet(str(path / "points.parquet"))
    return str(path)


def _split_datasets(point_set):
    return (
        (dataset_id, point_set[point_set.ids % N_DATASETS == dataset_id])
        for dataset_id in range(N_DATASETS)
    )


def _cluster_distances(point_set, centers):
    distances = point_set.distances_to(centers)
    return [
        distances[distances.argmin(1) == index, index] for index in range(len(centers))
    ]


def test_auto_radius_by_dataset(spark, bag, folder):
    expected = []
    for dataset_id, dataset in _split_datasets(bag):
        radius = brute_force.traversal(dataset, kcenter.DATASET_K)[1][-1]
        expected.append(
            (
                dataset_id,
                len(dataset),
                radius,
                *brute_force.grid_counts(dataset, radius, M),
            )
        )
    result_df = kcenter.auto_radius_by_dataset(spark, folder)
    assert (
        collect_sorted(
            result_df, "dataset_id", "n_points", "radius", "n_sure", "n_uncertain"
        )
        == expected
    )


def test_top_outliers_by_dataset(spark, bag, folder):
    expected = []
    for dataset_id, dataset in _split_datasets(bag):
        ranked_outliers = sorted(
            (n, point_id)
            for n, point_id in zip(dataset.neighbors(D), dataset.ids)
            if n <= M
        )
        expected += [
            (dataset_id, rank, *row)
            for rank, row in enumerate(ranked_outliers[:TOP_N], 1)
        ]
    result_df = outliers.top_outliers_by_dataset(spark, folder)
    assert (
        collect_sorted(result_df, "dataset_id", "outlier_rank", "neighbors", "point_id")
        == expected
    )


def test_kcenter_without_outliers(spark, bag, folder):
    inliers = bag[bag.neighbors(D) > M]
    centers = inliers[brute_force.traversal(inliers, NUM_CENTERS)[0]]
    clusters = enumerate(zip(centers.ids, _cluster_distances(inliers, centers)), 1)
    expected = [
        (rank, point_id, len(dist), dist.max()) for rank, (point_id, dist) in clusters
    ]
    result_df = kcenter.kcenter_without_outliers(spark, folder)
    assert (
        collect_sorted(result_df, "center_rank", "point_id", "n_points", "radius")
        == expected
    )


def test_published_clusters_and_memberships(bag, points, store):
    centers = brute_force.two_round_centers(bag, 9, 4)
    summary = (
        publish.publish_clusters(points, 9, 4, store).orderBy("center_rank").collect()
    )
    distances = _cluster_distances(bag, centers)
    for row, point_id, dist in zip(summary, centers.ids, distances, strict=True):
        assert (row.point_id, row.n_points, row.radius) == (
            point_id,
            len(dist),
            dist.max(),
        )
        assert row.mean_dist == pytest.approx(dist.mean())
    memberships = dict(
        collect_sorted(store.read(publish.MEMBERSHIPS), "point_id", "center_rank")
    )
    assert memberships == bag.keyed(bag.distances_to(centers).argmin(1) + 1)


def test_published_pyramid_is_readable_as_plain_parquet(spark, bag, points, store):
    publish.publish_pyramid(points, D, 4, store)
    cells, expected = brute_force.cells(bag, D), []
    for level in range(4):
        sizes = Counter(map(tuple, cells >> level))
        n_cells = Counter(map(tuple, np.unique(cells, axis=0) >> level))
        expected += [
            (level, *cell, size, n_cells[cell]) for cell, size in sizes.items()
        ]
    pyramid_df = spark.read.parquet(store.location(publish.PYRAMID))
    assert collect_sorted(
        pyramid_df, "level", "i", "j", "size", "n_base_cells"
    ) == sorted(expected)


def test_file_validation_results(spark):
    # The malformed lines are synthetic test data.
    files = {
        "bad": ["1,2", "", "3;4", "x,y", "1e300,0"],
        "good": [" +1.5 , .5", "1E+03,2,more"],
    }
    rows = [
        ("in", name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, 1)
    ]
    schema = "input_name STRING, file_name STRING, line_no BIGINT, line STRING"
    result_df = validate_files(spark.createDataFrame(rows, schema))
    count_cols = (
        "n_lines",
        "n_good",
        "n_too_few_fields",
        "n_not_number",
        "n_out_of_range",
    )
    assert collect_sorted(
        result_df, "file_name", *count_cols, "first_bad_line", "accepted"
    ) == [
        ("bad", 5, 1, 2, 1, 1, 2, False),
        ("good", 2, 2, 0, 0, 0, None, True),
    ]
