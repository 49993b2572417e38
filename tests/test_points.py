"""Tests for validating, profiling and reading points."""

import math
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from pointscope.operators import points as ops
from pointscope.sources import text
from pointscope.sources.events import event_points, scaled_event_points
from pointscope.sources.tables import SCHEMAS
from tests.samples import PointSet, collect_by_key, frame, collect_sorted

# Synthetic input lines, some intentionally malformed.
VALID_LINES = {
    "1,2,3": (1, 2),
    "1e-3, 2": (0.001, 2),
    "\t+1.5 ,.5": (1.5, 0.5),
    "5.,-1.2E+03,größe": (5, -1200),
    "1e9,-1e9,": (1e9, -1e9),
    "0.1000000000000000055511151231257827,1e-999": (0.1, 0),
}
INVALID_LINES = {
    "too_few_fields": ["", "  ", "1", "1;2"],
    "not_number": [
        *["x,y", "nan,1", "1,inf", "1.5f,1", "1_0,1", '"1","2"', ","],
        *[
            "\N{MINUS SIGN}1,1",
            "1,2\N{LINE SEPARATOR}",
            "\N{ARABIC-INDIC DIGIT THREE},1",
        ],
    ],
    "out_of_range": ["1e300,1", "1,1e999", "1000000000.001,0"],
}


def test_parse_lines_returns_coordinates_or_first_error(spark):
    expected = {line: (*xy, None) for line, xy in VALID_LINES.items()}
    expected_errors = {
        line: error for error, lines in INVALID_LINES.items() for line in lines
    }
    lines_df = frame(
        spark, "line STRING", [(line,) for line in expected | expected_errors]
    )
    rows = text.parse_lines(lines_df).collect()
    assert {r.line: (r.x, r.y, r.problem) for r in rows if not r.problem} == expected
    assert {r.line: r.problem for r in rows if r.problem} == expected_errors


def test_read_points_is_strict_by_default(spark, tmp_path):
    (tmp_path / "input.txt").write_bytes(b"1,2\r\n\r\n1,2")
    with pytest.raises(PySparkException, match="too_few_fields"):
        text.read_points(spark, tmp_path)
    loaded_df = text.read_points(spark, tmp_path, strict=False)
    assert collect_sorted(loaded_df) == [(0, 1, 2), (2, 1, 2)]
    with pytest.raises(FileNotFoundError):
        text.read_points(spark, tmp_path / "missing.txt")


def test_text_round_trip_preserves_coordinates(spark, points, tmp_path):
    text.write_points(points, str(tmp_path / "out"))
    assert collect_sorted(
        text.read_points(spark, tmp_path / "out"), "x", "y"
    ) == collect_sorted(points, "x", "y")


def test_as_points_accepts_numeric_and_string_columns(spark):
    rows = [
        (1, " 2.5", 3),
        (2, "1.5f", 3),
        (3, None, 3),
        (4, "1", None),
        (5, "1", 2 * 10**9),
    ]
    df = frame(spark, "id INT, y STRING, x BIGINT", rows)
    assert collect_sorted(ops.as_points(df, "y", "x", keep=["id"])) == [(1, 2.5, 3.0)]
    with pytest.raises(ValueError, match="boolean"):
        ops.as_points(df.selectExpr("x > 0 AS flag", "x"), "flag", "x")


@pytest.mark.parametrize("value", [None, math.nan, math.inf])
def test_strict_conversion_fails_even_for_count_action(spark, value):
    df = frame(spark, "a DOUBLE, b DOUBLE", [(1.0, 1.0), (value, 1.0)])
    with pytest.raises(PySparkException, match="not a valid position"):
        ops.as_points(df, "a", "b", strict=True).count()


def test_deduplication_treats_negative_zero_as_zero(spark):
    (row,) = ops.distinct_points(
        PointSet.of([(-0.0, -0.0), (0.0, 0.0)]).frame(spark)
    ).collect()
    assert (row.point_id, row.copies, math.copysign(1, row.x)) == (1, 2, 1)


def test_negative_ids_map_to_non_negative_partitions(points, bag):
    assert collect_by_key(ops.partition_points(points, 7), "part") == bag.keyed(
        bag.ids % 7
    )


def test_profile_counts_rows_valid_points_and_distinct_positions(spark):
    rows = [(None, 1.0, 2.0), (None, 1.0, 2.0), (None, 1e300, 0.0), (7, math.nan, 1.0)]
    profile_df = ops.profile_points(
        frame(spark, "g INT, x DOUBLE, y DOUBLE", rows), ["g"]
    )
    assert collect_sorted(profile_df) == [
        (7, 1, 0, 0, None, None, None, None),
        (None, 3, 2, 1, 1, 1, 2, 2),
    ]


def test_event_points_preserve_duplicates_and_group_null_types(spark):
    early = datetime(2023, 12, 31, 23)
    late = datetime(2024, 1, 1, 2)
    null_type_rows = [
        (1, early, None, 5.0),
        (1, early, None, 5.0),
        (2, late, None, 7.0),
    ]
    events_df = frame(
        spark,
        SCHEMAS["events"],
        [*null_type_rows, (3, late, "", 1.0), (4, None, "", 1.0)],
    )
    assert collect_sorted(event_points(events_df)) == [
        (1, -1, 5),
        (1, -1, 5),
        (2, 2, 7),
        (3, 2, 1),
    ]
    scaled_rows = collect_sorted(scaled_event_points(events_df), "event_id", "x", "y")
    assert scaled_rows == [(1, 0, 0), (1, 0, 0), (2, 1, 1), (3, 0, 0)]
