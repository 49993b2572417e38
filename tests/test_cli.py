"""Tests that each CLI command dispatches to its job with the supplied arguments."""

from datetime import date

import pytest

from pointscope import cli
from pointscope.jobs import batches, corrections, daily, publish, tiles
from pointscope.models.gaussian import MIXTURE
from pointscope.sources.tables import SCHEMAS
from pointscope.streaming import files
from tests.samples import FIFTEEN_POINTS, frame, collect_sorted


@pytest.fixture
def text_folder(spark, tmp_path):
    (tmp_path / "text").mkdir()
    (tmp_path / "text" / "input.txt").write_text(
        "\n".join(f"{x},{y}" for x, y in FIFTEEN_POINTS)
    )
    return str(tmp_path / "text")


@pytest.fixture
def table(spark, tmp_path):
    def write_table(name, *rows):
        frame(spark, SCHEMAS[name], rows).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_table


@pytest.mark.parametrize(
    ("command", "arguments", "line"),
    [
        ("outliers", "1 3 0 2", "exact\t0\t9"),
        ("grid", "1 3 2 1 --strict", "cell\t2\t1\t1\t11"),
        ("auto-radius", "3 3 1", "1\t0.4\t0.9\t15\t0\t1.9416487838947594\t1\t8"),
    ],
)
def test_reports_print_arguments_rows_and_timings(
    text_folder, capsys, command, arguments, line
):
    cli.main([command, text_folder, *arguments.split()])
    output = capsys.readouterr().out
    assert "m=3" in output and line in output and "grid outliers: " in output


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("0 3 1 1", "d must be"),
        ("nan 3 1 1", "d must be"),
        ("1 3.0 1 1", "invalid int"),
        ("1 3 -1 1", "top must be"),
        ("1 3 1 0", "parts must be"),
        ("1 3 1 1", "no such file"),
    ],
)
def test_arguments_are_validated_before_input_path(spark, capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(["outliers", "missing.txt", *arguments.split()])
    assert complaint in capsys.readouterr().err


def test_export_daily_and_merge_commands(table, store):
    points_path = table("points", (1, 7, 0.0, 0.0, 0, None))
    cli.main(["export", points_path, "1", "0", store.path])
    assert store.read(publish.CLEAN_POINTS).count() == 1
    cli.main(["daily", points_path, "1", "1", store.path, "--day", "1970-01-01"])
    assert collect_sorted(daily.read_daily_outliers(store)) == [
        (1, date(1970, 1, 1), 1)
    ]
    changes_path = table("point_changes", (1, 1, False, 7, 1.0, 0.0, 0))
    cli.main(["merge", points_path, changes_path, store.path, "--grid-d", "1"])
    assert collect_sorted(corrections.read_grid(store)) == [(2, 0, 1)]


def test_tile_and_assign_commands(spark, table, store, capsys):
    rows = [(i, 7, float(i), 0.0, 0, None) for i in range(4)] + [
        (9, 7, None, 0.0, 0, None)
    ]
    points_path = table("points", *rows)
    cli.main(["tile", points_path, "2", store.path])
    assert collect_sorted(tiles.read_area(store, 1, 2, 0, 0), "point_id") == [
        (1,),
        (2,),
    ]
    centers_path = table("centers", ("pair", 1, 0.0, 0.0), ("pair", 2, 9.0, 0.0))
    cli.main(["assign", points_path, centers_path, "1", store.path])
    assigned = spark.read.parquet(capsys.readouterr().out.strip())
    assert collect_sorted(assigned, "point_id", "center_rank") == [
        (0, 1),
        (1, 1),
        (2, 2),
        (3, 2),
    ]


def test_ingest_and_batch_commands(table, text_folder, store):
    cli.main(["ingest", text_folder, store.path])
    assert store.read(files.POINTS).count() == 15
    requests_path = table(
        "run_requests", (1, "outliers", "unknown", "1", "1", "1", "1")
    )
    cli.main(["batch", requests_path, table("point_lines"), store.path])
    assert collect_sorted(store.read(batches.OUTLIER_RUNS), "status") == [
        ("not_found",)
    ]


def test_lists_and_runs_builtin_queries(spark, data_dir, tmp_path, capsys):
    cli.main(["queries"])
    assert "count_points: The number of valid points." in capsys.readouterr().out
    cli.main(["query", "count_points", data_dir, str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).first().n_points > 0


def test_store_option_persists_model(spark, data_dir, tmp_path, store):
    output_path = str(tmp_path / "result")
    cli.main(
        ["query", "gaussian_mixture_fit", data_dir, output_path, "--store", store.path]
    )
    assert (
        collect_sorted(store.read(MIXTURE))
        == collect_sorted(spark.read.parquet(output_path))
        != []
    )
