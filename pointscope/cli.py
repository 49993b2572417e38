"""Command-line interface. Run with ``python -m pointscope <command> ...`` or ``spark-submit``."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pointscope.jobs import batches, corrections, daily, publish, reports, tiles
from pointscope.operators.points import as_points, filter_valid_points
from pointscope.queries.catalog import all_queries
from pointscope.queries.common import STORE_CONFIG_KEY
from pointscope.sources.store import Store
from pointscope.sources.text import read_points
from pointscope.streaming.files import start_file_ingest

ARGUMENTS = {
    "path": {"help": "a file, folder or glob of headerless x,y text"},
    "folder": {
        "help": "a folder in which x,y text files land, one subfolder per input"
    },
    "points": {"help": "a Parquet table with point_id, x and y"},
    "centers": {"help": "a Parquet table with center_rank, x and y"},
    "changes": {"help": "a Parquet log of changes to the points"},
    "requests": {"help": "a Parquet table of requested runs"},
    "lines": {"help": "a Parquet table with the text lines of their inputs"},
    "store": {
        "help": "the folder of the job's tables; use the same one to resume or rerun"
    },
    "--store": {"help": "the folder in which to keep tables and models"},
    "name": {"help": "one of the names that the queries command lists"},
    "data_dir": {"help": "a folder of Parquet tables"},
    "output": {"help": "a new folder for the result, as Parquet"},
    "d": {"type": float, "help": "the neighborhood radius"},
    "m": {"type": int, "help": "the most neighbors of an outlier, itself included"},
    "k": {"type": int, "help": "the number of centers"},
    "top": {"type": int, "help": "the number of outliers and of cells to list"},
    "parts": {
        "type": int,
        "help": "the number of groups to cluster, or of partitions to read",
    },
    "side": {"type": int, "help": "the number of tiles along each axis"},
    "slack": {
        "type": float,
        "help": "a center's capacity over an even share of the points",
    },
    "--strict": {"action": "store_true", "help": "fail on a bad line or a zero radius"},
    "--parquet": {
        "action": "store_true",
        "help": "the path is a Parquet table with x and y",
    },
    "--day": {
        "type": date.fromisoformat,
        "help": "recompute this day instead of missing ones",
    },
    "--grid-d": {"type": float, "help": "also keep the density grid for this radius"},
    "--every": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
}


def _get_spark() -> SparkSession:
    return SparkSession.builder.appName("pointscope").getOrCreate()


def _read_parquet(path: str) -> DataFrame:
    return _get_spark().read.parquet(path)


def _open_store(args: Namespace) -> Store:
    return Store(_get_spark(), args.store)


def _print_report(report: reports.Report) -> None:
    print(*(f"{name}={value}" for name, value in report.arguments.items()))
    print(*report.rows.columns, sep="\t")
    for row in report.rows.orderBy(report.rows.columns[:2]).toLocalIterator():
        print(*("" if value is None else value for value in row), sep="\t")
    for step, seconds in report.seconds.items():
        print(f"{step}: {seconds:.3f} s")


def _run_outliers(args: Namespace) -> None:
    """Report exact and grid outlier counts side by side."""
    settings = args.d, args.m, args.top, args.parts
    _print_report(
        reports.build_outlier_report(_get_spark(), args.path, *settings, args.strict)
    )


def _run_grid(args: Namespace) -> None:
    """Report grid outlier counts only."""
    settings = args.d, args.m, args.top, args.parts
    reports.validate_outlier_arguments(*settings)
    if args.parquet:
        points = as_points(_read_parquet(args.path), "x", "y", strict=args.strict)
    else:
        points = read_points(_get_spark(), args.path, args.strict)
    _print_report(reports.build_grid_report(points, *settings))


def _run_auto_radius(args: Namespace) -> None:
    """Report grid outlier counts at the k-center radius."""
    settings = args.m, args.k, args.parts
    _print_report(
        reports.build_auto_radius_report(
            _get_spark(), args.path, *settings, args.strict
        )
    )


def _run_batch(args: Namespace) -> None:
    """Process all requested runs that have no result yet."""
    for run_job in (batches.run_outlier_batch, batches.run_auto_radius_batch):
        run_job(
            _read_parquet(args.requests), _read_parquet(args.lines), _open_store(args)
        )


def _run_ingest(args: Namespace) -> None:
    """Ingest new text files into a point table and a quarantine table."""
    start_file_ingest(
        args.folder, _open_store(args), every=args.every
    ).awaitTermination()


def _run_export(args: Namespace) -> None:
    """Publish the points without outliers and invalid rows, and print the output paths."""
    store = _open_store(args)
    publish.export_clean_points(_read_parquet(args.points), args.d, args.m, store)
    for table in (publish.CLEAN_POINTS, publish.QUARANTINE, publish.CLEAN_POINTS_TEXT):
        print(table.name, store.location(table), sep="\t")


def _run_daily(args: Namespace) -> None:
    """Backfill or refresh the daily outlier table, by observed_at."""
    points = filter_valid_points(_read_parquet(args.points))
    if args.day:
        daily.refresh_days(points, [args.day], args.d, args.m, _open_store(args))
    else:
        daily.backfill(points, args.d, args.m, _open_store(args))


def _run_merge(args: Namespace) -> None:
    """Merge a change log into a stored copy of the points."""
    corrections.create_point_table(
        _read_parquet(args.points), _open_store(args), args.grid_d
    )
    corrections.merge_changes(_read_parquet(args.changes), _open_store(args))


def _run_tile(args: Namespace) -> None:
    """Store the points in compact, evenly filled tiles."""
    tiles.publish_tiles(
        filter_valid_points(_read_parquet(args.points)), args.side, _open_store(args)
    )


def _run_assign(args: Namespace) -> None:
    """Assign the points to capacity-constrained centers, and print the output path."""
    points, centers = (
        filter_valid_points(_read_parquet(path)) for path in (args.points, args.centers)
    )
    publish.publish_assignment(points, centers, args.slack, _open_store(args))
    print(_open_store(args).location(publish.ASSIGNMENTS))


def _list_queries(_: Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__}")


def _run_query(args: Namespace) -> None:
    """Run a built-in query. With --store, the tables and models that it saves are kept."""
    queries = all_queries()
    if args.name not in queries:
        raise ValueError(f"no query is named {args.name!r}")
    spark = _get_spark().newSession()
    if args.store:
        spark.conf.set(STORE_CONFIG_KEY, args.store)
    queries[args.name](spark, args.data_dir).write.parquet(args.output)


COMMANDS = {
    "outliers": (_run_outliers, "path d m top parts --strict"),
    "grid": (_run_grid, "path d m top parts --strict --parquet"),
    "auto-radius": (_run_auto_radius, "path m k parts --strict"),
    "batch": (_run_batch, "requests lines store"),
    "ingest": (_run_ingest, "folder store --every"),
    "export": (_run_export, "points d m store"),
    "daily": (_run_daily, "points d m store --day"),
    "merge": (_run_merge, "points changes store --grid-d"),
    "tile": (_run_tile, "points side store"),
    "assign": (_run_assign, "points centers slack store"),
    "queries": (_list_queries, ""),
    "query": (_run_query, "name data_dir output --store"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, exiting with a usage message if the arguments are invalid."""
    parser = ArgumentParser(
        prog="pointscope", description="Find outliers in 2-D points."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    args = parser.parse_args(argv)
    try:
        args.run(args)
    except (ValueError, FileNotFoundError) as error:
        parser.error(str(error))
