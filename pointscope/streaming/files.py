"""Incremental ingestion of ``x,y`` text files. Each file is tracked by path and loaded once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pointscope.plans.frames import aggregate, with_sql_columns
from pointscope.sources.files import Folder, escape_glob
from pointscope.sources.merges import merge_aggregates
from pointscope.sources.store import Commit, Store, Table
from pointscope.sources.text import parse_lines
from pointscope.streaming.runner import start_job

_SOURCE_FILE_SCHEMA = "input_name STRING, file_name STRING"

POINTS = Table(
    "points",
    f"point_id BIGINT, {_SOURCE_FILE_SCHEMA}, x DOUBLE, y DOUBLE",
    appended=True,
)
QUARANTINE = Table(
    "quarantine", f"{_SOURCE_FILE_SCHEMA}, line STRING, problem STRING", appended=True
)
TOTALS = Table(
    "totals",
    "input_name STRING, n_points BIGINT, n_bad BIGINT, min_x DOUBLE, max_x DOUBLE, min_y DOUBLE, "
    "max_y DOUBLE, last_id BIGINT",
)

# Column name -> (per-batch aggregate expression, function that merges partial aggregates).
_TOTALS_AGGREGATES = {
    "n_points": ("count(x)", "sum"),
    "n_bad": ("count(problem)", "sum"),
    "min_x": ("min(x)", "min"),
    "max_x": ("max(x)", "max"),
    "min_y": ("min(y)", "min"),
    "max_y": ("max(y)", "max"),
    "last_id": ("max(point_id)", "max"),
}


def _ingest_lines(lines: DataFrame, commit: Commit) -> None:
    first_id = (
        commit.store.read(TOTALS).selectExpr("coalesce(max(last_id) + 1, 0)").first()[0]
    )
    valid_points = lines.filter("problem IS NULL").drop("line", "problem")
    with_ids = with_sql_columns(
        valid_points, point_id=f"{first_id} + monotonically_increasing_id()"
    )
    points = commit.add(POINTS, with_ids)
    quarantined = commit.add(
        QUARANTINE, lines.filter("problem IS NOT NULL").drop("x", "y")
    )
    written = points.unionByName(quarantined, allowMissingColumns=True)
    partial_aggs = aggregate(
        written,
        ["input_name"],
        **{name: expr for name, (expr, _) in _TOTALS_AGGREGATES.items()},
    )
    merge_aggregates(
        commit,
        TOTALS,
        partial_aggs,
        **{name: func for name, (_, func) in _TOTALS_AGGREGATES.items()},
    )


def start_file_ingest(
    input_dir: str,
    store: Store,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append points to ``POINTS`` and invalid lines to ``QUARANTINE``; see also ``read_totals``.

    ``input_name`` is a file's top-level subdirectory in ``input_dir``, or '' for files at the root.
    """
    reader = store.spark.readStream.option("recursiveFileLookup", True)
    # By default, Spark ignores files whose modification time is over a week older than the newest.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    depth = Folder(store.spark, input_dir).depth()
    path_expr = "regexp_replace(_metadata.file_path, '^[^/]*(//[^/]*)?/', '')"
    lines = reader.text(escape_glob(str(input_dir))).selectExpr(
        "value AS line",
        f"split(url_decode(replace({path_expr}, '+', '%2B')), '/') AS _names",
    )
    with_source = lines.selectExpr(
        f"IF(size(_names) > {depth + 1}, _names[{depth}], '') AS input_name",
        "element_at(_names, -1) AS file_name",
        "line",
    )
    parsed = with_sql_columns(
        parse_lines(with_source), line="IF(problem IS NULL, NULL, line)"
    )
    return start_job(parsed, store, _ingest_lines, every)


def load_files(input_dir: str, store: Store) -> DataFrame:
    """Ingest any new files into the store and return the full ``POINTS`` table."""
    start_file_ingest(input_dir, store).awaitTermination()
    return store.read(POINTS)


def read_totals(store: Store) -> DataFrame:
    """Read ``n_points, n_bad`` and the bounding box of the points for each ``input_name``."""
    return store.read(TOTALS).drop("last_id")
