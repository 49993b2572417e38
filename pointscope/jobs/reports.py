"""End-to-end runs over a single input, each reporting its arguments, results and step timings."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointscope.arguments import validate_count, validate_radius
from pointscope.operators import grid, kcenter
from pointscope.operators.centers import clustering_radius
from pointscope.operators.outliers import exact_outliers
from pointscope.operators.points import count_points, filter_valid_points
from pointscope.plans.frames import with_sql_columns, union_all
from pointscope.plans.lineage import materialize
from pointscope.plans.sizing import ensure_min_partitions
from pointscope.plans.skew import top_n_overall
from pointscope.sources.text import parse_lines, read_lines

log = logging.getLogger(__name__)


@dataclass
class Report:
    """A run's arguments, elapsed seconds per step, and result rows."""

    arguments: dict[str, object]
    seconds: dict[str, float] = field(default_factory=dict)
    rows: DataFrame | None = None

    def __post_init__(self) -> None:
        log.info("arguments: %s", self.arguments)

    @contextmanager
    def timing(self, step: str) -> Iterator[None]:
        """Record and log the elapsed time of a block."""
        start = time.perf_counter()
        yield
        self.seconds[step] = time.perf_counter() - start
        log.info("%s took %.3f s", step, self.seconds[step])


def _load_text(
    spark: SparkSession, path: str, parts: int, strict: bool
) -> tuple[DataFrame, int]:
    """Parse the input once and return the valid points and the number of invalid lines."""
    lines = ensure_min_partitions(read_lines(spark, path), parts)
    parsed = with_sql_columns(
        parse_lines(lines, strict), point_id="monotonically_increasing_id()"
    )
    parsed = materialize(parsed.drop("line"))
    n_bad = parsed.filter("problem IS NOT NULL").count()
    return parsed.filter("problem IS NULL").drop("problem"), n_bad


def _unpivot_totals(totals: DataFrame, **item_exprs: str) -> DataFrame:
    """Unpivot the single row of ``totals`` into one row per SQL expression, with rank 0."""
    stack_args = ", ".join(
        f"'{item}', 0, bigint({expr})" for item, expr in item_exprs.items()
    )
    return totals.selectExpr(
        f"stack({len(item_exprs)}, {stack_args}) AS (item, item_rank, n)"
    )


def _build_grid_items(points: DataFrame, d: float, m: int, top: int) -> DataFrame:
    cells = grid.cell_counts(points, d)
    totals = grid.summarize_cell_counts(
        with_sql_columns(grid.cell_neighborhoods(cells), status=grid.cell_status_sql(m))
    )
    smallest_cells = top_n_overall(cells, "size, i, j", top, "item_rank")
    return union_all(
        [
            _unpivot_totals(
                totals, points="n_points", sure="n_sure", uncertain="n_uncertain"
            ),
            smallest_cells.selectExpr(
                "'cell' AS item", "item_rank", "size AS n", "i", "j"
            ),
        ]
    )


def validate_outlier_arguments(d: float, m: int, top: int, parts: int) -> None:
    """Raise ``ValueError`` on invalid ``build_grid_report`` or ``build_outlier_report`` args."""
    validate_radius("d", d)
    validate_count("m", m)
    validate_count("top", top)
    validate_count("parts", parts, minimum=1)


def build_grid_report(
    raw_points: DataFrame, d: float, m: int, top: int, parts: int
) -> Report:
    """Report grid-based outlier counts for a table with ``x, y``, in at least ``parts`` partitions.

    The columns are ``item, item_rank, n, i, j``. The rows are the counts 'points', 'sure' and
    'uncertain' at rank 0, and the ``top`` smallest cells as 'cell'.
    """
    validate_outlier_arguments(d, m, top, parts)
    report = Report({"d": d, "m": m, "top": top, "parts": parts})
    with report.timing("grid outliers"):
        points = ensure_min_partitions(
            filter_valid_points(raw_points).select("x", "y"), parts
        )
        report.rows = materialize(_build_grid_items(points, d, m, top))
    return report


def build_outlier_report(
    spark: SparkSession,
    path: str,
    d: float,
    m: int,
    top: int,
    parts: int,
    strict: bool = False,
) -> Report:
    """Report exact and grid-based outlier results for text files of any size.

    The columns are ``item, item_rank, n, x, y, i, j``. The rows are those of ``build_grid_report``,
    the counts 'bad' (invalid lines) and 'exact', and the ``top`` outliers with the fewest neighbors
    as 'outlier'. With ``strict``, an invalid line fails the run.
    """
    validate_outlier_arguments(d, m, top, parts)
    report = Report({"path": path, "d": d, "m": m, "top": top, "parts": parts})
    with report.timing("load"):
        points, n_bad = _load_text(spark, path, parts, strict)
    with report.timing("exact outliers"):
        outliers = materialize(exact_outliers(points.select("x", "y"), d, m))
    with report.timing("grid outliers"):
        grid_items = materialize(_build_grid_items(points, d, m, top))
    top_outliers = top_n_overall(outliers, "neighbors, x, y", top, "item_rank")
    items = [
        _unpivot_totals(count_points(outliers), bad=str(n_bad), exact="n_points"),
        top_outliers.selectExpr(
            "'outlier' AS item", "item_rank", "neighbors AS n", "x", "y"
        ),
        grid_items,
    ]
    report.rows = union_all(items).select("item", "item_rank", "n", "x", "y", "i", "j")
    return report


def build_auto_radius_report(
    spark: SparkSession, path: str, m: int, k: int, parts: int, strict: bool = False
) -> Report:
    """Cluster points from text files with two-round k-center, and count outliers at that radius.

    The report has one row per center with ``center_rank, x, y``, and every row repeats ``n_points,
    n_bad, radius, n_sure, n_uncertain``. With ``strict``, an invalid line or a zero radius fails
    the run.
    """
    validate_count("m", m)
    validate_count("k", k, minimum=1)
    validate_count("parts", parts, minimum=1)
    report = Report({"path": path, "m": m, "k": k, "parts": parts})
    with report.timing("load"):
        points, n_bad = _load_text(spark, path, 1, strict)
    with report.timing("coreset"):
        coreset = materialize(kcenter.kcenter_coreset(points, k, parts, weighted=False))
    with report.timing("centers"):
        centers = kcenter.centers_of_coreset(coreset, k, parts)
    with report.timing("radius"):
        radius = clustering_radius(points, centers).first().radius
    with report.timing("grid outliers"):
        counts = kcenter.outlier_counts_at_radius(points, radius, m, strict).first()
    report.rows = centers.drop("point_id").withColumns(
        {
            "n_points": F.lit(counts.n_points).cast("bigint"),
            "n_bad": F.lit(n_bad).cast("bigint"),
            "radius": F.lit(radius).cast("double"),
            "n_sure": F.lit(counts.n_sure).cast("bigint"),
            "n_uncertain": F.lit(counts.n_uncertain).cast("bigint"),
        }
    )
    return report
