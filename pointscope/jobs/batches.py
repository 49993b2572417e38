"""Batch processing of run requests, each with its own input and unvalidated string arguments.

``requests`` has columns ``run_id, job, input_name, arg_d, arg_m, arg_k, arg_l`` and ``lines`` has
``input_name, file_name, line_no, line``. Runs are processed as rows of a single query plan rather
than in a loop, and duplicate work is computed once. An invalid run gets an error status instead of
failing the batch. Runs that already have a result in the store are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pointscope.functions.geometry import COORDINATE_LIMIT, MIN_RADIUS, operand
from pointscope.functions.text import parse_count, parse_decimal
from pointscope.operators.grid import (
    approx_outlier_counts,
    classify_cells,
    summarize_cell_counts,
)
from pointscope.operators.kcenter import kcenter_radius_by
from pointscope.operators.outliers import exact_outliers
from pointscope.plans.frames import merge_counts, aggregate, with_sql_columns, union_all
from pointscope.plans.lineage import materialize
from pointscope.plans.ranking import first_n_per_group
from pointscope.plans.skew import salted_join
from pointscope.sources.store import Store, Table
from pointscope.sources.text import parse_lines

OUTLIER_RUNS = Table(
    "outlier_runs",
    "run_id BIGINT, status STRING, n_points BIGINT, n_exact BIGINT, n_sure BIGINT, "
    "n_uncertain BIGINT",
    appended=True,
)
OUTLIER_LISTINGS = Table(
    "outlier_listings",
    "run_id BIGINT, item STRING, item_rank INT, n BIGINT, x DOUBLE, y DOUBLE, i BIGINT, j BIGINT",
    appended=True,
)
AUTO_RADIUS_RUNS = Table(
    "auto_radius_runs",
    "run_id BIGINT, status STRING, n_points BIGINT, radius DOUBLE, n_sure BIGINT, "
    "n_uncertain BIGINT",
    appended=True,
)

# Per job: the validation predicate for its arguments, and the keys that deduplicate expensive work.
_VALID_ARGUMENT_CONDITIONS = {
    "outliers": f"d BETWEEN {operand(MIN_RADIUS)} AND {operand(COORDINATE_LIMIT)} "
    "AND m >= 0 AND k >= 0 AND parts >= 1",
    "auto_radius": "m >= 0 AND k >= 1 AND parts >= 1",
}
_TASK_DEDUP_KEYS = {"outliers": "d, m", "auto_radius": "k, parts"}


def _load_pending_runs(
    requests: DataFrame, lines: DataFrame, job: str, completed_runs: DataFrame
) -> tuple[DataFrame, DataFrame] | None:
    """Return a job's pending runs and their parsed input lines, or None if no runs are pending.

    Each run has its parsed arguments and a ``status``. Runs with status 'ok' also have a ``task``
    id, which is shared by runs that need the same computation.
    """
    pending = requests.filter(f"job = '{job}'").join(completed_runs, "run_id", "anti")
    pending = pending.selectExpr(
        "run_id",
        "input_name",
        f"{parse_decimal('arg_d')} AS d",
        f"{parse_count('arg_m')} AS m",
        f"{parse_count('arg_k')} AS k",
        f"{parse_count('arg_l')} AS parts",
    )
    input_lines = lines.join(
        pending.filter(_VALID_ARGUMENT_CONDITIONS[job]), "input_name", "semi"
    )
    parsed = materialize(parse_lines(input_lines).drop("line"))
    error_counts = aggregate(parsed, ["input_name"], n_bad="count(problem)")
    status_sql = f"""CASE WHEN ({_VALID_ARGUMENT_CONDITIONS[job]}) IS NOT TRUE THEN 'bad_arguments'
                      WHEN n_bad IS NULL THEN 'not_found'
                      WHEN n_bad > 0 THEN 'bad_input'
                      ELSE 'ok' END"""
    task_id_sql = (
        f"min(run_id) OVER (PARTITION BY status, input_name, {_TASK_DEDUP_KEYS[job]})"
    )
    runs = with_sql_columns(
        pending.join(error_counts, "input_name", "left"), status=status_sql
    ).drop("n_bad")
    runs = materialize(
        with_sql_columns(runs, task=f"IF(status = 'ok', {task_id_sql}, NULL)")
    )
    return None if runs.isEmpty() else (runs, parsed)


def _build_listings(
    runs: DataFrame, outliers: DataFrame, cells: DataFrame
) -> DataFrame:
    """Return each valid run's ``k`` outliers with the fewest neighbors and ``k`` smallest cells."""
    items = union_all(
        [
            outliers.selectExpr(
                "task", "'outlier' AS item", "neighbors AS n", "x", "y"
            ),
            cells.selectExpr("task", "'cell' AS item", "size AS n", "i", "j"),
        ]
    )
    max_k = runs.filter("status = 'ok'").selectExpr("coalesce(max(k), 0)").first()[0]
    sort_cols = ["n", "x", "y", "i", "j"]
    ranked = first_n_per_group(items, ["task", "item"], sort_cols, max_k, "item_rank")
    run_limits = runs.select("task", "run_id", "k")
    top_items = salted_join(ranked, run_limits, ["task"], like=items).filter(
        "item_rank <= k"
    )
    return top_items.selectExpr(
        "run_id", "item", "int(item_rank) AS item_rank", *sort_cols
    )


def run_outlier_batch(requests: DataFrame, lines: DataFrame, store: Store) -> DataFrame:
    """Process pending 'outliers' runs, appending to ``OUTLIER_RUNS`` and ``OUTLIER_LISTINGS``.

    Returns the full ``OUTLIER_RUNS`` table. The status is 'bad_arguments', 'not_found',
    'bad_input' (at least one line is not a valid point) or 'ok'.
    """
    if pending := _load_pending_runs(
        requests, lines, "outliers", store.read(OUTLIER_RUNS)
    ):
        runs, parsed = pending
        task_cols = ["task", "d", "m"]
        tasks = runs.filter("task = run_id").select("input_name", *task_cols)
        points = salted_join(
            parsed.select("input_name", "x", "y"), tasks, ["input_name"]
        )
        points = materialize(points.drop("input_name"))
        outliers = materialize(exact_outliers(points, "d", "m", task_cols))
        cells = materialize(classify_cells(points, "d", "m", task_cols))
        count_cols = ["n_points", "n_exact", "n_sure", "n_uncertain"]
        totals = merge_counts(
            [
                summarize_cell_counts(cells, ["task"]),
                with_sql_columns(outliers, n_exact="1L"),
            ],
            ["task"],
            *count_cols,
        )
        with store.commit() as commit:
            results = runs.join(totals, "task", "left").select(
                "run_id", "status", *count_cols
            )
            commit.add(OUTLIER_RUNS, results)
            commit.add(OUTLIER_LISTINGS, _build_listings(runs, outliers, cells))
    return store.read(OUTLIER_RUNS)


def run_auto_radius_batch(
    requests: DataFrame, lines: DataFrame, store: Store
) -> DataFrame:
    """Process pending 'auto_radius' runs, append to ``AUTO_RADIUS_RUNS`` and return that table.

    Results are deterministic: lines are partitioned by ``line_no``, and ties are broken by lowest
    file name and line number. Statuses are those of ``run_outlier_batch``, plus 'zero_radius'.
    """
    if pending := _load_pending_runs(
        requests, lines, "auto_radius", store.read(AUTO_RADIUS_RUNS)
    ):
        runs, parsed = pending
        tasks = runs.filter("task = run_id").select("input_name", "task", "k", "parts")
        partitioned_points = with_sql_columns(
            salted_join(parsed, tasks, ["input_name"]),
            point_id="struct(file_name, line_no)",
            part="pmod(line_no, parts)",
        )
        radii = kcenter_radius_by(partitioned_points, "k", ["task", "k"])
        valid_radii = radii.filter(f"radius >= {operand(MIN_RADIUS)}").drop("k")
        runs = materialize(runs.join(valid_radii, "task", "left"))

        grid_keys = ["task", "radius", "m"]
        grid_params = (
            runs.filter("radius IS NOT NULL")
            .select("input_name", *grid_keys)
            .distinct()
        )
        points = salted_join(
            parsed.select("input_name", "x", "y"), grid_params, ["input_name"]
        )
        results = runs.join(
            approx_outlier_counts(points, "radius", "m", grid_keys), grid_keys, "left"
        )
        status_sql = (
            "IF(status = 'ok' AND radius IS NULL, 'zero_radius', status) AS status"
        )
        with store.commit() as commit:
            commit.add(
                AUTO_RADIUS_RUNS,
                results.selectExpr(
                    "run_id", status_sql, "n_points", "radius", "n_sure", "n_uncertain"
                ),
            )
    return store.read(AUTO_RADIUS_RUNS)
