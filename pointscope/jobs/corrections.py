"""Incremental updates to a stored point table and its optional density grid from a change log.

The tables are partitioned into hash buckets. A merge joins the changes to the affected buckets and
rewrites those as one new version. A separate table tracks the latest change applied to each point,
so replayed changes and late-arriving older changes are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row

from pointscope.arguments import validate_count
from pointscope.operators.changes import get_latest_changes
from pointscope.operators.grid import assign_cells, cell_counts
from pointscope.operators.points import filter_valid_points
from pointscope.plans.frames import aggregate, prefix_other_columns, with_sql_columns
from pointscope.plans.lineage import materialize, scratch_scope
from pointscope.sources.merges import merge_rows, get_affected_partitions
from pointscope.sources.store import Commit, Store, Table

BUCKET = "store_bucket"

# Upper limit on the bucket count, which is derived from the size of the initial load.
MAX_BUCKETS = 1 << 14

# Square blocks 2**CELL_BUCKET_BITS cells wide share a bucket, so local changes touch few buckets.
CELL_BUCKET_BITS = 8


def _bucketed_table(name: str, schema_ddl: str) -> Table:
    return Table(name, f"{schema_ddl}, {BUCKET} INT", partition_by=(BUCKET,))


LAYOUT = Table("layout", "point_columns STRING, n_buckets INT, grid_d DOUBLE")
APPLIED = _bucketed_table(
    "applied_changes", "point_id BIGINT, changed_at TIMESTAMP, change_id BIGINT"
)
CELLS = _bucketed_table("cells", "i BIGINT, j BIGINT, size BIGINT")
CELL_CHANGES = Table(
    "cell_changes",
    "i BIGINT, j BIGINT, old_size BIGINT, new_size BIGINT",
    appended=True,
)

_INITIAL_LOAD = "initial-load"
_CELL_SQUARE = f"shiftright(i, {CELL_BUCKET_BITS}), shiftright(j, {CELL_BUCKET_BITS})"


def _with_bucket(rows: DataFrame, key: str, n_buckets: int) -> DataFrame:
    return with_sql_columns(
        rows, **{BUCKET: f"int(pmod(xxhash64({key}), {n_buckets}))"}
    )


def _read_layout(store: Store) -> tuple[Row, Table]:
    """Return the layout metadata saved by the initial load and the point table definition."""
    if not (layout := store.read(LAYOUT).first()):
        raise FileNotFoundError(f"no point table in {store.path}")
    return layout, _bucketed_table("points", layout.point_columns)


def create_point_table(
    rows: DataFrame,
    store: Store,
    grid_d: float | None = None,
    bucket_points: int = 1_000_000,
) -> None:
    """Write the raw point rows, and their grid if ``grid_d`` is given. No-op if already loaded.

    Updating a point later rewrites its bucket, which initially holds about ``bucket_points`` rows.
    """
    validate_count("bucket_points", bucket_points, minimum=1)
    if store.has_commit(_INITIAL_LOAD):
        return
    n_buckets = min(rows.count() // bucket_points + 1, MAX_BUCKETS)
    schema_ddl = rows.schema.toNullable().toDDL()
    layout = schema_ddl, n_buckets, None if grid_d is None else float(grid_d)
    with store.commit(_INITIAL_LOAD) as commit:
        commit.replace(
            LAYOUT, store.spark.createDataFrame([layout], LAYOUT.schema).coalesce(1)
        )
        points = _with_bucket(rows, "bigint(point_id)", n_buckets)
        commit.replace(_bucketed_table("points", schema_ddl), points)
        if grid_d is not None:
            cells = cell_counts(filter_valid_points(rows), grid_d)
            commit.replace(CELLS, _with_bucket(cells, _CELL_SQUARE, n_buckets))


def read_point_table(store: Store) -> DataFrame:
    """Return the current points with their original columns."""
    return store.read(_read_layout(store)[1]).drop(BUCKET)


def read_grid(store: Store) -> DataFrame:
    """Return the current non-empty cells, which match a full recount of ``read_point_table``."""
    return store.read(CELLS).drop(BUCKET)


def _update_grid(
    commit: Commit, before: DataFrame, after: DataFrame, layout: Row
) -> None:
    def with_sign(rows: DataFrame, sign: int) -> DataFrame:
        return filter_valid_points(rows).selectExpr("x", "y", f"{sign} AS sign")

    signed_points = assign_cells(
        with_sign(before, -1).union(with_sign(after, 1)), layout.grid_d
    )
    deltas = aggregate(signed_points, ["i", "j"], growth="sum(sign)").filter(
        "growth != 0"
    )
    deltas = materialize(_with_bucket(deltas, _CELL_SQUARE, layout.n_buckets))
    old_cells = commit.store.read(CELLS, get_affected_partitions(deltas, CELLS)).join(
        deltas, ["i", "j"], "semi"
    )
    cell_changes = deltas.join(old_cells.drop(BUCKET), ["i", "j"], "left").selectExpr(
        "i",
        "j",
        "coalesce(size, 0) AS old_size",
        "coalesce(size, 0) + growth AS new_size",
    )
    cells = commit.add(CELL_CHANGES, cell_changes).selectExpr(
        "i", "j", "new_size AS size"
    )
    cells = _with_bucket(cells, _CELL_SQUARE, layout.n_buckets)
    merge_rows(commit, CELLS, cells, ["i", "j"], keep="size > 0")


def _get_unapplied_changes(
    changes: DataFrame, store: Store, n_buckets: int
) -> DataFrame:
    """Return the latest change for each point, unless it or a newer one was already applied."""
    latest = materialize(
        _with_bucket(get_latest_changes(changes), "bigint(point_id)", n_buckets)
    )
    applied = store.read(APPLIED, get_affected_partitions(latest, APPLIED)).join(
        latest, "point_id", "semi"
    )
    unapplied = latest.join(
        prefix_other_columns(applied, ["point_id"]), "point_id", "left"
    ).filter(
        "other_change_id IS NULL OR (changed_at, change_id) > (other_changed_at, other_change_id)"
    )
    return materialize(unapplied.select(latest.columns))


def merge_changes(changes: DataFrame, store: Store) -> None:
    """Apply the upserts and deletes in a change log to the point table.

    ``changes`` has ``change_id, point_id, is_delete, changed_at`` and the new column values. Stored
    columns missing from the log keep their values, even across a delete and a later reinsert. If
    the store has a grid, cells whose size changes are updated and recorded in ``CELL_CHANGES``.
    """
    layout, points_table = _read_layout(store)
    deleted_table = _bucketed_table("deleted_points", layout.point_columns)
    with scratch_scope(store.spark):
        unapplied = _get_unapplied_changes(changes, store, layout.n_buckets)
        if not (buckets := get_affected_partitions(unapplied, points_table)):
            return
        before = materialize(
            store.read(points_table, buckets).join(unapplied, "point_id", "semi")
        )
        existing = before.unionByName(
            store.read(deleted_table, buckets).join(unapplied, "point_id", "semi")
        )
        preserved_values = existing.drop(*set(unapplied.columns) - {"point_id"})
        after = materialize(unapplied.join(preserved_values, "point_id", "left"))
        with store.commit() as commit:
            merge_rows(commit, points_table, after, ["point_id"], keep="NOT is_delete")
            merge_rows(commit, deleted_table, after, ["point_id"], keep="is_delete")
            merge_rows(commit, APPLIED, after, ["point_id"])
            if layout.grid_d is not None:
                _update_grid(commit, before, after.filter("NOT is_delete"), layout)
