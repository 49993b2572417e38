"""Distributed row numbering and prefix sums that never move a whole table or group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointscope.plans.frames import aggregate, with_sql_columns, quote_columns
from pointscope.plans.lineage import materialize
from pointscope.plans.sizing import is_small, get_shuffle_partitions
from pointscope.plans.skew import salted_join, top_n_per_group

# Number of low bits in which monotonically_increasing_id stores the row index within a partition.
ROW_BITS = 33

# Maximum number of rows per group to rank in a single task.
MAX_RANKED_ROWS = 1_000_000


def _range_partition(
    rows: DataFrame, order: Sequence[Column | str], place: str
) -> DataFrame:
    """Sort and materialize rows, adding an increasing ``place`` (partition ID in the high bits)."""
    sorted_rows = rows.withColumn(place, F.spark_partition_id()).orderBy(*order, place)
    return materialize(sorted_rows.withColumn(place, F.monotonically_increasing_id()))


def add_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add ``rank_col``, a 1-based row number in the given order, breaking ties arbitrarily.

    The rows are range-partitioned and materialized. Only the per-partition counts go to a single
    task, and the resulting offsets are broadcast. Even a heavily skewed sort key is split across
    partitions.
    """
    partitioned = _range_partition(rows, order, rank_col)
    partition_counts = partitioned.groupBy(
        F.shiftright(rank_col, ROW_BITS).alias("_range")
    ).count()
    preceding_count_sql = "sum(count) OVER (ORDER BY _range) - count"
    offsets = partition_counts.selectExpr(
        "_range", f"{preceding_count_sql} - (_range << {ROW_BITS}) + 1 AS _shift"
    )
    joined = partitioned.join(
        F.broadcast(offsets), F.shiftright(rank_col, ROW_BITS) == offsets["_range"]
    )
    return joined.withColumn(rank_col, F.col(rank_col) + offsets["_shift"]).drop(
        *offsets
    )


def add_group_row_number(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, however large. Null is a valid group key."""
    numbered = with_sql_columns(
        add_global_row_number(rows, [*by, *order], rank_col),
        _group=f"struct({quote_columns(by)})",
    )
    group_starts = aggregate(numbered, ["_group"], _first=f"min(`{rank_col}`)")
    joined = salted_join(numbered, group_starts, ["_group"])
    return with_sql_columns(joined, **{rank_col: f"`{rank_col}` - _first + 1"}).drop(
        "_group", "_first"
    )


def first_n_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows per group, numbered in ``rank_col``.

    ``order`` lists SQL expressions to sort by, ascending. For a small limit, per-partition top-N
    results are merged. If that could overload a task, the groups are numbered across many tasks
    instead, so ``limit`` may be as large as the table.
    """
    if is_small(rows) or limit * get_shuffle_partitions(rows) <= MAX_RANKED_ROWS:
        ranked = top_n_per_group(rows, by, ", ".join(order), limit, rank_col)
        return with_sql_columns(ranked, **{rank_col: f"bigint(`{rank_col}`)"})
    numbered = add_group_row_number(
        materialize(rows), by, [F.expr(expr) for expr in order], rank_col
    )
    return numbered.filter(f"`{rank_col}` <= {limit}")


def add_exclusive_prefix_sum(
    rows: DataFrame, order: Sequence[Column | str], weight: str, total: str
) -> DataFrame:
    """Add ``total``, the sum of the ``weight`` column over all preceding rows in ``order``."""
    partitioned = with_sql_columns(
        _range_partition(rows, order, "_place"), _range=f"_place >> {ROW_BITS}"
    )
    partition_sums = aggregate(partitioned, ["_range"], _sum=f"sum(`{weight}`)")
    offsets = partition_sums.selectExpr(
        "_range", "sum(_sum) OVER (ORDER BY _range) - _sum AS _shift"
    )
    local_sum_sql = (
        f"sum(`{weight}`) OVER (PARTITION BY _range ORDER BY _place) - `{weight}`"
    )
    joined = with_sql_columns(
        partitioned.join(F.broadcast(offsets), "_range"),
        **{total: f"_shift + {local_sum_sql}"},
    )
    return joined.drop("_place", "_range", "_shift")
