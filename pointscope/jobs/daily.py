"""Daily outlier table, partitioned by UTC day. Neighbors are counted only within the same day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from pointscope.arguments import validate_count
from pointscope.functions.time import utc_date
from pointscope.operators.outliers import exact_outliers
from pointscope.sources.merges import get_affected_partitions
from pointscope.sources.store import Store, Table

OUTLIERS = Table(
    "daily_outliers",
    "point_id BIGINT, observed_day DATE, neighbors BIGINT",
    partition_by=("observed_day",),
)


def read_daily_outliers(store: Store) -> DataFrame:
    """Return the current daily outliers as ``point_id, observed_day, neighbors``."""
    return store.read(OUTLIERS)


def refresh_days(
    points: DataFrame, days: Sequence[date], d: float, m: int, store: Store
) -> None:
    """Recompute and overwrite the partitions for the given days, leaving all others unchanged."""
    if not days:
        return
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(set(days)))
    # The range predicate enables file skipping; the IN filter then selects the exact days.
    start, end = (
        f"TIMESTAMP '{day} 00:00:00Z'" for day in (min(days), max(days) + timedelta(1))
    )
    in_range = points.filter(f"observed_at >= {start} AND observed_at < {end}")
    daily_points = in_range.selectExpr(
        "point_id", "x", "y", f"{utc_date('observed_at')} AS observed_day"
    )
    outliers = exact_outliers(
        daily_points.filter(f"observed_day IN ({date_literals})"),
        d,
        m,
        ["observed_day"],
    )
    with store.commit() as commit:
        commit.replace(OUTLIERS, outliers.drop("x", "y"), [(day,) for day in days])


def backfill(
    points: DataFrame, d: float, m: int, store: Store, days_per_commit: int = 32
) -> DataFrame:
    """Compute every day missing from the store, oldest first, and return the full table.

    An interrupted backfill loses at most the current batch of ``days_per_commit`` days.
    """
    validate_count("days_per_commit", days_per_commit, minimum=1)
    observed_days = points.selectExpr(
        f"{utc_date('observed_at')} AS observed_day"
    ).dropna()
    missing_days = sorted(
        day
        for (day,) in store.unwritten(
            OUTLIERS, get_affected_partitions(observed_days, OUTLIERS)
        )
    )
    for offset in range(0, len(missing_days), days_per_commit):
        refresh_days(
            points, missing_days[offset : offset + days_per_commit], d, m, store
        )
    return read_daily_outliers(store)
