"""Copy-on-write merges into stored tables, writing a new version of each affected partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pointscope.plans.frames import aggregate
from pointscope.plans.lineage import materialize
from pointscope.sources.store import Commit, Table


def get_affected_partitions(df: DataFrame, table: Table) -> list[tuple]:
    """Return the distinct partition values in ``df``, one tuple per partition directory."""
    if not table.partition_by:
        return [] if df.isEmpty() else [()]
    return [tuple(row) for row in df.select(*table.partition_by).distinct().collect()]


def merge_rows(
    commit: Commit,
    table: Table,
    updates: DataFrame,
    keys: Sequence[str],
    keep: str = "true",
) -> None:
    """Merge ``updates`` on ``keys``, upserting rows that satisfy ``keep`` and deleting the rest."""
    updates = materialize(updates)
    if partitions := get_affected_partitions(updates, table):
        existing = commit.store.read(table, partitions)
        unchanged = existing.join(updates, list(keys), "anti")
        commit.replace(
            table,
            updates.filter(keep).to(existing.schema).unionByName(unchanged),
            partitions,
        )


def merge_aggregates(
    commit: Commit, table: Table, partial_aggs: DataFrame, /, **agg_funcs: str
) -> None:
    """Merge partial aggregates into the table, grouping by the columns not in ``agg_funcs``."""
    partial_aggs = materialize(partial_aggs)
    if partitions := get_affected_partitions(partial_aggs, table):
        combined = commit.store.read(table, partitions).unionByName(partial_aggs)
        keys = [name for name in combined.columns if name not in agg_funcs]
        agg_exprs = {name: f"{func}({name})" for name, func in agg_funcs.items()}
        commit.replace(table, aggregate(combined, keys, **agg_exprs), partitions)
