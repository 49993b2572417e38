"""Helpers for building DataFrames from SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pointscope.functions.geometry import operand, tile_key


def with_sql_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression."""
    return rows.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def aggregate(rows: DataFrame, keys: Sequence[str], /, **columns: str) -> DataFrame:
    """Group by ``keys`` and compute the SQL aggregates. Without keys, return exactly one row."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS `{name}`") for name, sql in columns.items())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def merge_counts(
    dfs: Sequence[DataFrame], by: Sequence[str], *count_cols: str
) -> DataFrame:
    """Merge count columns from several DataFrames into one row per group, defaulting to 0."""
    return aggregate(
        union_all(dfs), by, **{c: f"coalesce(sum({c}), 0)" for c in count_cols}
    )


def prefix_other_columns(rows: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Prefix all columns not in ``exclude`` with ``other_``, for the right side of a join."""
    return rows.toDF(
        *(name if name in exclude else f"other_{name}" for name in rows.columns)
    )


def cogroup(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> PandasCogroupedOps:
    """Cogroup two DataFrames on the same keys, even if they derive from the same source."""
    return left.groupBy(*keys).cogroup(right.toDF(*right.columns).groupBy(*keys))


def explode_tiles(
    rows: DataFrame, i_range: Sequence[str], j_range: Sequence[str]
) -> DataFrame:
    """Replicate each row for every tile in two inclusive index ranges, keyed by ``_tile``."""
    rows = rows.selectExpr("*", f"explode(sequence({', '.join(i_range)})) AS _ti")
    rows = rows.selectExpr("*", f"explode(sequence({', '.join(j_range)})) AS _tj")
    return rows.selectExpr("* EXCEPT (_ti, _tj)", f"{tile_key('_ti', '_tj')} AS _tile")


def explode_values(rows: DataFrame, name: str, values: Iterable[float]) -> DataFrame:
    """Replicate each row once per parameter value, to evaluate all values in a single plan."""
    return with_sql_columns(
        rows, **{name: f"explode(array({', '.join(map(operand, values))}))"}
    )


def quote_columns(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted SQL identifiers."""
    return ", ".join(f"`{name}`" for name in names)


def extend_schema(rows: DataFrame, ddl: str) -> StructType:
    """Return the schema of ``rows`` with the fields of a DDL string appended."""
    return StructType([*rows.schema.fields, *StructType.fromDDL(ddl).fields])
