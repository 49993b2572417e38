"""Helpers for comparing Spark and DuckDB results over the same Parquet files."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pointscope.sources.tables import SCHEMAS

# These queries sum doubles, so their rounding error depends on row order. All other query
# results must match exactly.
APPROXIMATE_QUERIES = {
    "dataset_gaussian_scores",
    "kcenter_cluster_summary",
    "kmeans_refinement",
    "local_outlier_factor",
}


def run_duckdb(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE TABLE {name} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    return table.sort_by([(name, "ascending") for name in table.column_names])


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 0.0
) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            values = actual_col.to_numpy(), expected_col.to_numpy()
            np.testing.assert_allclose(
                *values, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


def assert_matches_sql(
    query_name: str, result: DataFrame, data_dir: str, statement: str
) -> None:
    """Assert that a query's Spark result matches its reference SQL run in DuckDB."""
    tolerance = 1e-8 if query_name in APPROXIMATE_QUERIES else 0.0
    assert_same_rows(result.toArrow(), run_duckdb(data_dir, statement), tolerance)
