"""Creating, counting and deduplicating point tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

from pointscope.arguments import Setting, validate_count, is_column_name
from pointscope.functions.geometry import BOX_AGGREGATES, is_valid_position, operand
from pointscope.functions.text import parse_decimal
from pointscope.plans.frames import aggregate, with_sql_columns


def filter_valid_points(df: DataFrame) -> DataFrame:
    """Return the rows whose ``x`` and ``y`` are both in [-1e9, 1e9], excluding nulls and NaNs."""
    return df.filter(is_valid_position())


def as_points(
    df: DataFrame, x: str, y: str, keep: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Convert two numeric or numeric-string columns to coordinates.

    Returns the ``keep`` columns followed by ``x, y``. Rows without a valid position are dropped,
    or fail the job if ``strict`` is set.
    """

    def coordinate_sql(name: str) -> str:
        data_type = df.schema[name].dataType
        if isinstance(data_type, StringType):
            return parse_decimal(f"`{name}`")
        if isinstance(data_type, NumericType):
            return f"CAST(`{name}` AS DOUBLE)"
        raise ValueError(
            f"column {name!r} is {data_type.simpleString()}, not a number or text"
        )

    is_valid = is_valid_position(coordinate_sql(x), coordinate_sql(y))
    if strict:
        message = f"format_string('not a valid position: (%s, %s)', `{x}`, `{y}`)"
        is_valid = f"IF({is_valid}, true, raise_error({message}))"
    passthrough_columns = (f"`{name}`" for name in keep)
    return df.filter(is_valid).selectExpr(
        *passthrough_columns, f"{coordinate_sql(x)} AS x", f"{coordinate_sql(y)} AS y"
    )


def partition_points(points: DataFrame, parts: Setting) -> DataFrame:
    """Add ``part`` as ``point_id`` modulo ``parts``, so the split is independent of row order."""
    if not is_column_name(parts):
        validate_count("parts", parts, minimum=1)
    return with_sql_columns(
        points, part=f"CAST(pmod(point_id, {operand(parts)}) AS INT)"
    )


def count_points(points: DataFrame) -> DataFrame:
    """Return a single row with ``n_points``, the number of points including duplicates."""
    return aggregate(points, [], n_points="count(*)")


def count_positions(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the points at each distinct position: ``x, y, copies``. Negative zero equals zero."""
    return aggregate(points, [*by, "x", "y"], copies="count(*)")


def distinct_points(points: DataFrame) -> DataFrame:
    """Deduplicate points by position, keeping the lowest ``point_id`` and a count of ``copies``."""
    positions = aggregate(
        points, ["x", "y"], point_id="min(point_id)", copies="count(*)"
    )
    return positions.select("point_id", "x", "y", "copies")


def profile_points(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Profile unvalidated rows per group: ``n_rows, n_points, n_positions`` and bounding box."""
    is_valid = is_valid_position()
    masked = with_sql_columns(
        df, x=f"IF({is_valid}, x, NULL)", y=f"IF({is_valid}, y, NULL)"
    )
    return aggregate(
        count_positions(masked, by),
        by,
        n_rows="sum(copies)",
        n_points="sum(IF(x IS NULL, 0, copies))",
        n_positions="count(x)",
        **BOX_AGGREGATES,
    )
