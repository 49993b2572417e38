"""Read and write points as headerless ``x,y`` text. Fields after the second are ignored.

Spark's CSV reader is not used because it skips blank lines, unquotes values and accepts ``NaN``.
All of these cases must be reported as errors here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointscope.functions.geometry import is_valid_position
from pointscope.functions.text import parse_decimal
from pointscope.plans.frames import aggregate, with_sql_columns
from pointscope.plans.lineage import materialize
from pointscope.sources.files import Folder

# Error codes and SQL conditions for invalid lines, in evaluation order.
LINE_ERROR_CONDITIONS = {
    "too_few_fields": "size(_fields) < 2",
    "not_number": "x IS NULL OR y IS NULL",
    "out_of_range": f"NOT {is_valid_position()}",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, glob or directory (recursively) into a ``line`` column."""
    if not path or not Folder(spark, path).exists():
        raise FileNotFoundError(f"no such file or folder: {path!r}")
    return spark.read.text(str(path), recursiveFileLookup=True).toDF("line")


def parse_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``x, y`` and ``problem`` (null for valid lines). If ``strict``, fail on invalid lines."""
    fields = with_sql_columns(lines, _fields="split(line, ',', 3)")
    parsed = with_sql_columns(
        fields, x=parse_decimal("get(_fields, 0)"), y=parse_decimal("get(_fields, 1)")
    )
    error_template = (
        "raise_error(concat('bad line ({}): ', line))" if strict else "'{}'"
    )
    cases = " ".join(
        f"WHEN {condition} THEN {error_template.format(name)}"
        for name, condition in LINE_ERROR_CONDITIONS.items()
    )
    return with_sql_columns(parsed, problem=f"CASE {cases} ELSE string(NULL) END").drop(
        "_fields"
    )


def read_points(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Load text as ``point_id, x, y``. Fail on invalid lines if ``strict``, otherwise skip them.

    IDs increase in line order within each file split. They are materialized, so they are stable
    for the returned DataFrame, but another read may assign different IDs.
    """
    with_ids = with_sql_columns(
        read_lines(spark, path), point_id="monotonically_increasing_id()"
    )
    parsed = materialize(parse_lines(with_ids, strict).drop("line"))
    return parsed.filter("problem IS NULL").select("point_id", "x", "y")


def write_points(points: DataFrame, path: str) -> None:
    """Write ``x,y`` lines that round-trip without loss of precision."""
    points.selectExpr("concat(x, ',', y)").write.text(path)


def validate_files(lines: DataFrame) -> DataFrame:
    """Report error counts and acceptance per file from ``input_name, file_name, line_no, line``."""
    return aggregate(
        parse_lines(lines),
        ["input_name", "file_name"],
        n_lines="count(*)",
        n_good="count_if(problem IS NULL)",
        **{
            f"n_{name}": f"count_if(problem = '{name}')"
            for name in LINE_ERROR_CONDITIONS
        },
        first_bad_line="min(line_no) FILTER (WHERE problem IS NOT NULL)",
        accepted="count(problem) = 0",
    )
