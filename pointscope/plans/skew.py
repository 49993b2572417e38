"""Skew-resistant joins and rankings that stay parallel when one key dominates the data.

These do not rely on the skew handling in adaptive query execution (AQE). It does not apply to
cogroups, or to joins that reuse the partitioning of an aggregation, as most joins here do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointscope.arguments import Setting, is_column_name
from pointscope.functions.geometry import operand
from pointscope.plans.frames import aggregate, with_sql_columns, quote_columns
from pointscope.plans.sizing import is_small, get_shuffle_partitions

# Fraction of rows sampled to detect hot keys. It affects only partitioning, never the result.
LOAD_SAMPLE = 0.01

# Target rows per salt bucket. A key is salted once it has more than twice this many rows.
SLICE_ROWS = 25_000

# Size limit for the broadcast list of hot keys. Any other key has at most 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000


def sample_for_load_estimate(rows: DataFrame) -> DataFrame:
    """Return the sample used to estimate the row count of each key."""
    return rows.sample(fraction=LOAD_SAMPLE, seed=0)


def extrapolate_count_sql(count: str) -> str:
    """Return SQL that scales a count over ``sample_for_load_estimate`` to the whole table."""
    return f"{count} / {operand(LOAD_SAMPLE)}"


def _estimate_key_load(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return aggregate(
        sample_for_load_estimate(rows), keys, _rows=extrapolate_count_sql("count(*)")
    )


def salt_hot_keys(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    group_rows: int | None = None,
    load: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys in ``rows``, and replicate the matching ``other`` rows for every salt.

    Returns both DataFrames and their join keys, unchanged if no key is hot. Each matching pair of
    rows is still joined exactly once.

    For a join, the number of salts is capped at enough to reach every partition. If each group is
    held in memory, pass ``group_rows`` to use as many salts as needed to keep groups at that size.
    To reuse existing ``_rows`` estimates for the hot keys, pass them as ``load``.
    """
    if load is None:
        if is_small(rows):
            return rows, other, list(keys)
        load = _estimate_key_load(rows, keys)
    join_keys = [key for key in keys if key in load.columns]
    salt_counts = with_sql_columns(
        load, _n_salts=f"bigint(ceil(_rows / {group_rows or SLICE_ROWS}))"
    )
    salt_counts = salt_counts.filter("_n_salts > 2").select(*join_keys, "_n_salts")
    hot_keys_table = (
        salt_counts.orderBy(F.desc("_n_salts")).limit(MAX_HOT_KEYS).toArrow()
    )
    if not hot_keys_table.num_rows:
        return rows, other, list(keys)

    hot_keys = F.broadcast(
        rows.sparkSession.createDataFrame(hot_keys_table, salt_counts.schema)
    )
    n_salts = "coalesce(_n_salts, 1)"
    if not group_rows:
        n_salts = f"least({n_salts}, {4 * get_shuffle_partitions(rows)})"
    salt_col = f"_salt{len(keys)}"

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        return with_sql_columns(
            df.join(hot_keys, join_keys, "left"), **{salt_col: salt_sql}
        ).drop("_n_salts")

    # Hashing in the partition ID spreads duplicate rows and stays deterministic on task retries.
    row_hash_sql = f"xxhash64(spark_partition_id(), {quote_columns(rows.columns)})"
    return (
        add_salt(rows, f"pmod({row_hash_sql}, {n_salts})"),
        add_salt(other, f"explode(sequence(0, {n_salts} - 1))"),
        [*keys, salt_col],
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup table with few rows per key.

    ``how`` is inner or any left join. The columns of ``rows`` come first, in their original order.
    If ``rows`` is expensive to compute, pass a cheaper table with similar hot keys as ``like``.
    """
    left, right, join_keys = rows, lookup, list(keys)
    like = rows if like is None else like
    if not is_small(like):
        left, right, join_keys = salt_hot_keys(
            rows, lookup, keys, load=_estimate_key_load(like, keys)
        )
    joined = left.join(right, join_keys, how)
    return joined.select(
        *rows.columns, *(c for c in joined.columns if c not in left.columns)
    )


def top_n_per_group(
    rows: DataFrame, by: Sequence[str], order: str, limit: Setting, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows per group by SQL ``order``, numbered from 1 in ``rank_col``.

    For a small constant limit, Spark applies the group limit map-side. Otherwise it is first
    applied per input partition, so that no task sorts an entire hot group.
    """

    def rank_and_limit(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        row_number_sql = (
            f"row_number() OVER (PARTITION BY {quote_columns(keys)} ORDER BY {order})"
        )
        return with_sql_columns(df, **{rank_col: row_number_sql}).filter(
            f"`{rank_col}` <= {operand(limit)}"
        )

    threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if is_column_name(limit) or limit > threshold:
        rows = rank_and_limit(
            with_sql_columns(rows, _split="spark_partition_id()"), [*by, "_split"]
        ).drop("_split")
    return rank_and_limit(rows, by)


def top_n_overall(rows: DataFrame, order: str, limit: int, rank_col: str) -> DataFrame:
    """Return the first ``limit`` rows by SQL ``order``, numbered from 1 in ``rank_col``."""
    return rows.sparkSession.sql(
        f"SELECT row_number() OVER (ORDER BY {order}) AS `{rank_col}`, * "
        f"FROM (SELECT * FROM {{rows}} ORDER BY {order} LIMIT {limit})",
        rows=rows,
    )
