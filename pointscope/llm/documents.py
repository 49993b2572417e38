"""Shared helpers for operators on document DataFrames."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pointscope.llm.arrays import bounded_slices
from pointscope.llm.memory import release_memory
from pointscope.plans.ranking import add_global_row_number

# Tasks process text in slices of this size to bound their memory usage.
SLICE_BYTES = 2 << 20


class _PickleByValue:
    """Wrapper that pickles an object with its class definition and unpickles as that object."""

    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object without requiring this package to be installed on the executors."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def _slice_by_bytes(texts: pa.Array, limit: int) -> Iterator[slice]:
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``limit`` bytes in ``column``, or a single row."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in _slice_by_bytes(batch[column], limit)
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], limit: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Like ``split_batches``, but also concatenate small batches up to ``limit`` bytes."""
    buffered, n_bytes = [], 0
    for batch in split_batches(batches, column, limit):
        if buffered and n_bytes + batch[column].nbytes > limit:
            combined = pa.concat_batches(buffered)
            buffered = []
            n_bytes = 0
            yield combined
        buffered.append(batch)
        n_bytes += batch[column].nbytes
    if buffered:
        yield pa.concat_batches(buffered)


def valid_utf8_text() -> Column:
    """Return ``text`` with invalid UTF-8 replaced by U+FFFD, for steps that decode characters."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def annotate(
    docs: DataFrame,
    schema_ddl: str,
    compute_fn: Callable[[pa.Array], Sequence],
    text: Column | None = None,
) -> DataFrame:
    """Add the ``schema_ddl`` columns. ``compute_fn`` maps a text slice to one array per column."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def to_struct_array(columns: Sequence) -> pa.StructArray:
        arrays = [
            pa.array(column, field.type) for column, field in zip(columns, arrow_fields)
        ]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    @F.arrow_udf(schema)
    def annotate_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            structs = [
                to_struct_array(compute_fn(texts[chunk]))
                for chunk in _slice_by_bytes(texts, SLICE_BYTES)
            ]
            yield pa.chunked_array(structs, pa.struct(arrow_fields)).combine_chunks()
        release_memory()

    # Use a generator: unlike a projection, it is not re-evaluated for a filter on its columns.
    results = F.inline(
        F.array(annotate_udf(F.col("text").cast("string") if text is None else text))
    )
    return docs.drop(*schema.names).select("*", results)


def wrap_with_keys(docs: DataFrame) -> DataFrame:
    """Return ``key, doc_id, text, row``, nesting the input columns in ``row`` to avoid name clashes.

    ``key`` is a unique numeric row key that preserves ``doc_id`` order. It equals ``doc_id`` unless
    some ids are null or duplicated, in which case the rows are numbered and materialized.
    """
    wrapped = docs.select(F.struct("*").alias("row"))
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        keyed = wrapped.withColumn("key", F.col("row.doc_id").cast("bigint"))
    else:
        sort_keys = [F.asc_nulls_last("row.doc_id"), F.xxhash64("row.text")]
        keyed = add_global_row_number(wrapped, sort_keys, "key")
    return keyed.selectExpr(
        "key", "row.doc_id AS doc_id", "string(row.text) AS text", "row"
    )


def unwrap_rows(df: DataFrame, *added_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``added_cols``, replacing fields of the same name."""
    original_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in original_cols), *added_cols
    )


def uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / 2.0**52


def draw(df: DataFrame, n: int, *key_cols: Column | str) -> DataFrame:
    """Deterministically sample at most ``n`` rows of a narrow DataFrame by hashing ``key_cols``."""
    random_value = uniform(*key_cols)
    fraction = (2 * n + 100) / max(df.count(), 1)
    return df.where(random_value < fraction).orderBy(random_value).limit(n)
