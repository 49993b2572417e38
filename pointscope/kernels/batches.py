"""Helpers for converting between Arrow batches and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa


def get_coordinates(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``x`` and ``y`` columns as NumPy arrays."""
    return table["x"].to_numpy(), table["y"].to_numpy()


def append_columns(table: pa.Table, **columns: np.ndarray | pa.Array) -> pa.Table:
    """Return the table with the given columns appended."""
    for name, values in columns.items():
        table = table.append_column(name, pa.chunked_array([values]))
    return table


def rebatch(batches: Iterable[pa.RecordBatch], target_rows: int) -> Iterator[pa.Table]:
    """Coalesce a stream of small batches into non-empty tables of about ``target_rows`` rows."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= target_rows:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.Table.from_batches(buffer).combine_chunks()


def split_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield one table per group from a stream that is sorted by non-null ``keys``."""

    def split_by_key(batch: pa.RecordBatch) -> Iterator[tuple[list, pa.RecordBatch]]:
        columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
        boundaries = (
            np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        )
        for start, stop in pairwise([0, *boundaries, batch.num_rows]):
            yield [column[start] for column in columns], batch[start:stop]

    keyed_chunks = (
        run for batch in batches if batch.num_rows for run in split_by_key(batch)
    )
    for _, group in groupby(keyed_chunks, key=itemgetter(0)):
        yield pa.Table.from_batches([chunk for _, chunk in group])


def sort_groups(
    table: pa.Table, keys: Sequence[str], *order_by: str
) -> tuple[pa.Table, np.ndarray]:
    """Sort a non-empty table by non-null ``keys``, then by ``order_by``.

    Returns the sorted table and each row's zero-based group index.
    """
    table = table.sort_by([(name, "ascending") for name in (*keys, *order_by)])
    columns = [table[key].to_numpy() for key in keys]
    return table, np.append(
        0, np.any([c[1:] != c[:-1] for c in columns], axis=0).cumsum()
    )


def union_tagged_tables(schema: pa.Schema, **tables: pa.Table) -> pa.Table:
    """Union a task's result tables, tagged by name in ``kind``; missing columns are null."""
    tagged = (
        append_columns(table, kind=pa.repeat(kind, len(table)))
        for kind, table in tables.items()
    )
    combined = pa.concat_tables(
        [schema.empty_table(), *tagged], promote_options="permissive"
    )
    return combined.select(schema.names).combine_chunks()


def to_list_array(
    group_ids: np.ndarray, values: pa.Array, n_groups: int
) -> pa.ListArray:
    """Collect values into one list per group. The input must be sorted by ``group_ids``."""
    offsets = np.searchsorted(group_ids, np.arange(n_groups + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def rank_within_group(keys: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based position among equal keys. ``keys`` must be sorted."""
    position = np.arange(len(keys))
    run_start = position.copy()
    run_start[1:] *= keys[1:] != keys[:-1]
    return position - np.maximum.accumulate(run_start)
