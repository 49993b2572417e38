"""Build a sparse document-term matrix of discriminative terms from a sample of labeled texts.

Feature selection runs on the executors, and only the terms' slots (see ``terms``) are collected to
the driver. Terms that map to the same slot share a matrix column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pointscope.llm.documents import broadcast_object, split_batches
from pointscope.llm.memory import map_batches
from pointscope.llm.terms import (
    KIND_SQL,
    SIGNATURE_SQL,
    WORD,
    TermSet,
    count_terms,
    slot_sql,
)
from pointscope.plans.frames import aggregate, with_sql_columns

# Minimum number of positive examples that a term must occur in. Phrases need a higher threshold:
# there are so many that some occur in a few positive examples and no others purely by chance.
MIN_WORD_TEXTS, MIN_PHRASE_TEXTS = 2, 6

# A matrix with up to this many nonzero entries is aggregated on the driver, and a larger one on the
# executors. Both paths give the same result.
LOCAL_COUNTS = 4_000_000

# Targets are quantized to multiples of 1 / TARGET_STEPS so that their sums are exact in any order.
TARGET_STEPS = 1 << 16

# Term counting may hold every term of a text in memory, so it uses smaller slices than the default.
TALLY_BYTES = 512 << 10


class TrainingExamples(NamedTuple):
    """A sparse text-by-slot matrix with one target per text, stored in row blocks."""

    terms: TermSet
    # Applies a function of ``(text_idx, column_idx, counts, targets)`` to each block and sums it.
    total: Callable[[Callable], np.ndarray]


def _aggregate_term_counts(examples: DataFrame, wanted: TermSet | None) -> DataFrame:
    """Return ``term, n_texts, positives`` for the ``wanted`` terms that have enough positives."""
    broadcast_terms = broadcast_object(examples.sparkSession, wanted)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, limit=TALLY_BYTES):
            text_idx, term_ids, _ = count_terms(batch["text"], broadcast_terms.value)
            term_targets = pa.table(
                {
                    "term": term_ids.view(np.int64),
                    "target": batch["target"].take(text_idx),
                }
            )
            groups = term_targets.group_by("term", use_threads=False)
            yield from groups.aggregate(
                [("target", "count"), ("target", "sum")]
            ).to_batches()

    partial_counts = map_batches(
        examples,
        aggregate_batches,
        "term BIGINT, target_count BIGINT, target_sum DOUBLE",
    )
    term_counts = aggregate(
        partial_counts,
        ["term"],
        n_texts="sum(target_count)",
        positives="sum(target_sum)",
    )
    min_positives_sql = f"if({KIND_SQL} > {WORD}, {MIN_PHRASE_TEXTS}, {MIN_WORD_TEXTS})"
    return term_counts.filter(f"positives >= {min_positives_sql}")


def _group_terms_by_slot(term_counts: DataFrame) -> pa.Table:
    """Return ``slot, mask, n_texts``, sorted by each slot's top-scoring, then most general, term."""
    ranking_sql = f"-positives * positives / n_texts AS weakness, {KIND_SQL} AS kind"
    slots = aggregate(
        with_sql_columns(term_counts, slot=slot_sql()),
        ["slot"],
        mask=f"bit_or({SIGNATURE_SQL})",
        n_texts="sum(n_texts)",
        best=f"min(struct({ranking_sql}, term))",
    )
    sort_keys = [(name, "ascending") for name in ("weakness", "kind", "term")]
    return (
        slots.select("slot", "mask", "n_texts", "best.*").toArrow().sort_by(sort_keys)
    )


def _slots_to_term_set(slots: pa.Table) -> TermSet:
    return TermSet(slots["slot"].to_numpy(), slots["mask"].to_numpy().view(np.uint64))


def _unpack_block(rows: Sequence[Row | dict]) -> tuple[np.ndarray, ...]:
    """Deserialize packed rows into ``(text_idx, column_idx, counts, targets)`` arrays."""

    def concat_field(name: str, dtype: type) -> np.ndarray:
        return np.frombuffer(b"".join(row[name] for row in rows), dtype)

    sizes, column_idx, counts = (
        concat_field(name, np.int32) for name in ("sizes", "column", "count")
    )
    return (
        np.repeat(np.arange(len(sizes)), sizes),
        column_idx,
        counts,
        concat_field("targets", np.float64),
    )


def _pack_examples(examples: DataFrame, terms: TermSet) -> DataFrame:
    """Serialize each slice of texts into one row of binary arrays; see ``_unpack_block``."""
    broadcast_terms = broadcast_object(examples.sparkSession, terms)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            text_idx, term_ids, counts = count_terms(
                batch["text"], broadcast_terms.value
            )
            sizes = np.bincount(text_idx, minlength=len(batch))
            column_idx = broadcast_terms.value.locate(term_ids)
            arrays = {"sizes": sizes, "column": column_idx, "count": counts}
            row = {
                name: [values.astype(np.int32).tobytes()]
                for name, values in arrays.items()
            }
            yield pa.record_batch(
                row | {"targets": [batch["target"].to_numpy().tobytes()]}
            )

    return map_batches(
        examples,
        pack_batches,
        "sizes BINARY, column BINARY, count BINARY, targets BINARY",
    )


@contextmanager
def telling_terms(examples: DataFrame) -> Iterator[TrainingExamples]:
    """Yield the terms that occur mostly in positive examples, best first, with their counts.

    ``examples`` is a bounded sample with a ``text`` and a ``target`` between 0 and 1. Candidate
    terms come only from examples with ``target > 0.5``, which avoids shuffling all other phrases.
    """
    target = (F.round(F.col("target") * TARGET_STEPS) / TARGET_STEPS).cast("double")
    examples = examples.select("text", target.alias("target"))
    base_rate = examples.agg(F.avg("target")).first()[0] or 0.0
    candidate_slots = _group_terms_by_slot(
        _aggregate_term_counts(
            with_sql_columns(examples.filter("target > 0.5"), target="1D"), None
        )
    )
    is_discriminative = F.col("positives") / F.col("n_texts") > (1 + base_rate) / 2
    slots = _group_terms_by_slot(
        _aggregate_term_counts(examples, _slots_to_term_set(candidate_slots)).filter(
            is_discriminative
        )
    )
    terms = _slots_to_term_set(slots)
    n_entries = int(slots["n_texts"].to_numpy().sum())

    packed = _pack_examples(examples, terms)
    if n_entries <= LOCAL_COUNTS:
        local_block = _unpack_block(packed.collect())
        yield TrainingExamples(terms, lambda block_fn: block_fn(*local_block))
        return
    n_partitions = min(
        n_entries // LOCAL_COUNTS + 1,
        examples.sparkSession.sparkContext.defaultParallelism,
    )
    # Model fitting makes many short passes, so use an RDD to avoid query planning on each one.
    cached_rdd = (
        packed.repartition(n_partitions)
        .rdd.map(Row.asDict)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )

    def sum_over_blocks(block_fn: Callable) -> np.ndarray:
        return cached_rdd.map(lambda row: block_fn(*_unpack_block([row]))).treeReduce(
            add
        )

    try:
        yield TrainingExamples(terms, sum_over_blocks)
    finally:
        cached_rdd.unpersist()
