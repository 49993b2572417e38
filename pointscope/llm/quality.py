"""Select documents that resemble a target corpus by importance resampling (Xie et al., 2023).

The target and raw corpora are each modeled as a bag of hashed unigrams and bigrams. A document's
importance weight is the ratio of its probabilities under the two models. Adding Gumbel noise to
the log weights and taking the top ``k`` samples ``k`` documents without replacement, in proportion
to their weights.

Per-n-gram log ratios accumulate with text length, so a language that is slightly rarer in the
target would lose nearly all its documents. Stratified sampling is available to prevent this.

Both models are fitted on their full corpus. Only per-bucket counts and a few numbers per document
are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointscope.arguments import validate_count
from pointscope.llm.arrays import GOLDEN_GAMMA, mix64
from pointscope.llm.documents import annotate, split_batches, uniform, unwrap_rows
from pointscope.llm.words import WORDS_AND_MARKS, tokenize_texts
from pointscope.plans.frames import aggregate
from pointscope.plans.lineage import materialize
from pointscope.plans.ranking import add_global_row_number, add_group_row_number
from pointscope.plans.skew import salted_join

# The model stores one value per bucket and is broadcast; this limit keeps it within 32 MB.
MAX_BUCKET_BITS = 22


def _hash_ngrams(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each unigram's and bigram's text index and bucket. Punctuation runs count as words."""
    words = tokenize_texts(texts, WORDS_AND_MARKS)
    hashes = words.hashes()
    text_idx = words.text_index()
    is_same_text = text_idx[1:] == text_idx[:-1]
    ngrams = np.concatenate(
        [hashes, mix64(hashes[:-1] * GOLDEN_GAMMA + hashes[1:])[is_same_text]]
    )
    return np.concatenate([text_idx, text_idx[1:][is_same_text]]), (
        ngrams >> np.uint64(64 - bits)
    ).view(np.int64)


def count_ngrams(docs: DataFrame, bits: int) -> np.ndarray:
    """Count the n-grams of all texts in each of ``2 ** bits`` hash buckets."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.int64)
        for batch in split_batches(batches):
            counts += np.bincount(
                _hash_ngrams(batch["text"], bits)[1], minlength=len(counts)
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    texts_df = docs.select(F.col("text").cast("string"))
    partial_df = texts_df.mapInArrow(count_partition, "bucket BIGINT, n BIGINT")
    totals = partial_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << bits, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def fit_log_ratios(
    raw_df: DataFrame, target_df: DataFrame, bits: int = 16
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in ``target_df`` to that in ``raw_df``.

    The target model is smoothed toward the raw model, with a total pseudocount equal to the number
    of buckets. An empty target therefore gives ratios of 1, which makes resampling uniform.
    """
    if not 1 <= bits <= MAX_BUCKET_BITS:
        raise ValueError(f"bits must be from 1 to {MAX_BUCKET_BITS}, got {bits!r}")
    raw_model = count_ngrams(raw_df, bits) + 1.0
    raw_model /= raw_model.sum()
    target_model = count_ngrams(target_df, bits) + len(raw_model) * raw_model
    return np.log(target_model / target_model.sum() / raw_model)


def with_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Add ``n_ngrams`` and ``log_weight``. Both are 0 for a null or empty text."""
    bits = len(log_ratios).bit_length() - 1
    model = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_weights(texts: pa.Array) -> list[np.ndarray]:
        text_idx, bucket = _hash_ngrams(texts, bits)
        return [
            np.bincount(text_idx, weights, len(texts))
            for weights in (None, model.value[bucket])
        ]

    return annotate(docs, "n_ngrams BIGINT, log_weight DOUBLE", compute_weights)


def resample(
    docs: DataFrame,
    log_ratios: np.ndarray,
    k: int,
    seed: int = 0,
    keep: Sequence[str] = ("doc_id",),
    strata: Sequence[str] = (),
) -> DataFrame:
    """Return every document's ``keep`` columns with ``n_ngrams, log_weight, draw, selected``.

    ``draw`` is each document's rank in the sampling order, so a smaller sample can be taken by
    filtering on it. ``selected`` marks the first ``k`` documents, or all if there are fewer. The
    noise is determined by the id, text and seed. Rows with the same id and text tie and are drawn
    consecutively.

    With ``strata``, documents are ranked within groups defined by those columns, treating null as a
    value. The strata are interleaved so that a sample of any size preserves their proportions.
    """
    validate_count("k", k)
    gumbel = -F.log(-F.log(uniform(F.lit(seed), "doc_id", "text")))
    input_df = docs.select(
        F.struct(*keep).alias("row"),
        F.struct(*strata or [F.lit(0)]).alias("stratum"),
        gumbel.alias("noise"),
        "text",
    )
    weighted_df = materialize(
        with_importance_weights(input_df, log_ratios).drop("text")
    )
    order_by = [F.desc(F.col("log_weight") + F.col("noise"))]
    if strata:
        sizes_df = aggregate(weighted_df, ["stratum"], size="count(*)")
        ranked_df = add_group_row_number(weighted_df, ["stratum"], order_by, "place")
        weighted_df = materialize(
            salted_join(ranked_df, sizes_df, ["stratum"], like=weighted_df)
        )
        order_by = [F.expr("(place - 0.5D) / size"), *order_by]
    result_df = add_global_row_number(weighted_df, order_by, "draw").withColumn(
        "selected", F.col("draw") <= k
    )
    return unwrap_rows(result_df, "n_ngrams", "log_weight", "draw", "selected")
