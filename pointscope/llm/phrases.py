"""Frequent phrase mining with relational operators (SETM; Houtsma and Swami, 1995), and scoring.

Occurrences of the frequent phrases of each length are stored in a table sorted by text segment and
position. A sort-merge self-join, offset by one position, generates the occurrences of all candidate
phrases that are one word longer. The candidates are grouped and counted, and a semi-join with the
frequent ones produces the next, much smaller table.

The tables share the same bucketing, so the merge joins need no shuffle or sort. A phrase is keyed
by the ids of its two subphrases, never by a hash, and all counts are exact.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointscope.arguments import validate_count
from pointscope.kernels.batches import rank_within_group
from pointscope.llm.documents import split_batches, valid_utf8_text
from pointscope.llm.memory import map_batches
from pointscope.llm.words import tokenize_texts
from pointscope.plans import sizing
from pointscope.plans.frames import aggregate, with_sql_columns, union_all
from pointscope.plans.lineage import (
    eager_shuffle_cleanup,
    materialize,
    new_scratch_path,
    scratch_scope,
    session_settings,
)
from pointscope.plans.ranking import (
    ROW_BITS,
    first_n_per_group,
    add_exclusive_prefix_sum,
)
from pointscope.plans.skew import salted_join

# Segment delimiters, which phrases never span. Within a segment, spaces and tabs separate words.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_IS_PIECE_END = bytes(byte in PIECE_ENDS for byte in range(256))
_WORD_RULE = bytes(byte not in PIECE_ENDS + b" \t" for byte in range(256))

# Language code for an undetermined language.
NO_LANGUAGE = "und"

# Target amount of input text per bucket, and Spark's limit on the number of buckets.
BUCKET_BYTES, MAX_BUCKETS = 16 << 20, 100_000

# Broadcast limit for the most frequent phrases of each length, and the size estimate per phrase.
MAX_BROADCAST_BYTES = 48 << 20
_PHRASE_BYTES = "48 + octet_length(concat_ws(' ', lang, words))"

# A slot packs the segment index (high bits) and the position in the segment (this many low bits).
POSITION_BITS = 31

# Approximate number of word counts a task buffers before flushing, and rows per output batch.
HELD_COUNTS, _BATCH_ROWS = 1 << 20, 1 << 16

# Parquet options that enable delta encoding, which stores increasing integers compactly.
_DELTA_ENCODING = {"parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}

# Let joins use bucketing on a subset of the join keys and reuse the buckets' sort order.
_JOIN_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


class PhraseCounts(NamedTuple):
    """Materialized results of ``count_phrases``."""

    # ``lang, words, count`` for every frequent phrase, including single words.
    phrases: DataFrame
    # ``lang, n``: total word count per language, including infrequent words.
    totals: DataFrame


def _explode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``block, slot, lang, word`` for every word. Slots increase within a task."""
    segment_offset = 0
    for batch in split_batches(batches):
        words = tokenize_texts(batch["text"], _WORD_RULE)
        segment_ends = np.flatnonzero(
            np.frombuffer(words.data.tobytes().translate(_IS_PIECE_END), bool)
        )
        text_idx = words.text_index()
        segment_idx = (
            segment_offset + text_idx + np.searchsorted(segment_ends, words.starts)
        )
        segment_offset += len(batch) + len(segment_ends)
        yield pa.record_batch(
            {
                "block": batch["block"].take(text_idx),
                "slot": segment_idx << POSITION_BITS | rank_within_group(segment_idx),
                "lang": batch["lang"].take(text_idx),
                "word": words.spelled().cast(pa.string()),
            }
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield map-side partial counts ``lang, word, n``, flushing whenever the buffer is full."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by(["lang", "word"], use_threads=False)
        return groups.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})

    buffer = []
    for batch in _explode_words(batches):
        buffer.append(
            merge_counts([pa.table(batch).append_column("n", pa.repeat(1, len(batch)))])
        )
        if sum(map(len, buffer)) > HELD_COUNTS:
            yield from merge_counts(buffer).to_batches(_BATCH_ROWS)
            buffer = []
    if buffer:
        yield from merge_counts(buffer).to_batches(_BATCH_ROWS)


class _OccurrenceTable(NamedTuple):
    """Stored occurrences, viewed as prefixes (heads) and suffixes (tails) of longer phrases."""

    heads: DataFrame
    tails: DataFrame

    def extend(self) -> DataFrame:
        """Join occurrences at adjacent positions in a segment into ``block, slot, head, tail``."""
        return self.heads.join(self.tails.hint("merge"), ["block", "slot"])


@contextmanager
def _bucketed_table_writer(spark: SparkSession, n_buckets: int) -> Iterator[Callable]:
    """Yield a writer of sorted, bucketed ``block, slot, id`` tables, which are dropped on exit."""
    table_names = []

    def write_table(df: DataFrame) -> _OccurrenceTable:
        heads_table, tails_table = (
            f"phrase_occurrences_{uuid.uuid4().hex}" for _ in range(2)
        )
        table_names.extend([heads_table, tails_table])
        path = new_scratch_path(spark)
        df = with_sql_columns(df, before="slot - 1")
        writer = df.write.bucketBy(n_buckets, "block").sortBy("block", "slot")
        writer.options(**_DELTA_ENCODING).saveAsTable(heads_table, "parquet", path=path)
        # Spark cannot infer that the files are also sorted by ``before``, and would re-sort them.
        spark.sql(
            f"CREATE TABLE {tails_table} ({spark.table(heads_table).schema.toDDL()}) USING parquet "
            f"CLUSTERED BY (block) SORTED BY (block, before) INTO {n_buckets} BUCKETS LOCATION ?",
            [path],
        )
        return _OccurrenceTable(
            spark.table(heads_table).selectExpr("block", "slot", "id AS head"),
            spark.table(tails_table).selectExpr(
                "block", "before AS slot", "id AS tail"
            ),
        )

    try:
        with session_settings(spark, _JOIN_SETTINGS):
            yield write_table
    finally:
        for name in table_names:
            spark.sql(f"DROP TABLE IF EXISTS {name}")


class _PhraseLevel(NamedTuple):
    """The frequent phrases of one length."""

    # ``id, lang, words, count``, plus the grouping keys of their occurrences.
    phrases: DataFrame
    # Estimated broadcast size of all the phrases.
    n_bytes: int


def _materialize_level(phrases: DataFrame) -> _PhraseLevel:
    """Materialize frequent phrases, estimate their size and assign ids without a sort or shuffle.

    Ids are 32-bit where possible, so that Spark can pack two of them into a single lookup key.
    """
    phrases_df = materialize(
        with_sql_columns(phrases, id="monotonically_increasing_id()")
    )
    partition_expr = f"(id >> {ROW_BITS})"
    row_expr = f"(id & {(1 << ROW_BITS) - 1})"
    stats_df = phrases_df.selectExpr(
        f"max({partition_expr}) + 1", f"max({row_expr}) + 1", f"sum({_PHRASE_BYTES})"
    )
    n_partitions, max_rows, n_bytes = (value or 0 for value in stats_df.first())
    id_type = "int" if n_partitions * max_rows < 1 << 31 else "bigint"
    return _PhraseLevel(
        with_sql_columns(
            phrases_df, id=f"{id_type}({row_expr} * {n_partitions} + {partition_expr})"
        ),
        n_bytes,
    )


def _filter_frequent(
    occurrences: DataFrame, level: _PhraseLevel, n_buckets: int
) -> DataFrame:
    """Keep the occurrences of frequent phrases and replace their join keys with the phrase id.

    The most frequent phrases are broadcast up to the size limit, so their occurrences are not
    shuffled. The remaining phrases are no more frequent than those, so their shuffle has no hot key.
    """
    join_keys = [name for name in occurrences.columns if name in level.phrases.columns]
    ids_df = level.phrases.select(*join_keys, "id")
    if level.n_bytes <= MAX_BROADCAST_BYTES:
        return occurrences.join(F.broadcast(ids_df), join_keys).drop(*join_keys)

    sizes_df = level.phrases.selectExpr(
        *ids_df.columns, "count", f"{_PHRASE_BYTES} AS size"
    )
    hot_df = add_exclusive_prefix_sum(sizes_df, [F.desc("count")], "size", "before")
    hot_df = hot_df.filter(f"before + size <= {MAX_BROADCAST_BYTES}").select(
        ids_df.columns
    )
    hot_df = F.broadcast(materialize(hot_df))
    # There are fewer phrases than occurrences, so each build-side partition is smaller than a bucket.
    build_df = ids_df.repartition(n_buckets, *join_keys).hint("shuffle_hash")
    cold_df = (
        occurrences.join(hot_df, join_keys, "anti")
        .repartition(n_buckets, *join_keys)
        .join(build_df, join_keys)
    )
    cold_df = cold_df.drop(*join_keys).repartition(n_buckets, "block")
    return occurrences.join(hot_df, join_keys).drop(*join_keys).unionByName(cold_df)


def _with_phrase_words(counts_df: DataFrame, prev_level: _PhraseLevel) -> DataFrame:
    """Add ``lang, words`` to each ``head, tail`` pair by looking up its ids in ``prev_level``."""
    heads_df = prev_level.phrases.selectExpr("id AS head", "lang", "words")
    tails_df = prev_level.phrases.selectExpr(
        "id AS tail", "element_at(words, -1) AS word"
    )
    if prev_level.n_bytes <= MAX_BROADCAST_BYTES:
        joined_df = counts_df.join(F.broadcast(heads_df), "head").join(
            F.broadcast(tails_df), "tail"
        )
    else:
        counts_df = materialize(counts_df)
        joined_df = salted_join(
            salted_join(counts_df, heads_df, ["head"]),
            tails_df,
            ["tail"],
            like=counts_df,
        )
    return with_sql_columns(joined_df, words="array_append(words, word)").drop("word")


def count_phrases(
    docs: DataFrame, min_count: int = 100, max_words: int = 5
) -> PhraseCounts:
    """Count phrases of up to ``max_words`` words seen at least ``min_count`` times in a ``lang``.

    ASCII letters are lowercased. A phrase is a sequence of consecutive words within one text
    segment (see ``PIECE_ENDS``), and occurrences may overlap. Null and empty texts have no words, a
    null language becomes ``NO_LANGUAGE``, and duplicate rows are all counted. Ids are ignored.

    The texts are shuffled once. Occurrences are shuffled only for lengths with too many frequent
    phrases to broadcast, and even then those of the most frequent phrases are not.
    """
    validate_count("min_count", min_count, 1)
    validate_count("max_words", max_words, 1)
    spark = docs.sparkSession
    lang = F.coalesce(
        F.make_valid_utf8(F.col("lang").cast("string")), F.lit(NO_LANGUAGE)
    )
    # ``block`` is only a bucketing key. Salting with the partition id spreads out duplicate texts.
    block = F.hash("text", F.spark_partition_id())
    texts_df = docs.select(block.alias("block"), lang.alias("lang"), valid_utf8_text())

    with scratch_scope(spark) as persist_result, eager_shuffle_cleanup(spark):
        partial_df = map_batches(
            texts_df, _count_words, "lang STRING, word STRING, n BIGINT"
        )
        word_counts_df = materialize(
            aggregate(partial_df, ["lang", "word"], count="sum(n)")
        )
        n_bytes = (
            word_counts_df.agg(F.expr("sum(count * (octet_length(word) + 1))")).first()[
                0
            ]
            or 0
        )
        n_buckets = max(
            math.ceil(n_bytes / BUCKET_BYTES), sizing.get_shuffle_partitions(docs)
        )
        n_buckets = min(n_buckets, MAX_BUCKETS)

        partitioned_df = texts_df.repartition(n_buckets, "block").sortWithinPartitions(
            "block"
        )
        schema = "block INT, slot BIGINT, lang STRING, word STRING"
        occurrences = map_batches(partitioned_df, _explode_words, schema)
        is_frequent = f"count >= {min_count}"
        levels = [
            _materialize_level(
                with_sql_columns(
                    word_counts_df.filter(is_frequent), words="array(word)"
                )
            )
        ]
        with _bucketed_table_writer(spark, n_buckets) as write_table:
            while len(levels) < max_words and levels[-1].n_bytes:
                occurrences = write_table(
                    _filter_frequent(occurrences, levels[-1], n_buckets)
                ).extend()
                counts_df = aggregate(occurrences, ["head", "tail"], count="count(*)")
                levels.append(
                    _materialize_level(
                        _with_phrase_words(counts_df.filter(is_frequent), levels[-1])
                    )
                )
        phrases_df = union_all(
            level.phrases.select("lang", "words", "count") for level in levels
        )
        return PhraseCounts(
            persist_result(phrases_df),
            persist_result(aggregate(word_counts_df, ["lang"], n="sum(count)")),
        )


def score_collocations(counts: PhraseCounts, absorb_percent: int = 100) -> DataFrame:
    """Score phrases of two or more words, returning ``lang, phrase, a, l, r, n, score``.

    A phrase occurs ``a`` times among the ``n`` words of its language. For each split into two parts
    with counts ``l`` and ``r``, ``floor(1000 * a * n / (l * r))`` is the lift (observed over
    expected co-occurrence) in thousandths. ``score`` is the minimum over all splits, with ties
    going to the leftmost split. The arithmetic is exact.

    A phrase is dropped as subsumed if a longer counted phrase contains it and has at least
    ``absorb_percent`` percent of its count.
    """
    validate_count("absorb_percent", absorb_percent)
    counts_df = counts.phrases.selectExpr(
        "lang", "array_join(words, ' ') AS phrase", "count"
    )
    multiword_df = counts.phrases.filter("size(words) > 1")

    def subphrase_sql(start: str, n_words: str) -> str:
        return f"array_join(slice(words, {start}, {n_words}), ' ')"

    # Checking one-word extensions is enough: any superphrase contains one that is at least as frequent.
    subphrases = f"array({subphrase_sql('1', 'size(words) - 1')}, {subphrase_sql('2', 'size(words)')})"
    subphrases_df = multiword_df.selectExpr(
        "lang", f"explode({subphrases}) AS phrase", "count AS around"
    )
    candidates_df = aggregate(
        union_all([counts_df, subphrases_df]),
        ["lang", "phrase"],
        a="max(count)",
        around="max(around)",
    ).filter(
        f"contains(phrase, ' ') AND (around IS NULL OR 100 * around < {absorb_percent} * a)"
    )

    splits_df = with_sql_columns(candidates_df, words="split(phrase, ' ')")
    splits_df = with_sql_columns(splits_df, k="explode(sequence(1, size(words) - 1))")
    splits_df = with_sql_columns(
        splits_df,
        first=subphrase_sql("1", "k"),
        rest=subphrase_sql("k + 1", "size(words)"),
    )
    joined_df = splits_df = materialize(splits_df.drop("words", "around"))
    for lookup_df in (
        counts_df.toDF("lang", "first", "l"),
        counts_df.toDF("lang", "rest", "r"),
    ):
        joined_df = salted_join(
            joined_df, lookup_df, lookup_df.columns[:2], like=splits_df
        )
    joined_df = salted_join(joined_df, counts.totals, ["lang"], like=splits_df)
    score_expr = (
        "(1000 * CAST(a AS DECIMAL(38)) * n) DIV (CAST(l AS DECIMAL(38)) * r) AS score"
    )
    min_split_df = aggregate(
        joined_df,
        ["lang", "phrase", "a", "n"],
        cut=f"min(struct({score_expr}, k, l, r))",
    )
    return min_split_df.select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def top_collocations(scored_df: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` phrases per language with their ``rank`` by score, count and byte order."""
    validate_count("top", top)
    ranked_df = first_n_per_group(
        scored_df, ["lang"], ["-score", "-a", "phrase"], top, "rank"
    )
    return ranked_df.selectExpr("lang", "rank", "* EXCEPT (lang, rank)")
