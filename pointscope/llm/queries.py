"""Entry points that run the corpus operators with default settings, given ``(spark, data_dir)``.

These are standalone jobs, so they also set the session's Arrow batch size; see
``limit_arrow_batch_size``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointscope.llm import bpe, neighbors, packing, phrases, quality
from pointscope.llm.decontamination import find_contamination
from pointscope.llm.filter_audit import audit_orders, compute_text_signals
from pointscope.llm.memory import limit_arrow_batch_size
from pointscope.llm.mixing import assign_cyclic_weights, plan_mix
from pointscope.llm.near_duplicates import assign_similarity_classes
from pointscope.llm.pii import RECOGNIZERS, find_personal_data
from pointscope.llm.repeats import remove_repeats
from pointscope.llm.tables import is_held_out, read_table, read_training_labels
from pointscope.llm.tokenizer import Tokenizer
from pointscope.llm.toxicity import fit_toxicity, score_toxicity
from pointscope.plans.frames import aggregate
from pointscope.plans.lineage import new_scratch_path
from pointscope.plans.sizing import broadcast_if_small

# Minimum score for a document to be classified as toxic.
TOXICITY_THRESHOLD = 0.3

# Fraction of documents selected by quality resampling.
QUALITY_SHARE = 0.8

# Source weights (assigned round-robin), size of the mix relative to the corpus, and maximum number
# of copies per document.
MIX_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MIX_COPIES = 2

# Drop condition for each heuristic filter: too short, repetitive, excess capitals, markup, duplicate.
HEURISTIC_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct_words < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_code_points",
    "D": "n_symbols > 0",
    "E": "is_copy",
}

# Number of collocations reported per language.
TOP_COLLOCATIONS = 2000


def _read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return read_table(spark, data_dir, "documents")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. Use the ``held_out`` rows to evaluate the model."""
    docs = _read_corpus(spark, data_dir)
    model = fit_toxicity(docs, read_training_labels(spark, data_dir, "toxic"))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each language toward documents labeled high quality. All rows are returned."""
    docs = _read_corpus(spark, data_dir)
    target_ids_df = (
        read_training_labels(spark, data_dir, "quality")
        .filter("label = 1")
        .select("doc_id")
    )
    target_df = docs.join(broadcast_if_small(target_ids_df), "doc_id", "left_semi")
    k = math.ceil(QUALITY_SHARE * docs.count())
    return quality.resample(
        docs, quality.fit_log_ratios(docs, target_df), k, strata=["lang"]
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: matched words and items."""
    docs = _read_corpus(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT is_item, doc_id, item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id, text FROM documents
          UNION ALL BY NAME SELECT true AS is_item, item_id, text FROM benchmark)
), runs AS MATERIALIZED (
    SELECT is_item, doc_id, item_id, width, unnest(range(len(words) - width + 1)) AS place,
           unnest([array_to_string(words[i + 1 : i + width], ' ')
                   FOR i IN range(len(words) - width + 1)]) AS run
    FROM texts, (SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item)
    WHERE width > 0 AND (NOT is_item OR width = least(len(words), 10))
), hits AS (
    SELECT doc.doc_id, item.item_id, unnest(range(doc.place, doc.place + doc.width)) AS place
    FROM runs AS doc JOIN runs AS item USING (run) WHERE item.is_item AND NOT doc.is_item
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (doc_id) WHERE NOT is_item
"""


def packed_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as packed NumPy shards and return the sequences read back from them.

    Without ``output_dir``, the shards are temporary and last for the lifetime of the application.
    """
    output_dir = output_dir or new_scratch_path(spark)
    packing.write_shards(_read_corpus(spark, data_dir), output_dir, Tokenizer())
    return packing.read_shards(spark, output_dir)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbors of every embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter("vec_id % 100 = 0")
    index = neighbors.build_index(vectors, n_queries=max(queries.count(), 1))
    return neighbors.search(index, queries)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the always-reported kinds."""
    kinds = [recognizer.kind for recognizer in RECOGNIZERS if recognizer.always]

    def filter_spans(*span_kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*span_kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    docs = find_personal_data(_read_corpus(spark, data_dir))
    return docs.selectExpr("doc_id", "spans AS found").select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
        F.col("found.score").alias("scores"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 100 bytes or more and report per-document removal statistics."""
    n_bytes = "bigint(coalesce(octet_length(text), 0))"
    return remove_repeats(_read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        f"{n_bytes} AS n_bytes",
        f"{n_bytes} - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    docs = _read_corpus(spark, data_dir)
    return plan_mix(
        docs, assign_cyclic_weights(docs, MIX_WEIGHTS), MIX_SHARE, MIX_COPIES
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and links (0.8 similarity, five-word shingles)."""
    return assign_similarity_classes(_read_corpus(spark, data_dir))


def filter_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count removals (total, high-quality and toxic) by source, filter and filter order."""
    signals = compute_text_signals(_read_corpus(spark, data_dir), keep=["source"])
    labels = read_table(spark, data_dir, "labels")
    labels = aggregate(
        labels, ["doc_id"], good="any(quality = 1)", toxic="any(toxic = 1)"
    )
    return audit_orders(
        signals.join(labels, "doc_id", "left"),
        {name: F.expr(condition) for name, condition in HEURISTIC_FILTERS.items()},
        part=F.expr("coalesce(string(source), '')"),
        losses={"good_lost": F.col("good"), "toxic_lost": F.col("toxic")},
        separator="",
    )


FILTER_ORDER_AUDIT_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS MATERIALIZED (
    SELECT part, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS fails,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), steps AS (
    SELECT concat(a.x, b.x, c.x, d.x, e.x) AS filter_order, unnest(range(1, 6))::INT AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), fates AS (
    SELECT *, filter_order[step] AS letter, contains(fails, letter) AS here,
           translate(fails, left(filter_order, step - 1), '') != fails AS earlier
    FROM judged, steps
), counts AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (NOT here AND NOT earlier) AS kept,
           count(*) FILTER (here AND NOT earlier) AS removed,
           count(*) FILTER (here AND earlier) AS redundant,
           count(*) FILTER (fails = letter) AS unique_fails,
           count(*) FILTER (here AND NOT earlier AND good) AS good_lost,
           count(*) FILTER (here AND NOT earlier AND toxic) AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counts
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and decoded text."""
    docs = _read_corpus(spark, data_dir)
    return bpe.encode_documents(docs, bpe.Vocabulary(), decoded=True).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top collocations of two to five words with at least 100 occurrences."""
    counts = phrases.count_phrases(_read_corpus(spark, data_dir))
    return phrases.top_collocations(
        phrases.score_collocations(counts), TOP_COLLOCATIONS
    )


PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS MATERIALIZED (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS piece FROM documents)
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), frequent AS MATERIALIZED (
    SELECT lang, phrase, count(*) AS f
    FROM (SELECT lang, unnest([array_to_string(words[i + 1 : i + width], ' ')
                               FOR i IN range(len(words) - width + 1)]) AS phrase
          FROM pieces, range(1, 6) AS widths(width))
    GROUP BY ALL HAVING f >= 100
), cuts AS (
    SELECT *, string_split(phrase, ' ') AS words,
           unnest(range(1, len(string_split(phrase, ' ')))) AS k
    FROM frequent AS own
    WHERE NOT EXISTS (
        FROM frequent AS longer WHERE longer.lang = own.lang AND longer.phrase != own.phrase
        AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' ') AND longer.f >= own.f)
), scored AS (
    SELECT cuts.lang, cuts.phrase, cuts.f AS a, head.f AS l, rest.f AS r, n,
           (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts JOIN totals USING (lang)
    JOIN frequent AS head ON head.lang = cuts.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN frequent AS rest
      ON rest.lang = cuts.lang AND rest.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""
