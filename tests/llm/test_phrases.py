"""Tests for relational phrase mining, using brute-force n-gram counts as the reference."""

import random
import re
from collections import Counter

import pytest

from pointscope.llm import phrases
from pointscope.llm.phrases import (
    PhraseCounts,
    count_phrases,
    score_collocations,
    top_collocations,
)
from pointscope.llm.queries import PHRASE_COLLOCATIONS_SQL, phrase_collocations
from pointscope.plans import ranking
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents, edge_case_rows, run_sql


def _make_rows():
    rng = random.Random(0)
    parts = [
        "a",
        "B",
        "É",
        "é",
        "c\xa0c",
        "new york",
        "As well\tas",
        "ha ha ha",
        ",",
        "\x0c",
        "d.",
    ]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(90)]
    rows = [(i, text, rng.choice(["en", "und", None])) for i, text in enumerate(texts)]
    return (
        rows
        + [(7, "one two three four five six", "de")] * 50
        + [(*r, "") for r in edge_case_rows()]
    )


def _count_ngrams(rows, min_count):
    ngram_counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            totals.update([lang] * len(words))
            for n in range(1, 6):
                ngram_counts.update(
                    (lang, *words[i : i + n]) for i in range(len(words) - n + 1)
                )
    return {
        ngram: count for ngram, count in ngram_counts.items() if count >= min_count
    }, totals


def _score_phrases(ngram_counts, totals, percent):
    for (lang, *words), freq in ngram_counts.items():
        phrase, n = " ".join(words), totals[lang]
        longer = (
            ngram
            for ngram in ngram_counts
            if ngram[0] == lang and len(ngram) > len(words) + 1
        )
        enclosing_counts = (
            ngram_counts[ngram]
            for ngram in longer
            if f" {phrase} " in f" {' '.join(ngram[1:])} "
        )
        if len(words) > 1 and all(
            100 * count < percent * freq for count in enclosing_counts
        ):
            splits = range(1, len(words))
            split_counts = [
                (ngram_counts[lang, *words[:k]], ngram_counts[lang, *words[k:]])
                for k in splits
            ]
            left, right = min(
                split_counts, key=lambda pair: 1000 * freq * n // (pair[0] * pair[1])
            )
            yield lang, phrase, freq, left, right, n, 1000 * freq * n // (left * right)


@pytest.mark.parametrize(
    ("broadcast_bytes", "percent"), [(None, 100), (-1, 60), (400, 100)]
)
def test_matches_brute_force(spark, monkeypatch, request, broadcast_bytes, percent):
    if broadcast_bytes:
        request.getfixturevalue("salting")
        monkeypatch.setattr(phrases, "MAX_BROADCAST_BYTES", broadcast_bytes)
        monkeypatch.setattr(ranking, "MAX_RANKED_ROWS", 100)
    ngram_counts, totals = _count_ngrams(_make_rows(), 6)
    original_conf = spark.conf.getAll
    counts = count_phrases(
        make_documents(spark, _make_rows()).withColumnRenamed("source", "lang"), 6
    )
    assert {
        (lang, *words): n for lang, words, n in counts.phrases.collect()
    } == ngram_counts
    assert dict(counts.totals.collect()) == totals
    assert spark.conf.getAll == original_conf and not spark.catalog.listTables(
        pattern="phrase*"
    )

    scored = score_collocations(counts, percent)
    expected = list(_score_phrases(ngram_counts, totals, percent))
    assert sorted(scored.collect()) == sorted(expected)
    expected.sort(key=lambda row: (-row[-1], -row[2], row[1].encode()))
    top_by_lang = ([row for row in expected if row[0] == lang][:25] for lang in totals)
    ranked = [
        (row[0], rank, *row[1:])
        for rows in top_by_lang
        for rank, row in enumerate(rows, 1)
    ]
    assert sorted(top_collocations(scored, 25).collect()) == sorted(ranked)


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    scale, n = 10**13, 3 * 10**14 - 1
    ngram_counts = {"a": 3, "b": 3, "c": 6, "a b": 1, "b c": 2, "a b c": 1}
    rows = [
        ("en", ngram.split(), scale * count) for ngram, count in ngram_counts.items()
    ]
    counts = PhraseCounts(
        spark.createDataFrame(rows, "lang STRING, words ARRAY<STRING>, count BIGINT"),
        spark.createDataFrame([("en", n)], "lang STRING, n BIGINT"),
    )
    assert sorted(score_collocations(counts).collect()) == [
        ("en", "a b c", scale, 3 * scale, 2 * scale, n, 4999),
        ("en", "b c", 2 * scale, 3 * scale, 6 * scale, n, 3333),
    ]


def test_bucketed_join_avoids_shuffle_and_sort(spark, capsys):
    with phrases._bucketed_table_writer(spark, 4) as write_bucketed:
        df = spark.range(99).selectExpr("int(id DIV 10) AS block", "id AS slot", "id")
        write_bucketed(df.repartition(4, "block")).extend().explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Exchange" not in plan and "Sort [" not in plan


def test_handles_empty_input(spark):
    counts = count_phrases(
        make_documents(spark, []).withColumnRenamed("source", "lang")
    )
    assert top_collocations(score_collocations(counts), 5).isEmpty()


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, PHRASE_COLLOCATIONS_SQL, "documents")
    assert expected.num_rows
    assert_same_rows(phrase_collocations(spark, corpus_dir).toArrow(), expected)
