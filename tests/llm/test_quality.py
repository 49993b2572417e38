"""Tests for importance weights (against exact n-gram models) and Gumbel sampling probabilities."""

import math
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointscope.llm.documents import uniform
from pointscope.llm.quality import fit_log_ratios, resample
from pointscope.llm.queries import quality_resampling
from pointscope.llm.tables import is_held_out, read_table
from tests.llm.corpora import make_documents, edge_case_rows, generate_text


def _ngrams(text: str) -> list:
    return [*text.split(), *pairwise(text.split())]


def test_weights_are_likelihood_ratios_and_sampling_is_proportional(spark):
    raw = ["good", "poor", "poor !! good"] * 2000
    target = ["good"] * 1500 + ["poor"] * 300
    docs = make_documents(spark, list(enumerate(raw)))
    n_buckets = 1 << 10
    log_ratios = fit_log_ratios(
        docs, make_documents(spark, list(enumerate(target))), bits=10
    )
    result = resample(docs, log_ratios, 400, keep=["doc_id", "text"]).toPandas()

    raw_counts, target_counts = (
        Counter(g for t in texts for g in _ngrams(t)) for texts in (raw, target)
    )
    p_raw = {
        ngram: (n + 1) / (raw_counts.total() + n_buckets)
        for ngram, n in raw_counts.items()
    }
    n_target = target_counts.total() + n_buckets
    ratios = {
        ngram: (target_counts[ngram] / p + n_buckets) / n_target
        for ngram, p in p_raw.items()
    }
    weights = {
        text: math.prod(ratios[ngram] for ngram in _ngrams(text)) for text in raw[:3]
    }
    assert result.log_weight.to_numpy() == pytest.approx(
        np.log(result.text.map(weights))
    )
    assert (
        sorted(result.draw) == list(range(1, len(raw) + 1))
        and result.selected.sum() == 400
    )
    proportions = result[result.selected].text.value_counts(normalize=True)
    assert proportions["good"] == pytest.approx(
        weights["good"] / sum(weights.values()), abs=0.07
    )

    repartitioned_sample = (
        resample(docs.repartition(5), log_ratios, 400).where("selected").toPandas()
    )
    assert set(repartitioned_sample.doc_id) == set(result[result.selected].doc_id)


@pytest.mark.parametrize("strata", [[], ["source"]])
def test_sampling_order_matches_reference_sort(spark, salting, strata):
    rows = [
        (i, generate_text(i, 1 + i % 9), ["a", "a", "a", "b", None][i % 5])
        for i in range(300)
    ]
    docs = make_documents(spark, rows).withColumn(
        "lot", uniform(F.lit(3), "doc_id", "text")
    )
    log_ratios = np.random.default_rng(0).normal(size=64)
    result = resample(docs, log_ratios, 100, 3, ["lot", "source"], strata).collect()

    expected = sorted(
        result, key=lambda row: math.log(-math.log(row.lot)) - row.log_weight
    )
    if strata:
        by_source = {
            name: [row for row in expected if row.source == name]
            for name in ("a", "b", None)
        }
        quantiles = {
            row: (i + 0.5) / len(group)
            for group in by_source.values()
            for i, row in enumerate(group)
        }
        expected.sort(key=quantiles.get)
        assert Counter(row.source for row in result if row.selected) == {
            "a": 60,
            "b": 20,
            None: 20,
        }
    assert [(row.draw, row.selected) for row in expected] == [
        (n, n <= 100) for n in range(1, 301)
    ]


def test_handles_edge_cases_empty_target_and_empty_corpus(spark):
    docs = make_documents(spark, edge_case_rows())
    empty_df = make_documents(spark, [])
    log_ratios = fit_log_ratios(docs, empty_df)
    assert log_ratios == pytest.approx(0, abs=1e-9)
    result = resample(
        docs, log_ratios + 1, 100, keep=["text", "draw"], strata=["source"]
    ).collect()
    assert len(result) == len(edge_case_rows()) and all(row.selected for row in result)
    assert {(row.n_ngrams, row.log_weight) for row in result if not row.text} == {
        (0, 0.0)
    }
    assert max(row.n_ngrams for row in result) == 2 * 30_000 - 1
    assert resample(empty_df, log_ratios, 5).isEmpty()
    assert resample(empty_df, log_ratios, 5, strata=["source"]).isEmpty()


def test_excludes_low_quality_held_out_documents(spark, corpus_dir):
    labels = read_table(spark, corpus_dir, "labels").where(is_held_out())
    result = quality_resampling(spark, corpus_dir).join(labels, "doc_id").toPandas()
    assert result[result.quality == 1].selected.mean() > 0.8
    assert result[result.quality == 0].selected.mean() < 0.3


def test_selects_high_quality_held_out_documents_in_every_language(spark, data_dir):
    input_dir = str(Path(data_dir).with_name("sf0.1"))
    high_quality = read_table(spark, input_dir, "labels").where(
        is_held_out() & (F.col("quality") == 1)
    )
    high_quality = high_quality.join(
        read_table(spark, input_dir, "documents").select("doc_id", "lang"), "doc_id"
    )
    result = (
        quality_resampling(spark, input_dir).join(high_quality, "doc_id").toPandas()
    )
    assert result.groupby("lang").selected.mean().min() >= 0.8
