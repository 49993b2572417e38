"""Test the multi-pattern contamination search against brute-force n-gram matching."""

import random
import re

import duckdb
import numpy as np
import pytest

from pointscope.llm.decontamination import find_contamination
from pointscope.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination
from pointscope.llm.screen import BenchmarkPrefilter
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents, edge_case_rows, generate_text

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def _words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def _brute_force(text, items):
    words = _words(text)
    hits = set()
    matched_ids = set()
    for item_id, item in items:
        item = _words(item)
        n = min(len(item), 10)
        ngrams = {tuple(item[i : i + n]) for i in range(len(item) - n + 1) if n}
        for i in range(len(words)):
            if tuple(words[i : i + n]) in ngrams:
                hits.update(range(i, i + n))
                matched_ids.add(item_id)
    return len(words), sorted(hits), sorted(map(str, matched_ids - {None})), bool(hits)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 300])
def test_matches_brute_force(spark, broadcast_bytes):
    rng = random.Random(1)
    long_text = generate_text(5, 25)

    def make_random_text(n):
        return "".join(
            rng.choice("aAé") + rng.choice([" ", ", ", "\n"]) for _ in range(n)
        )

    items = [(n, make_random_text(n)) for n in (4, 7, 9, 10, 11, 30)] + [
        (100, long_text),
        (100, long_text),
        (20, long_text),
    ]
    items += [
        (1, "Solo!"),
        (2, None),
        (3, "..."),
        (None, "no id here"),
        (4, "second text"),
    ]
    items += [(5, " ".join(generate_text(900, 30_000).split()[-12:]))]
    fragments = " ".join(long_text.split()[:9]), " ".join(long_text.split()[9:18])
    texts = [make_random_text(rng.randrange(300)) for _ in range(40)]
    texts += [
        *fragments,
        f"x {long_text.upper()}",
        f"x {long_text}",
        "solos SOLO",
        "No id here",
        "second-text",
    ]
    rows = list(enumerate(texts)) + edge_case_rows()
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    actual = find_contamination(
        make_documents(spark, rows, 1), benchmark, 10, broadcast_bytes
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        result = row.n_words, row.hit_words, row.item_ids, row.contaminated
        assert result == _brute_force(row.text, items)
        assert all(
            row[name] == "extra"
            for name in ("_text", "_words", "_items", "row", "digest")
        )


@pytest.mark.parametrize("length", [1, 2, 5, 10, 25])
@pytest.mark.parametrize("n_bytes", [1, 100_000])
def test_prefilter_has_no_false_negatives_even_when_saturated(length, n_bytes):
    hashes = np.random.default_rng(0).integers(0, 1 << 64, 50_000, np.uint64)
    inserted = np.r_[0:300, 300:49_000:97, 50_000 - length]
    prefilter = BenchmarkPrefilter(n_bytes)
    prefilter.add(hashes, inserted, length)
    candidates = prefilter.passing(hashes, length)
    assert set(inserted) <= set(candidates)
    assert n_bytes == 1 or len(candidates) <= len(inserted) + 5


def test_large_benchmark_scans_corpus_twice(spark, salting):
    items = [
        (n, f"{generate_text(5000, 12)} {generate_text(n, 40)}") for n in range(200)
    ]
    rows = [
        (n, f"{generate_text(1000 + n, 30)} {items[n % 7][1]}") for n in range(60)
    ] + [(60, "clean")]
    docs = make_documents(spark, rows).select("text")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    actual = find_contamination(
        docs.mapInArrow(count_rows, docs.schema), benchmark, 10, 100
    ).collect()
    assert len(actual) == len(rows) and rows_read.value == 2 * len(rows)
    for row in actual:
        result = row.n_words, row.hit_words, row.item_ids, row.contaminated
        assert result == _brute_force(row.text, items)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_handles_empty_tables(spark, broadcast_bytes):
    def run_search(rows, items):
        benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
        return find_contamination(
            make_documents(spark, rows), benchmark, 10, broadcast_bytes
        )

    for empty_items in ([], [(1, "...")]):
        assert (
            run_search(edge_case_rows(), empty_items).filter("contaminated").isEmpty()
        )
    assert run_search([], [(1, "a")]).isEmpty()
    assert run_search([(1, None)], [(1, "a")]).first().n_words == 0


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(BENCHMARK_CONTAMINATION_SQL).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_contamination(spark, data_dir).toArrow(), expected)
