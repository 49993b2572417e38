"""Test the similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pointscope.llm import forest_search
from pointscope.llm.components import find_component_roots
from pointscope.llm.lsh_forest import ForestConfig, find_links
from pointscope.llm.near_duplicates import (
    drop_near_duplicates,
    find_similar_pairs,
    assign_similarity_classes,
)
from pointscope.llm.queries import near_duplicate_classes
from pointscope.llm.words import NON_SPACE, tokenize_texts
from pointscope.plans import sizing
from tests.llm.corpora import make_documents, edge_case_rows, generate_text


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def _similar_pairs(texts):
    shingles = [_shingles(text) for text in texts]
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and (
                similarity := overlap / (len(shingles[a]) + len(shingles[b]) - overlap)
            )
            >= 0.8
        ):
            yield a, b, similarity


def _make_corpus():
    """Build near duplicates around the threshold, a chain, exact duplicates and short texts."""
    rng = random.Random(0)
    base = generate_text(1, 120).split()
    chain_words = generate_text(2, 200).split()
    texts = [
        " ".join(f"x{i}" if rng.random() < 0.012 else w for w in base)
        for i in range(90)
    ]
    texts += [
        " ".join(chain_words[i : i + 100]) for i in rng.sample(range(0, 100, 8), 13)
    ]
    texts += [generate_text(3, 50)] * 30 + [generate_text(i, 60) for i in range(10, 40)]
    texts += [
        "a b",
        "A\n b",
        "a b c",
        "1 2 3 4 5 6 7 8",
        "1 2 3 4 5 6 7 8 9",
        "1 2 3 4 5 6 7",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("recall", [0.6, 0.95])
def test_shortens_prefixes_to_reach_target_recall(recall):
    texts = pa.array(
        [generate_text(i, n_words) for i in range(300) for n_words in (84, 104)]
    )
    all_rows_mask = np.ones(len(texts), bool)
    config = ForestConfig(recall=recall, n_trees=6)
    labels = config.labels(*config.shingle_hashes(tokenize_texts(texts, NON_SPACE)))
    a, b, similarity, _ = find_links(
        texts, labels, np.arange(600), all_rows_mask, all_rows_mask, config
    )
    assert set(similarity) == {0.8} and set(b - a) == {1}
    assert recall <= len(a) / 300 < recall + 0.15


def test_finds_component_roots_of_long_chains(spark):
    chain = random.Random(0).sample(range(1, 25), 24)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (101, 100),
        (102, 100),
    ]
    roots = find_component_roots(
        spark.createDataFrame(edges, "node BIGINT, lower BIGINT")
    )
    assert dict(roots.collect()) == dict.fromkeys(range(2, 25), 1) | {
        101: 100,
        102: 100,
    }


def _expected_clusters(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    ids, texts = zip(*rows)
    roots, n_links = np.arange(len(rows)), Counter()
    for a, b, _ in _similar_pairs(texts):
        roots[np.isin(roots, roots[[a, b]])] = roots[[a, b]].min()
        n_links.update([a, b])
    n_copies = [texts.count(text) if _shingles(text) else 1 for text in texts]
    return Counter(
        (ids[i], ids[root], n_links[i], n_copies[i], root == i)
        for i, root in enumerate(roots)
    )


@pytest.mark.parametrize("crowd", [1, 12, 1000])
def test_similarity_classes_match_brute_force_across_tiles(spark, monkeypatch, crowd):
    monkeypatch.setattr(forest_search, "SMALL_BLOCK_TEXTS", 10)
    monkeypatch.setattr(forest_search, "CROWD", crowd)
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 0)
    rows = list(enumerate(_make_corpus())) + edge_case_rows()
    config = ForestConfig(recall=1 - 1e-9)
    docs = make_documents(spark, rows)
    expected = _expected_clusters(rows)
    assert (
        Counter(map(tuple, assign_similarity_classes(docs, config).collect()))
        == expected
    )
    deduplicated_df = drop_near_duplicates(docs, config)
    assert deduplicated_df.columns == docs.columns
    canonical_ids = Counter(row[0] for row in expected.elements() if row[-1])
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == canonical_ids


def test_query_matches_brute_force(spark, corpus_dir):
    docs = pq.read_table(f"{corpus_dir}/documents.parquet").to_pydict()
    actual = near_duplicate_classes(spark, corpus_dir).collect()
    assert Counter(map(tuple, actual)) == _expected_clusters(
        zip(docs["doc_id"], docs["text"])
    )


@pytest.mark.parametrize(("own_words", "n_kept"), [(3, 1), (14, 4000), (50, 4000)])
def test_deduplication_bounds_tile_visits_per_text(
    spark, monkeypatch, own_words, n_kept
):
    """Cover near duplicates and templated texts with similarities of 0.77 and 0.49."""
    template = generate_text(0, 100)
    original_search = forest_search.ForestSearch._search
    n_visits = []

    def search_spy(*args):
        results = original_search(*args)
        n_visits.append(results.count())
        return results

    monkeypatch.setattr(forest_search.ForestSearch, "_search", search_spy)
    rows = [
        (i, f"{template} {i} {generate_text(i, own_words - 1)}") for i in range(1, 4001)
    ]
    assert drop_near_duplicates(make_documents(spark, rows)).count() == n_kept
    assert sum(n_visits) <= 4 * len(rows)


def test_finds_similar_pairs_among_distinct_texts(spark):
    texts = _make_corpus()
    canonical_ids = {texts.index(text) for text in texts}
    expected = [
        pair for pair in _similar_pairs(texts) if canonical_ids.issuperset(pair[:2])
    ]
    assert (
        sorted(
            find_similar_pairs(make_documents(spark, list(enumerate(texts)))).collect()
        )
        == expected
    )


def test_handles_empty_input_and_rejects_unreachable_recall(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="too few trees"):
        assign_similarity_classes(
            make_documents(spark, []), ForestConfig(threshold=0.1, n_trees=2)
        )
