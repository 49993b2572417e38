"""Tests for multi-probe LSH search, using brute-force k-NN as the reference."""

from itertools import product

import numpy as np
import pytest

from pointscope.llm import multiprobe, neighbors
from pointscope.llm.multiprobe import MultiProbeLSH, generate_perturbations, tune_lsh
from pointscope.llm.neighbors import (
    build_index,
    count_distances,
    find_exact_neighbors,
    search,
)
from pointscope.llm.queries import nearest_embeddings
from pointscope.llm.tables import read_table

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def _brute_force_knn(matrix, query_ids, k=10):
    for query_id in query_ids:
        distances = np.linalg.norm(matrix - matrix[query_id], axis=1)
        order = [i for i in np.argsort(distances, kind="stable") if i != query_id]
        yield from (
            (query_id, rank, i, distances[i]) for rank, i in enumerate(order[:k], 1)
        )


def _recall(actual, expected):
    return len({(r[0], r[2]) for r in actual} & {(r[0], r[2]) for r in expected}) / len(
        expected
    )


def test_probes_cover_all_adjacent_buckets_in_likelihood_order():
    rng = np.random.default_rng(0)
    lsh = MultiProbeLSH(
        np.eye(4)[:, None, :], np.zeros((1, 4)), generate_perturbations(4, 1000)
    )
    queries = rng.random((4000, 4))
    adjacent = lsh.buckets(queries[0] + np.array(list(product([-1, 0, 1], repeat=4))))
    assert sorted(lsh.buckets(queries[:1], 1000).ravel()) == sorted(adjacent.ravel())

    nearby = queries + rng.normal(0, 0.2, queries.shape)
    hits = (lsh.buckets(queries, 81) == lsh.buckets(nearby))[:, 0]
    assert (lsh.probes_needed(queries, nearby)[:, 0] == hits.argmax(axis=1) + 1).all()
    hit_rates = [part.mean() for part in np.split(hits, [1, 2, 4, 10, 30], axis=1)]
    assert hit_rates == sorted(hit_rates, reverse=True)


def test_recall_on_clusters_with_duplicates_and_outlier(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "CELL_VALUES", 16 * 200)
    rng = np.random.default_rng(0)
    matrix = rng.normal(0, 5, (40, 16))[rng.integers(40, size=3000)] + rng.normal(
        size=(3000, 16)
    )
    matrix[::3], matrix[50] = matrix[0], 1000
    vectors = spark.createDataFrame(list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    queries = vectors.where("vec_id % 50 = 0")
    expected = list(_brute_force_knn(matrix, range(0, 3000, 50)))
    exact = sorted(find_exact_neighbors(vectors, queries).collect())
    assert np.array(exact) == pytest.approx(np.array(expected))

    index = build_index(vectors)
    actual = sorted(search(index, queries).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert _recall(actual, expected) >= 0.93
    assert [row[:3] for row in actual[:20]] == [row[:3] for row in expected[:20]]
    for row in actual:
        assert row.score == pytest.approx(
            np.linalg.norm(matrix[row.query_id] - matrix[row.vec_id])
        )
    is_candidate = index[16].hashing.probes_needed(matrix[1::3], matrix[2::3]) < np.inf
    assert is_candidate.any(axis=1).mean() < 0.2


def test_candidate_pairs_are_deduplicated_across_hash_tables(spark, monkeypatch):
    monkeypatch.setattr(multiprobe, "SHUFFLE_WORK", 0)
    matrix = np.random.default_rng(0).normal(size=(3000, 16))
    vectors = spark.createDataFrame(list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    index = build_index(vectors, n_queries=300)
    queries = vectors.where("vec_id % 10 = 0")
    lsh = index[16].hashing
    buckets = lsh.buckets(matrix)[..., 0]
    probes = lsh.buckets(matrix, len(lsh.probes))
    collisions = np.array(
        [sum(map(np.isin, buckets.T, probed)) for probed in probes[::10]]
    )
    assert collisions.sum() > 1.1 * (collisions > 0).sum()
    assert (
        count_distances(index, queries)
        == (collisions > 0).sum() - 300
        < 0.5 * collisions.size
    )
    expected = list(_brute_force_knn(matrix, range(0, 3000, 10)))
    assert _recall(search(index, queries).collect(), expected) >= 0.9


def test_unreachable_recall_target_raises():
    queries = np.random.default_rng(0).normal(size=(50, 4))
    with pytest.raises(ValueError, match="no hashing"):
        tune_lsh(queries, 1e200 * queries, 1000, 10, max_tables=2, recall=0.9, seed=0)


def test_each_embedding_length_is_searched_separately(spark, monkeypatch):
    rows = [(i, [1.0 + i] * (2 if i < 9 else 4)) for i in range(11)] + [(11, [1.0])]
    vectors = spark.createDataFrame(rows, VECTORS_SCHEMA)
    actual = search(build_index(vectors), vectors.where("vec_id >= 8"), k=1).collect()
    assert sorted(actual) == [(8, 1, 7, 2**0.5), (9, 1, 10, 2.0), (10, 1, 9, 2.0)]
    monkeypatch.setattr(neighbors, "MAX_LENGTHS", 2)
    with pytest.raises(ValueError, match="different lengths"):
        build_index(vectors)


def test_handles_invalid_rows_few_candidates_and_empty_input(spark):
    nan, inf = float("nan"), float("inf")
    unusable = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [1.0, -inf],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [1.0, 1.0]),
        (1, [1.0, -1.0]),
        (1, [9.0, 9.0]),
    ]
    rows += [(None, [1.0, 0.0]), *enumerate(unusable, 10)]
    vectors = spark.createDataFrame(rows, VECTORS_SCHEMA).selectExpr(
        "*", "'extra' AS cell", "0 AS score"
    )
    actual = search(build_index(vectors), vectors.where("vec_id NOT IN (1, 2)"))
    assert sorted(actual.collect()) == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]
    assert search(build_index(vectors.limit(0)), vectors).isEmpty()


def test_query_recall(spark, data_dir):
    rows = read_table(spark, data_dir, "embeddings").toPandas().sort_values("vec_id")
    expected = list(
        _brute_force_knn(
            np.stack(rows.embedding).astype(float), range(0, len(rows), 100)
        )
    )
    assert _recall(nearest_embeddings(spark, data_dir).collect(), expected) >= 0.9
