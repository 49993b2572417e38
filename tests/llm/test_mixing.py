"""Test source mixing against hand-computed targets and the guarantees of pivotal sampling."""

from collections import Counter, defaultdict

import pytest

from pointscope.llm import mixing
from pointscope.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from pointscope.llm.queries import source_mix
from tests.llm.corpora import make_documents, edge_case_rows

WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


def test_redistributes_excess_and_rounds_without_bias_in_deep_tree(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FAN_IN", 12)
    rows = [(i, "w " * (1, 10, 49)[i % 3], "é") for i in range(6000)]
    rows += [(-1, "w\n" * 1000, "B"), (-2, "w\t" * 20_000, "a"), (-3, None, "a")]
    rows += [(-i, "w\xa0w " * 100, None) for i in range(10, 600)]
    docs = make_documents(spark, rows)
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    assert dict(weights.collect()) == {"B": 5, "a": 2, "é": 1, None: 5}
    plan = plan_mix(docs, weights, share=0.9).toPandas().fillna({"source": "none"})

    # With a 180,000-word budget, source "B" is capped first at 2,000, then "a" at 40,000.
    by_source = plan.groupby("source")
    targets = {"B": 2000, "a": 40_000, "é": 23_000, "none": 115_000}
    assert by_source.target.first().to_dict() == pytest.approx(targets)
    abs_error = (by_source.taken.sum() - by_source.target.first()).abs()
    assert (abs_error <= by_source["size"].max() / 2).all()
    assert set(plan[plan.source == "none"].copies) == {1, 2}
    sampling_rates = plan[plan.source == "é"].groupby("size").copies.mean()
    assert sampling_rates.to_numpy() == pytest.approx(23_000 / 120_000, abs=0.03)

    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", 0)
    mixed = (
        mix_sources(docs.repartition(5), weights, share=0.9).select("doc_id").toPandas()
    )
    assert Counter(mixed.doc_id) == +Counter(dict(zip(plan.doc_id, plan.copies)))


def _sequential_pivotal_sample(members, draws, rounded_up):
    """Sample ``(size, key, mass)`` largest first into ``rounded_up`` and return the residual."""
    residual, *others = sorted(members, reverse=True)
    for other in others:
        total = residual[2] + other[2]
        gain, loss = (min(size, total) - mass for size, _, mass in (residual, other))
        winner, loser = (
            (residual, other)
            if draws[other[1]] * (gain + loss) < loss
            else (other, residual)
        )
        if total >= winner[0]:
            rounded_up.add(winner[1])
        residual = (
            (*loser[:2], total - winner[0])
            if total >= winner[0]
            else (*winner[:2], total)
        )
    return residual


def test_tree_sampling_matches_sequential_sampling_with_same_draws(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FAN_IN", 5)
    sizes = [1 + key * 7 % 23 for key in range(100)]
    draws = (
        f"shiftrightunsigned(xxhash64(4, {level}, id), 11) / pow(2, 53)"
        for level in range(3)
    )
    leaves, *draws = zip(
        *spark.range(100).selectExpr("pmod(xxhash64(id, 4), 20)", *draws).collect()
    )
    pending_docs = [
        (leaves[key], (size, key, 0.75 * size)) for key, size in enumerate(sizes)
    ]
    rounded_up = set()
    for level_draws in draws:
        nodes = defaultdict(list)
        for node, doc in pending_docs:
            nodes[node].append(doc)
        pending_docs = [
            (n // 5, _sequential_pivotal_sample(nodes[n], level_draws, rounded_up))
            for n in nodes
        ]
    [(_, (size, key, mass))] = pending_docs
    rounded_up |= {key} if 2 * mass >= size else set()

    docs = make_documents(
        spark, [(key, "w " * size, "only") for key, size in enumerate(sizes)]
    )
    plan = plan_mix(docs, assign_cyclic_weights(docs, [1]), share=0.75, seed=4)
    assert {row.doc_id for row in plan.where("copies = 1").collect()} == rounded_up


@pytest.mark.parametrize("seed", [0, 1])
def test_small_documents_compensate_for_large_residual(spark, seed):
    docs = make_documents(
        spark, [(0, "w " * 900, "s"), *((i, "w " * 10, "s") for i in range(1, 111))]
    )
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, [1]), share=0.5, seed=seed
    ).toPandas()
    assert abs(plan.taken.sum() - 1000) <= mixing.TOLERANCE * 1000


def test_handles_edge_case_rows_and_unweighted_sources(spark):
    docs = make_documents(
        spark, edge_case_rows() + [(1, "no weight", "x"), (2, "bad weight", "y")]
    )
    weights = spark.createDataFrame(
        [(None, 1.0), (None, 3.0), ("y", float("nan"))], WEIGHTS_SCHEMA
    )
    mixed = mix_sources(docs, weights, share=10, max_copies=3)
    assert mixed.columns == docs.columns
    non_blank_rows = [row for row in edge_case_rows() if (row[1] or "").strip()]
    assert Counter((row.doc_id, row.text) for row in mixed.collect()) == Counter(
        non_blank_rows * 3
    )
    assert plan_mix(make_documents(spark, []), weights).isEmpty()
    assert mix_sources(make_documents(spark, []), weights).isEmpty()


def test_query_meets_source_targets(spark, data_dir):
    plan = source_mix(spark, data_dir).toPandas()
    by_source = plan.groupby("source")
    assert by_source.target.first().sum() == pytest.approx(1.5 * plan["size"].sum())
    assert (plan.taken <= 2 * plan["size"]).all()
    abs_error = (by_source.taken.sum() - by_source.target.first()).abs()
    assert (abs_error <= by_source["size"].max() / 2).all()
