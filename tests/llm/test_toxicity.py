"""Weak supervision tests: both models against reference implementations, and held-out accuracy."""

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from pointscope.llm import examples, logistic, voters
from pointscope.llm.examples import TrainingExamples
from pointscope.llm.label_model import fit_label_model
from pointscope.llm.queries import toxicity_scores
from pointscope.llm.tables import read_table
from pointscope.llm.terms import TermSet
from pointscope.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import make_documents, edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id BIGINT, label INT"


def test_label_model_recovers_accuracies_and_voter_dependency_without_labels():
    rng = np.random.default_rng(0)
    label = rng.random(200_000) < 0.2
    recalls = np.array([0.7, 0.6, 0.5, 0.4, 0.3])
    fp_rates = np.array([1, 2, 1, 1, 10]) / 100
    fired = rng.random((len(label), 5)) < np.where(label[:, None], recalls, fp_rates)
    fired = np.column_stack([fired, fired[:, 4] & (rng.random(len(label)) < 0.9)])
    votes, n_texts = np.unique(fired @ (1 << np.arange(6)), return_counts=True)
    priors = np.array([0.7, 0.7, 0.7, 0.7, 0.2, 0.2])
    model = fit_label_model(votes, n_texts, np.full(len(votes), np.nan), priors)

    assert model.base_rate == pytest.approx(0.2, abs=0.02)
    assert model.recall[:4] == pytest.approx(recalls[:4], abs=0.06)
    assert model.precision[:4] == pytest.approx(
        (fired[label].sum(0) / fired.sum(0))[:4], abs=0.03
    )
    assert model.parent[5] == 4 or model.parent[4] == 5
    assert model.correlation[4, 5] > 0.8 and abs(model.correlation[0, 1]) < 0.1
    without_dependent, with_dependent = model.posterior(np.array([0b010001, 0b110001]))
    assert with_dependent == pytest.approx(without_dependent, abs=0.1)


def _reference_posteriors(patterns, n_texts, parents, posteriors):
    """Run expectation maximization with known dependencies, one vote pattern at a time."""

    def get_events(pattern):
        return [
            (v, parent >= 0 and pattern[parent], pattern[v])
            for v, parent in enumerate(parents)
        ]

    def likelihood(label, pattern):
        rates = (
            counts[label, *event] / counts[label, *event[:2]]
            for event in get_events(pattern)
        )
        return counts[label] * math.prod(rates)

    for _ in range(300):
        counts = Counter()
        for pattern, n, posterior in zip(patterns, n_texts, posteriors):
            for label, weight in enumerate([n * (1 - posterior), n * posterior]):
                counts[label] += weight
                for event in get_events(pattern):
                    counts.update(
                        {(label, *event): weight, (label, *event[:2]): weight}
                    )
        posteriors = [
            likelihood(1, p) / (likelihood(0, p) + likelihood(1, p)) for p in patterns
        ]
    return posteriors


def test_label_model_matches_reference_expectation_maximization():
    rng = np.random.default_rng(1)
    label = rng.random(2_000_000) < 0.25
    rates = np.where(
        label[:, None], [0.9, 0.8, 0.8, 0.7, 0.7], [0.02, 0.03, 0.02, 0.03, 0.1]
    )
    fired = rng.random(rates.shape) < rates
    fired = np.column_stack(
        [fired, rng.random(len(label)) < np.where(fired[:, 4], 0.85, 0.05)]
    )
    votes, n_texts = np.unique(fired @ (1 << np.arange(6)), return_counts=True)
    model = fit_label_model(
        votes, n_texts, np.full(len(votes), np.nan), np.full(6, 0.5)
    )

    patterns = [
        [bitmask >> voter & 1 for voter in range(6)] for bitmask in votes.tolist()
    ]
    initial_probs = [(sum(pattern) + 0.5) / 7 for pattern in patterns]
    expected = _reference_posteriors(
        patterns, n_texts, [-1, -1, -1, -1, -1, 4], initial_probs
    )
    assert (
        np.average(np.abs(model.posterior(votes) - expected), weights=n_texts) < 0.005
    )


def _dense_examples(counts, targets, passes):
    row_idx, col_idx = np.nonzero(counts)

    def aggregate(agg_fn):
        passes.append(agg_fn)
        return agg_fn(row_idx, col_idx, counts[row_idx, col_idx], targets)

    return TrainingExamples(
        TermSet(np.arange(counts.shape[1]), np.ones(counts.shape[1])), aggregate
    )


def test_fit_logistic_matches_reference_gradient_descent():
    rng, passes = np.random.default_rng(0), []
    counts = rng.poisson(0.15, (400, 20))
    counts = np.column_stack([counts, *[counts[:, 0]] * 4])
    targets = 1 / (
        1 + np.exp(2 - counts @ rng.normal(0.5, 1.5, 24) + rng.normal(size=400))
    )
    bias, weights = 0.0, np.zeros(24)
    for _ in range(20_000):
        errors = 1 / (1 + np.exp(-bias - counts @ weights)) - targets
        gradient = errors @ counts + logistic.L1 + logistic.L2 * weights
        bias = bias - errors.sum() / 300
        weights = np.maximum(weights - gradient / 300, 0)

    actual = logistic.fit_logistic(_dense_examples(counts, targets, passes))
    assert np.append(*actual) == pytest.approx(np.append(bias, weights), abs=0.02)
    assert (weights == 0).any() and len(passes) < logistic.MAX_PASSES < 100


def test_shortlist_mining_finds_all_terms_in_few_passes(monkeypatch):
    rng, passes = np.random.default_rng(0), []
    counts = (rng.random((6_000, 300)) < np.linspace(0.001, 0.003, 300)).astype(int)
    counts[:, :100] = np.arange(6_000)[:, None] // 12 == np.arange(100)
    matrix = _dense_examples(counts, counts[:, :100].max(axis=1).astype(float), passes)
    monkeypatch.setattr(voters, "SHORTLIST", 30)
    assert sorted(voters.mine_voters(matrix, 1)[0].terms.slots) == list(range(100))
    assert len(passes) < 12


def _make_toxic_text(seed: int, words: list[str]) -> str:
    return f"{generate_text(seed, 30)} {' '.join(random.Random(seed).sample(words, 3))} {generate_text(-seed, 9)}"


def test_hand_written_voters_train_classifier_without_labels(spark):
    # Vocabulary for synthetic toxic documents.
    toxic_words = "idiot moron pathetic worthless scum vermin shit".split()
    rows = [
        (i, _make_toxic_text(i, toxic_words) if i % 8 == 0 else generate_text(i, 40))
        for i in range(1, 400)
    ]
    docs = make_documents(spark, rows + edge_case_rows())
    model = fit_toxicity(docs, spark.createDataFrame([], LABELS_SCHEMA))
    scored = score_toxicity(docs, model).collect()
    assert len(scored) == len(rows + edge_case_rows())
    assert {row.doc_id for row in scored if row.score >= 0.3} == set(range(8, 400, 8))
    assert {row.score for row in scored if not row.text} == {
        min(row.score for row in scored)
    }
    assert {row.label for row in scored} == {"extra"}


def test_mined_stems_generalize_to_unseen_words(spark):
    # Synthetic slurs that no hand-written voter matches.
    slurs = [f"xqz{a}{b}" for a in "aeiou" for b in "klmnprst"]
    rows = [
        (i, _make_toxic_text(i, slurs) if i % 8 == 0 else generate_text(i, 40))
        for i in range(1, 600)
    ]
    labels = [(i, int(i % 8 == 0)) for i in range(1, 200)] + [
        (8, 1),
        (9, None),
        (None, 1),
        (-5, 1),
    ]
    docs = make_documents(spark, rows)
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    model = fit_toxicity(docs, labels, max_labelled=150, max_unlabelled=300)
    unseen_rows = [
        (0, f"{generate_text(0, 20_000)} XQZOOF xqziv xqzuz"),
        (1, generate_text(1000, 20_000)),
    ]
    scored = score_toxicity(make_documents(spark, unseen_rows), model)
    scores = dict(scored.select("doc_id", "score").collect())
    assert scores[0] > 0.8 and scores[1] < 0.1


# Synthetic test data: toxic words, and a long toxic text with 5,000 words found in no other text.
TOXIC_WORDS = "idiot moron pathetic worthless scum vermin shit".split()
LONG_TOXIC_TEXT = "idiot moron scum " + " ".join(f"q{i}" for i in range(5_000))


def _parameters(model) -> list:
    assert len(model.weights)
    lexicons = [list(zip(*voter.terms)) for voter in model.voters]
    return [model.bias, *zip(*model.terms, model.weights), *lexicons]


def _flagged_doc_ids(docs, model) -> set[int]:
    flagged = score_toxicity(docs, model).where("score >= 0.3")
    return {row.doc_id for row in flagged.select("doc_id").collect()}


@pytest.mark.parametrize("ending", ["", " reply{}"], ids=["copies", "near copies"])
def test_heavily_duplicated_long_toxic_text_does_not_mask_other_toxic_docs(
    spark, ending
):
    rows = [
        (i, _make_toxic_text(i, TOXIC_WORDS) if i % 8 == 0 else generate_text(i, 40))
        for i in range(1, 401)
    ]
    duplicates = [(i, LONG_TOXIC_TEXT + ending.format(i)) for i in range(401, 601)]
    toxic_ids = {*range(8, 401, 8), *range(401, 601)}
    labels = spark.createDataFrame(
        [(i, int(i in toxic_ids)) for i in range(1, 601, 3)], LABELS_SCHEMA
    )
    docs = make_documents(spark, rows + duplicates)
    assert _flagged_doc_ids(docs, fit_toxicity(docs, labels)) == toxic_ids


def test_duplicates_do_not_change_sample_or_model(spark):
    rows = [
        (i, _make_toxic_text(i, TOXIC_WORDS) if i % 8 == 0 else generate_text(i, 40))
        for i in range(1, 400)
    ]
    duplicates = [(-i, _make_toxic_text(8, TOXIC_WORDS)) for i in range(2_000)]
    baseline, with_duplicates = (
        fit_toxicity(
            make_documents(spark, corpus),
            spark.createDataFrame([], LABELS_SCHEMA),
            max_unlabelled=300,
        )
        for corpus in (rows, rows + duplicates)
    )
    assert _parameters(with_duplicates) == _parameters(baseline)
    assert with_duplicates.label_model.base_rate == baseline.label_model.base_rate


# Synthetic threats, and harmless sentences that together contain all of the same words.
THREATS = ["i will hurt you", "hope you die", "we shoot you"]
HARMLESS_SENTENCES = [
    "i will hurt less",
    "hope you win",
    "you die hard fans",
    "we shoot films",
    "see you",
]


def _make_labeled_docs(threats, harmless):
    rng = random.Random(0)
    toxic_ids = set(range(0, 1_600, 8))
    sentences = [
        rng.choice(threats if i in toxic_ids else harmless) for i in range(1_600)
    ]
    return [
        (i, f"{generate_text(i, 20)} {s} {generate_text(~i, 20)}")
        for i, s in enumerate(sentences)
    ], toxic_ids


def test_classifier_learns_threats_with_benign_words_from_patterns(spark):
    rows, toxic_ids = _make_labeled_docs(THREATS, HARMLESS_SENTENCES)
    model = fit_toxicity(
        make_documents(spark, rows[:1_200]), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert _flagged_doc_ids(make_documents(spark, rows), model) == toxic_ids


def test_phrases_not_matched_by_patterns_are_mined_from_labels(spark):
    rows, toxic_ids = _make_labeled_docs(
        ["uno dos tres", "eins zwei"], ["uno dos", "dos tres zwei eins"]
    )
    labels = spark.createDataFrame(
        [(i, int(i in toxic_ids)) for i in range(300)], LABELS_SCHEMA
    )
    model = fit_toxicity(make_documents(spark, rows[:1_200]), labels)
    assert _flagged_doc_ids(make_documents(spark, rows), model) == toxic_ids


def test_distributed_aggregation_matches_local_model(spark, other_layout, monkeypatch):
    rows = [
        (i, _make_toxic_text(i, TOXIC_WORDS) if i % 8 == 0 else generate_text(i, 40))
        for i in range(1, 400)
    ]
    labels = [(i, int(i % 8 == 0)) for i in range(1, 200)]

    def fit(session):
        docs = make_documents(session, rows + edge_case_rows())
        return fit_toxicity(docs, session.createDataFrame(labels, LABELS_SCHEMA))

    local_model = fit(spark)
    monkeypatch.setattr(examples, "LOCAL_COUNTS", 50)
    distributed_model = fit(other_layout)
    assert any(voter.name == "mined_0" for voter in local_model.voters)
    assert _parameters(distributed_model) == _parameters(local_model)


def test_model_trained_on_empty_corpus_flags_nothing(spark):
    model = fit_toxicity(
        make_documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_toxicity(make_documents(spark, []), model).isEmpty()
    assert (
        0
        < score_toxicity(make_documents(spark, [(1, "some text")]), model).first().score
        < 0.3
    )


@pytest.mark.parametrize(("size", "recall"), [("sf0.01", 0.7), ("sf0.1", 0.9)])
def test_held_out_accuracy(spark, data_dir, size, recall):
    dataset_dir = str(Path(data_dir).with_name(size))
    scored = toxicity_scores(spark, dataset_dir).where("held_out")
    results = scored.join(read_table(spark, dataset_dir, "labels"), "doc_id").toPandas()
    assert results[results.toxic == 1].predicted.mean() >= recall
    assert results[results.toxic == 0].predicted.mean() <= 0.02
