"""Toxicity scoring with weak supervision (Ratner et al., 2016).

1. Lexicon and regex labeling functions (voters), some mined from the available labels, are applied
   to every document.
2. A generative label model estimates the voters' accuracies and correlations from their votes.
3. Its posterior labels are used to train a linear classifier on hashed words, stems and phrases,
   which scores any text in a single pass.

Steps 1 and 2 run on the full corpus and shuffle only votes and hashes. Mining and training use
bounded samples. Duplicate texts are counted once at every step.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointscope.arguments import validate_count
from pointscope.llm.documents import annotate, broadcast_object, draw, valid_utf8_text
from pointscope.llm.examples import telling_terms
from pointscope.llm.label_model import LabelModel, fit_label_model, sigmoid
from pointscope.llm.logistic import fit_logistic
from pointscope.llm.terms import TermSet, count_terms
from pointscope.llm.voters import (
    VOTERS,
    LabelingFunction,
    compute_vote_bitmasks,
    mine_voters,
)
from pointscope.plans.frames import aggregate, union_all
from pointscope.plans.lineage import materialize, scratch_scope

# The label model takes one row per vote combination, so this caps it at about a million rows.
MAX_LABELING_FUNCTIONS = 20


class ToxicityModel(NamedTuple):
    """A linear classifier, along with the voters and label model used to train it."""

    bias: float
    # One weight per term slot. Weights are non-negative, so padding abusive text with harmless
    # words cannot lower its score.
    terms: TermSet
    weights: np.ndarray
    voters: tuple[LabelingFunction, ...]
    label_model: LabelModel

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        text_idx, term_idx, counts = count_terms(texts, self.terms)
        weighted_counts = counts * self.weights[self.terms.locate(term_idx)]
        return sigmoid(self.bias + np.bincount(text_idx, weighted_counts, len(texts)))


def _with_votes(docs: DataFrame, voters: Sequence[LabelingFunction]) -> DataFrame:
    return annotate(
        docs,
        "votes BIGINT",
        lambda texts: [compute_vote_bitmasks(texts, voters)],
        valid_utf8_text(),
    )


def _with_digest(df: DataFrame) -> DataFrame:
    return df.withColumn("digest", F.xxhash64("text"))


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_labelled: int, max_unlabelled: int
) -> DataFrame:
    """Sample up to ``max_labelled`` labelled and ``max_unlabelled`` other texts as ``text, label``.

    Texts are deduplicated before sampling so that duplicates cannot dominate the sample.
    """
    texts = _with_digest(docs.select("doc_id", "text").filter("doc_id IS NOT NULL"))
    digests = materialize(texts.drop("text"))
    labels = digests.join(
        labels.filter("label IS NOT NULL").select("doc_id", "label"), "doc_id"
    )
    labelled = aggregate(
        labels, ["digest"], doc_id="min(doc_id)", label="avg(int(label))"
    )
    deduplicated = aggregate(digests, ["digest"], doc_id="min(doc_id)")
    sampled = union_all(
        [
            draw(labelled, max_labelled, "digest"),
            draw(deduplicated, max_unlabelled, "digest"),
        ]
    )
    sample_keys = aggregate(
        sampled, ["digest"], doc_id="min(doc_id)", label="max(label)"
    )
    sample = texts.join(F.broadcast(sample_keys), ["doc_id", "digest"])
    sample = aggregate(sample, ["digest", "label"], text="min(text)")
    return materialize(sample.select(valid_utf8_text(), "label"))


def _fit_label_model_from_docs(
    docs: DataFrame, labelled: DataFrame, voters: Sequence[LabelingFunction]
) -> LabelModel:
    texts = _with_digest(
        docs.select("text").unionByName(labelled, allowMissingColumns=True)
    )
    votes = _with_votes(texts, voters)
    vote_counts = aggregate(
        votes, ["votes", "label"], count="count(DISTINCT digest)"
    ).toArrow()
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("label", "ascending")])
    columns = (vote_counts[name].to_numpy() for name in ("votes", "count", "label"))
    return fit_label_model(*columns, np.array([voter.precision for voter in voters]))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    voters: Sequence[LabelingFunction] = VOTERS,
    n_lexicons: int = 5,
    max_labelled: int = 15_000,
    max_unlabelled: int = 25_000,
) -> ToxicityModel:
    """Train a toxicity model on a corpus and sparse or empty ``labels`` (``doc_id, label``).

    Up to ``n_lexicons`` lexicons are mined from at most ``max_labelled`` labelled documents and
    added to ``voters``. The classifier is trained on those documents and on the posterior labels
    of at most ``max_unlabelled`` others. Features are derived from the text only.

    Null labels and labels with unknown or null ids are ignored, and multiple labels for the same
    text are averaged. If the data has no toxicity signal, every text gets the same low score.
    """
    validate_count("max_labelled", max_labelled)
    validate_count("max_unlabelled", max_unlabelled)
    if len(voters) + 2 * n_lexicons > MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"at most {MAX_LABELING_FUNCTIONS} voters are supported, two for each mined lexicon"
        )
    with scratch_scope(docs.sparkSession):
        sample = _sample_training_texts(docs, labels, max_labelled, max_unlabelled)
        labelled = sample.filter("label IS NOT NULL")
        with telling_terms(
            labelled.withColumnRenamed("label", "target")
        ) as term_counts:
            voters = (*voters, *mine_voters(term_counts, n_lexicons))
        label_model = _fit_label_model_from_docs(docs, labelled, voters)
        weakly_labelled = annotate(
            sample,
            "guess DOUBLE",
            lambda texts: [label_model.posterior(compute_vote_bitmasks(texts, voters))],
        )
        examples = materialize(
            weakly_labelled.selectExpr("text", "coalesce(label, guess) AS target")
        )
        with telling_terms(examples) as term_counts:
            bias, weights = fit_logistic(term_counts)
        nonzero_idx = np.flatnonzero(weights)
        return ToxicityModel(
            bias,
            term_counts.terms.take(nonzero_idx),
            weights[nonzero_idx],
            voters,
            label_model,
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that the text is toxic.

    The score depends only on the text. Null and empty texts get the model's minimum score.
    """
    broadcast_model = broadcast_object(docs.sparkSession, model)
    return annotate(
        docs,
        "score DOUBLE",
        lambda texts: [broadcast_model.value.score(texts)],
        valid_utf8_text(),
    )
