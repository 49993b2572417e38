"""Generative model of noisy, correlated voters (labeling functions) given a text's latent label.

Each voter depends on the label and on at most one other voter, so largely redundant rules are not
double-counted. Expectation maximization alternates between estimating the labels and fitting the
tree of strongest dependencies (Chow and Liu, 1968) with its firing rates. It only needs the number
of texts for each combination of votes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

EM_ITERATIONS = 25

# Prior fraction of positive texts, used for initialization.
INITIAL_BASE_RATE = 0.1

SMOOTHING = 0.5


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def logit(probability: np.ndarray | float) -> np.ndarray:
    """Convert probabilities to log odds."""
    return np.log(probability) - np.log1p(-probability)


def _unpack_votes(votes: np.ndarray, n_voters: int) -> np.ndarray:
    return (votes[:, None] >> np.arange(n_voters) & 1).astype(np.int8)


class LabelModel(NamedTuple):
    """Fitted model parameters. Arrays have one entry per voter."""

    base_rate: float
    # Index of each voter's parent in the dependency tree, or -1 if it has none.
    parent: np.ndarray
    # Firing probability, indexed by label, voter and the parent's vote.
    rates: np.ndarray
    # Estimated precision and recall of each voter for the positive class.
    precision: np.ndarray
    recall: np.ndarray
    # Pairwise correlation between voters, conditional on the label.
    correlation: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of a positive label for each bitmask of votes."""
        fired = _unpack_votes(votes, len(self.parent))
        log_odds = np.full(len(votes), logit(self.base_rate))
        for voter, parent in enumerate(self.parent):
            rate = self.rates[:, voter, fired[:, parent] * (parent >= 0)]
            negative, positive = np.where(fired[:, voter], rate, 1 - rate)
            log_odds += np.log(positive / negative)
        return sigmoid(log_odds)


def _max_spanning_forest(gain: np.ndarray) -> np.ndarray:
    """Return the parent array of a maximum spanning forest over the edges with positive gain."""
    parent = np.full(len(gain), -1)
    best_gain = np.zeros(len(gain))
    unvisited = np.ones(len(gain), bool)
    while unvisited.any():
        voter = np.where(unvisited, best_gain, -1).argmax()
        unvisited[voter] = False
        improved = unvisited & (gain[voter] > best_gain)
        parent[improved], best_gain[improved] = voter, gain[voter, improved]
    return parent


def _m_step(fired: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the model to ``counts[label, row]``, the expected texts per label and row of votes."""
    indicators = 1 - fired, fired
    # joint[label, a, b, i, j] counts the texts where voter i votes a and voter j votes b.
    joint = np.array(
        [[[(a.T * w) @ b for b in indicators] for a in indicators] for w in counts]
    )
    joint = np.maximum(joint, 1e-12)
    independent = joint.sum(2, keepdims=True) * joint.sum(1, keepdims=True)
    independent /= joint.sum(axis=(1, 2), keepdims=True)
    # Agreement only among presumed negatives indicates missed positives, which a dependency would
    # explain away. So require a positive correlation within the positive class.
    is_correlated = (joint > independent)[1, 1, 1]
    gain = (joint * np.log(joint / independent))[1].sum(axis=(0, 1)) * is_correlated
    total = counts.sum(axis=1) + 2 * SMOOTHING
    n_fired = counts @ fired + SMOOTHING
    # Each dependency adds two parameters, so its gain must exceed their BIC penalty.
    parent = _max_spanning_forest(gain - np.log(total.sum()))

    # Smooth the rates conditional on the parent's vote toward the voter's overall rate.
    observed = joint[:, :, :, np.arange(len(parent)), parent] * (parent >= 0)
    rates = (observed[:, 1] + (n_fired / total[:, None])[:, None]) / (
        observed.sum(axis=1) + 1
    )
    covariance = (joint - independent)[:, 1, 1].sum(axis=0)
    std = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return LabelModel(
        float(total[1] / total.sum()),
        parent,
        rates.transpose(0, 2, 1),
        n_fired[1] / n_fired.sum(axis=0),
        n_fired[1] / total[1],
        np.clip(covariance / np.outer(std, std), -1, 1),
    )


def fit_label_model(
    votes: np.ndarray, n_texts: np.ndarray, labels: np.ndarray, precisions: np.ndarray
) -> LabelModel:
    """Fit the model to bit-packed ``votes`` with counts ``n_texts``. NaN ``labels`` are unknown.

    ``precisions`` are initial estimates for the voters. Labeled texts are optional. If present,
    their total weight is at least that of the unlabeled texts, which keeps the model's two classes
    from drifting toward an unrelated split of the data.
    """
    fired = _unpack_votes(votes, len(precisions))
    is_unlabeled = np.isnan(labels)
    n_labeled = n_texts[~is_unlabeled].sum()
    n_unlabeled = n_texts[is_unlabeled].sum()
    discount = n_labeled / n_unlabeled if 0 < n_labeled < n_unlabeled else 1.0
    weight = n_texts * np.where(is_unlabeled, discount, 1.0)
    prior = logit(INITIAL_BASE_RATE)
    posterior = np.where(
        votes == 0, 0.0, sigmoid(prior + fired @ (logit(precisions) - prior))
    )
    for _ in range(EM_ITERATIONS):
        p_positive = np.where(is_unlabeled, posterior, labels)
        model = _m_step(fired, weight * np.array([1 - p_positive, p_positive]))
        posterior = model.posterior(votes)
    return model
