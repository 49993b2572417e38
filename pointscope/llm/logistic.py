"""Logistic regression on soft targets with non-negative weights.

The optimizer is L-BFGS (Nocedal, 1980) with projection onto the bounds (Bertsekas, 1982). Each
trial step takes one pass over the examples, and fitting stops on convergence.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

import numpy as np

from pointscope.llm.examples import TrainingExamples
from pointscope.llm.label_model import logit, sigmoid

# Regularization strengths for the weights.
L1, L2 = 0.1, 0.02

# Stop when no projected gradient component exceeds the tolerance, or after this many passes.
TOLERANCE, MAX_PASSES = L1 / 2, 80

# Number of previous steps used to estimate the curvature.
LBFGS_HISTORY_SIZE = 10

# Summands are rounded to multiples of 1 / QUANTIZATION_SCALE, so sums are exact in any order.
QUANTIZATION_SCALE = 1 << 24


class _OptimizerState(NamedTuple):
    """Parameters (the weights followed by the bias), with the loss and its derivatives."""

    values: np.ndarray
    loss: float
    slopes: np.ndarray
    # Hessian diagonal, inflated for texts whose many terms would all correct the same error.
    stiffness: np.ndarray


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.round(values * QUANTIZATION_SCALE) / QUANTIZATION_SCALE


def _compute_loss_and_derivatives(values: np.ndarray, *block: np.ndarray) -> np.ndarray:
    """Return a block's log loss, gradient and inflated Hessian diagonal as one flat array."""
    row, column, count, targets = block

    def sum_by_param(per_text: np.ndarray) -> np.ndarray:
        per_weight = np.bincount(column, count * per_text[row], len(values) - 1)
        return np.append(per_weight, per_text.sum())

    log_odds = values[-1] + np.bincount(row, count * values[column], len(targets))
    probs = sigmoid(log_odds)
    n_terms = np.bincount(row, count, len(targets))
    loss = _quantize(np.logaddexp(0, log_odds) - targets * log_odds).sum()
    errors = probs - targets
    hess = probs * (1 - probs) * np.sqrt(n_terms + 1)
    return np.concatenate(
        [[loss], sum_by_param(_quantize(errors)), sum_by_param(_quantize(hess))]
    )


def _measure(examples: TrainingExamples, values: np.ndarray) -> _OptimizerState:
    values = _quantize(values)
    sums = examples.total(partial(_compute_loss_and_derivatives, values))
    is_weight = np.arange(len(values))[::-1] > 0
    (gradient, hess_diag), weights = sums[1:].reshape(2, -1), values[:-1]
    loss = sums[0] + L1 * weights.sum() + L2 / 2 * np.square(weights).sum()
    return _OptimizerState(
        values, loss, gradient + is_weight * (L1 + L2 * values), hess_diag + L2
    )


def _lbfgs_direction(
    state: _OptimizerState, is_free: np.ndarray, history: Iterable[np.ndarray]
) -> np.ndarray:
    """Compute the search direction for the free parameters with the L-BFGS two-loop recursion.

    ``history`` holds pairs of parameter changes ``s`` and gradient changes ``y``.
    """
    pairs = [(s, y) for s, y in (pair[:, is_free] for pair in history)]
    pairs = [(s, y, curvature) for s, y in pairs if (curvature := s @ y) > 1e-10]
    step = -state.slopes[is_free]
    hess_diag = state.stiffness[is_free]
    alphas = []
    for s, y, curvature in reversed(pairs):
        alphas.append(s @ step / curvature)
        step -= alphas[-1] * y
    step /= hess_diag
    for _, y, curvature in pairs[-1:]:
        step *= curvature / (y @ (y / hess_diag))
    for s, y, curvature in pairs:
        step += (alphas.pop() - y @ step / curvature) * s
    return step


def fit_logistic(examples: TrainingExamples) -> tuple[float, np.ndarray]:
    """Return the bias and per-column weights that minimize the regularized log loss."""
    n_columns = len(examples.terms.slots)
    positives, n_texts = examples.total(
        lambda *block: np.array([block[-1].sum(), len(block[-1])])
    )
    lower = np.append(np.zeros(n_columns), -np.inf)
    state = _measure(
        examples, np.append(lower[:-1], logit((positives + 0.1) / (n_texts + 1)))
    )
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    step_size = 1.0
    for _ in range(MAX_PASSES - 2):
        if (
            np.abs(state.slopes[(state.values > lower) | (state.slopes < 0)]).max()
            <= TOLERANCE
        ):
            break
        # Weights that a diagonal Newton step would make negative move directly toward zero.
        is_free = state.values - state.slopes / state.stiffness > lower
        step = lower - state.values
        step[is_free] = _lbfgs_direction(state, is_free, history)
        trial = _measure(examples, np.maximum(state.values + step_size * step, lower))
        if trial.loss < state.loss:
            history.append(
                np.array([trial.values - state.values, trial.slopes - state.slopes])
            )
            state, step_size = trial, 1.0
        else:
            step_size /= 4
    return float(state.values[-1]), state.values[:-1]
