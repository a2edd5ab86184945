"""Logistic regression on hashed features, with G-test feature selection."""

from typing import NamedTuple

import numpy as np

from tillhouse.llm import arrays
from tillhouse.llm.views import Features

# An uninformative feature reaches this likelihood-ratio statistic with probability about 1e-4.
_G_TEST_THRESHOLD = 15.0
_RIDGE_PENALTY = 0.05
_MAX_STEPS = 25
_CONVERGENCE_TOLERANCE = 0.05
_PAIRS_PER_SLICE = 1 << 18


class Linear(NamedTuple):
    """A linear log-odds model: a ``bias`` plus ``weights`` for sorted binary feature ``ids``."""

    ids: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, features: Features, labels: np.ndarray, max_features: int) -> "Linear":
        """Fit on the most significant features, falling back to the base rate if there are none."""
        ids = _select_feature_ids(features, labels, max_features)
        design = np.zeros((features.n_rows, len(ids) + 1), np.float32)
        for start in range(0, len(features.ids), _PAIRS_PER_SLICE):
            chunk = slice(start, start + _PAIRS_PER_SLICE)
            design[
                features.rows[chunk],
                arrays.find_sorted_indices(ids, features.ids[chunk]),
            ] = 1
        design[:, -1] = 1
        weights = fit_logistic(
            design, labels, np.append(np.zeros(len(ids)), base_log_odds(labels))
        )
        return cls(ids, weights[:-1], weights[-1])

    def log_odds(self, features: Features) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        weights = np.append(self.weights, 0)[
            arrays.find_sorted_indices(self.ids, features.ids)
        ]
        return np.bincount(features.rows, weights, features.n_rows) + self.bias

    def calibrated(self, features: Features, labels: np.ndarray) -> "Linear":
        """Return the model calibrated on held-out rows using Platt scaling (Platt, 1999)."""
        design = np.stack([self.log_odds(features), np.ones(features.n_rows)], axis=1)
        slope, intercept = fit_logistic(design, labels, np.array([1.0, 0.0]), ridge=4.0)
        return Linear(self.ids, slope * self.weights, slope * self.bias + intercept)


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Compute the sigmoid, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def base_log_odds(labels: np.ndarray) -> float:
    """Return the log-odds of the positive class, with add-one smoothing."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def fit_logistic(
    design: np.ndarray,
    labels: np.ndarray,
    prior: np.ndarray,
    ridge: float = _RIDGE_PENALTY,
) -> np.ndarray:
    """Fit weights by Newton's method with step halving, L2-regularised towards ``prior``."""

    def log_odds(weights: np.ndarray) -> np.ndarray:
        return design @ weights.astype(design.dtype)

    def loss(weights: np.ndarray) -> float:
        log_loss = np.logaddexp(0, (1 - 2 * labels) * log_odds(weights)).sum()
        return log_loss + ridge / 2 * np.square(weights - prior).sum()

    weights = prior
    for _ in range(_MAX_STEPS):
        probs = probability(log_odds(weights))
        gradient = (probs - labels).astype(design.dtype) @ design + ridge * (
            weights - prior
        )
        scaled = design * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(scaled.T @ scaled + ridge * np.eye(len(prior)), gradient)
        while np.abs(step).max() >= _CONVERGENCE_TOLERANCE and loss(
            weights - step
        ) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            break
    return weights


def _select_feature_ids(
    features: Features, labels: np.ndarray, max_features: int
) -> np.ndarray:
    """Return sorted ids of the top significant features by G-test, among those in multiple rows."""
    ids, counts = np.unique(features.ids, return_counts=True)
    ids, counts = ids[counts > 1], counts[counts > 1]
    positive_ids = np.sort(features.ids[labels.astype(bool)[features.rows]])
    positive_counts = positive_ids.searchsorted(
        ids, "right"
    ) - positive_ids.searchsorted(ids)
    n_rows, n_positives = len(labels), labels.sum()
    loglik_present = _log_likelihood(positive_counts, counts)
    loglik_absent = _log_likelihood(n_positives - positive_counts, n_rows - counts)
    g_statistic = 2 * (
        loglik_present + loglik_absent - _log_likelihood(n_positives, n_rows)
    )
    top_indices = np.argsort(-g_statistic, kind="stable")[:max_features]
    return np.sort(ids[top_indices[g_statistic[top_indices] >= _G_TEST_THRESHOLD]])


def _log_likelihood(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
    """Return the Bernoulli log-likelihood at the observed rate, ``successes / trials``."""
    return sum(
        k * np.log(np.maximum(k, 1) / np.maximum(trials, 1))
        for k in (successes, trials - successes)
    )
