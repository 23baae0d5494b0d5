"""A two-layer classifier calibrated with temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from riskpanel.llm.optimizer import minimize

_BATCH_ROWS = 128
_NUM_FOLDS = 4
_TEMPERATURES = np.geomspace(0.2, 20, 201)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class CalibratedNetwork:
    """An MLP with standardised inputs, a ReLU hidden layer and a logit divided by ``temperature``."""

    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit for each row."""
        w_hidden, b_hidden, w_out, b_out = self.weights
        hidden = np.maximum(
            (features - self.centre) / self.scale @ w_hidden + b_hidden, 0
        )
        return hidden @ w_out + b_out

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(features) / self.temperature)


def _fit_uncalibrated(
    features: np.ndarray, labels: np.ndarray, hidden_units: int, steps: int, seed: int
) -> CalibratedNetwork:
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    w_hidden = (
        rng.standard_normal((num_features, hidden_units)) / np.sqrt(num_features) / 2
    )
    b_hidden = np.zeros(hidden_units)
    w_out = np.zeros(hidden_units)
    b_out = np.zeros(1)
    weights = (w_hidden, b_hidden, w_out, b_out)
    if not len(labels):
        return CalibratedNetwork(np.zeros(num_features), np.ones(num_features), weights)
    mean = features.mean(axis=0, dtype=float)
    std = features.std(axis=0, dtype=float) + 1e-3
    inputs = (features - mean) / std

    def compute_gradients() -> tuple[np.ndarray, ...]:
        batch_idx = rng.integers(len(labels), size=_BATCH_ROWS)
        hidden = np.maximum(inputs[batch_idx] @ w_hidden + b_hidden, 0)
        d_logits = (_sigmoid(hidden @ w_out + b_out) - labels[batch_idx]) / _BATCH_ROWS
        d_hidden = np.outer(d_logits, w_out) * (hidden > 0)
        return (
            inputs[batch_idx].T @ d_hidden,
            d_hidden.sum(axis=0),
            d_logits @ hidden,
            d_logits.sum(keepdims=True),
        )

    minimize(weights, compute_gradients, steps, rate=0.02, decay=0.1)
    return CalibratedNetwork(mean, std, weights)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises log loss.

    Labels are smoothed as in Platt scaling to avoid overconfidence on perfectly separable data.
    """
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = labels * (positives + 1) / (positives + 2) + (1 - labels) / (
        negatives + 2
    )
    losses = [
        (np.logaddexp(0, logits / t) - targets * logits / t).sum()
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    hidden_units: int = 32,
    steps: int = 600,
    seed: int = 0,
) -> CalibratedNetwork:
    """Fit the network on all rows and calibrate its temperature on out-of-fold logits.

    Labels must be between 0 and 1. With no training rows, every predicted probability is 0.5.
    """
    folds = np.arange(len(labels)) % _NUM_FOLDS
    oof_logits = np.zeros(len(labels))
    for fold in np.unique(folds):
        is_holdout = folds == fold
        network = _fit_uncalibrated(
            features[~is_holdout], labels[~is_holdout], hidden_units, steps, seed
        )
        oof_logits[is_holdout] = network.logits(features[is_holdout])
    network = _fit_uncalibrated(features, labels, hidden_units, steps, seed)
    return replace(network, temperature=fit_temperature(oof_logits, labels))
