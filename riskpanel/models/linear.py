"""The logistic regression baseline, fitted by Newton's method on sums aggregated in Spark.

Many features are nearly collinear, so L-BFGS would need hundreds of passes and therefore a cached
dense copy of the data per model. Newton's method needs about six, which read the stored rows
directly. All targets share each pass, and each task emits only fixed-size partial sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskpanel.checks import require
from riskpanel.functions.frames import aggregate
from riskpanel.models.data import IS_TRAIN, TrainingData
from riskpanel.models.layers import logistic
from riskpanel.models.preprocessing import to_feature_matrix, feature_array
from riskpanel.models.stored import Network
from riskpanel.operators.targets import LABELS

_MAX_PASSES = 1000
_MIN_RELATIVE_GAIN = 1e-8


@dataclass
class _FitState:
    """Optimiser state for one target. The last element of ``coefficients`` is the intercept."""

    label: str
    class_weights: tuple[float, float]
    coefficients: np.ndarray
    step: np.ndarray | float = 0.0
    loss: float = math.inf
    settled: bool = False

    def sums(self, x: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return a batch's weighted log loss, gradient and Hessian as one flat array."""
        logits = x @ self.coefficients
        weight = np.take(self.class_weights, labels)
        probability = logistic(logits)
        scaled = x * np.sqrt(weight * probability * (1 - probability))[:, None]
        loss = weight @ (np.logaddexp(0, logits) - labels * logits)
        return np.concatenate(
            [loss, weight * (probability - labels) @ x, scaled.T @ scaled], axis=None
        )

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step, or backtrack by half of the last step if it increased the loss."""
        num_params = len(self.coefficients)
        penalty = np.append(np.ones(num_params - 1), 0)
        loss = sums[0] + penalty @ self.coefficients**2 / 2
        if loss > self.loss:
            self.step = self.step / 2
            self.coefficients = self.coefficients + self.step
            return
        gradient = sums[1 : num_params + 1] + penalty * self.coefficients
        hessian = sums[num_params + 1 :].reshape(num_params, num_params) + np.diag(
            penalty
        )
        self.loss, self.step = loss, np.linalg.solve(hessian, gradient)
        self.coefficients = self.coefficients - self.step
        self.settled = gradient @ self.step / 2 <= _MIN_RELATIVE_GAIN * loss


def _aggregate_training_sums(
    data: TrainingData, fits: Sequence[_FitState]
) -> np.ndarray:
    """Sum the loss, gradient and Hessian over the training set, returning one row per fit."""
    preprocessing = data.inputs

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1)
        for batch in batches:
            features = preprocessing.apply(
                to_feature_matrix(batch["raw"], len(preprocessing.features))
            )
            x = np.column_stack([features, np.ones(len(features))])
            total = total + np.concatenate(
                [f.sums(x, batch[f.label].to_numpy()) for f in fits]
            )
        yield pa.record_batch({"position": np.arange(len(total)), "total": total})

    raw_features = feature_array(preprocessing.features).alias("raw")
    train_df = data.rows.filter(IS_TRAIN).select(
        raw_features, *(fit.label for fit in fits)
    )
    partial_sums = train_df.mapInArrow(sum_partition, "position bigint, total double")
    totals = (
        aggregate(partial_sums, ["position"], {"total": "sum(total)"})
        .toArrow()
        .sort_by("position")
    )
    sums = totals["total"].to_numpy().reshape(len(fits), -1)
    require(np.isfinite(sums).all(), "the training rows have infinite features")
    return sums


def fit_logistic(data: TrainingData, targets: Sequence[str]) -> dict[str, Network]:
    """Fit an L2-regularised logistic regression for each target.

    The objective is the summed weighted log loss plus half the sum of squared coefficients.
    Each model is returned as a single-layer network, so it is stored and scored like any other.
    """
    initial = np.zeros(len(data.inputs.features) + 1)
    fits = {
        target: _FitState(LABELS[target], data.class_weights(target), initial)
        for target in targets
    }
    for _ in range(_MAX_PASSES):
        if not (active := [fit for fit in fits.values() if not fit.settled]):
            break
        for fit, sums in zip(active, _aggregate_training_sums(data, active)):
            fit.advance(sums)
    return {
        target: Network(
            data.inputs, [(fit.coefficients[:-1, None], fit.coefficients[-1:])]
        )
        for target, fit in fits.items()
    }
