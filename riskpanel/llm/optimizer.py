"""Adam optimizer for the two small networks that are trained in memory on bounded samples."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np


def minimize(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
    decay: float = 0.0,
) -> None:
    """Update the weights in place using Adam with decoupled weight decay (AdamW).

    The learning rate decays linearly to zero over the second half of the steps.
    """
    moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
    for step in range(1, steps + 1):
        step_size = rate * min(1.0, 2 * (1 - (step - 1) / steps))
        for weight, gradient, (exp_avg, exp_avg_sq) in zip(
            weights, gradient_fn(), moments
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            denominator = np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8
            weight -= step_size * (
                exp_avg / (1 - 0.9**step) / denominator + decay * weight
            )
