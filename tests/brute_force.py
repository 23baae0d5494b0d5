"""Brute-force reference implementations of the evaluation metrics, for small inputs."""

import numpy as np


def roc_auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    negatives = np.sort(scores[labels == 0])
    positives = scores[labels == 1]
    doubled_u_statistic = sum(
        negatives.searchsorted(positives, side).sum() for side in ("left", "right")
    )
    return doubled_u_statistic / 2 / (len(negatives) * labels.sum())


def compute_all_metrics(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    sorted_positives = np.sort(-scores[labels == 1])
    sorted_scores = np.sort(-scores)
    clipped = scores.clip(1e-7, 1 - 1e-7)
    return {
        "roc_auc": roc_auc(labels, scores),
        "average_precision": np.mean(
            sorted_positives.searchsorted(sorted_positives, "right")
            / sorted_scores.searchsorted(sorted_positives, "right")
        ),
        "log_loss": -np.mean(np.log(np.where(labels == 1, clipped, 1 - clipped))),
        "brier_score": np.mean((labels - scores) ** 2),
    }
