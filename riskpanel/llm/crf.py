"""A linear-chain conditional random field. Tag 0 is the outside (O) tag.

Scores have shape (position, tag, sequence), and ``transitions[a, b]`` is the score of a
transition from tag a to tag b.
"""

from __future__ import annotations

import numpy as np


def _exp_scores(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - scores.max(axis=1, keepdims=True), dtype=float)


def _one_hot(tags: np.ndarray, count: int) -> np.ndarray:
    return (tags[:, None] == np.arange(count)[:, None]).astype(float)


def crf_loss_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the negative log-likelihood gradients using the forward-backward algorithm."""
    exp_transitions = np.exp(transitions.astype(float))
    potentials = _exp_scores(scores)
    forward = np.empty_like(potentials)
    backward = np.ones_like(potentials)
    forward[0] = potentials[0] / potentials[0].sum(axis=0)
    for t in range(1, len(potentials)):
        incoming = exp_transitions.T @ forward[t - 1]
        potentials[t] /= (incoming * potentials[t]).sum(axis=0)
        forward[t] = incoming * potentials[t]
    for t in range(len(potentials) - 1, 0, -1):
        backward[t - 1] = exp_transitions @ (potentials[t] * backward[t])

    targets = _one_hot(tags, len(exp_transitions))
    expected = exp_transitions * np.tensordot(
        forward[:-1], (potentials * backward)[1:], ([0, 2], [0, 2])
    )
    observed = np.tensordot(targets[:-1], targets[1:], ([0, 2], [0, 2]))
    return (forward * backward - targets).astype(scores.dtype), expected - observed


def softmax_loss_gradients(scores: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Compute the negative log-likelihood gradient, treating positions as independent."""
    potentials = _exp_scores(scores)
    return potentials / potentials.sum(axis=1, keepdims=True) - _one_hot(
        tags, scores.shape[1]
    )


def max_inside_gains(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return an upper bound on each position's score gain from an inside tag over the outside tag."""
    transition_gains = transitions[:, 1:].max(axis=0) - transitions[0, 0]
    return (scores[:, 1:] + transition_gains[:, None]).max(axis=1) - scores[:, 0]


def find_candidate_positions(gains: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the positions in a sequence where the best path may be inside a span.

    A run of inside tags with a negative net gain scores worse than tagging it as outside. A
    position can therefore be pruned if even the best run covering it has a negative net gain.
    """
    prefix_sums = np.append(0, np.cumsum(gains, dtype=float))
    best_run_gain = np.maximum.accumulate(prefix_sums[:0:-1])[
        ::-1
    ] - np.minimum.accumulate(prefix_sums[:-1])
    return np.flatnonzero(best_run_gain >= transitions[0, 0] - transitions[1:, 0].max())


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Viterbi-decode segments of (position, tag) scores, assuming outside tags around each one."""
    starts, lengths = offsets[:-1], np.diff(offsets)
    path_scores = np.tile(transitions[0].astype(float), (len(starts), 1))
    backpointers = np.zeros(scores.shape, np.int8)
    for step in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths > step)
        candidates = (path_scores[active] + scores[starts[active] + step])[
            :, :, None
        ] + transitions
        backpointers[starts[active] + step], path_scores[active] = candidates.argmax(
            axis=1
        ), candidates.max(axis=1)

    tags = np.empty(len(scores), np.int8)
    next_tags = np.zeros(len(starts), np.int8)
    for step in reversed(range(lengths.max(initial=0))):
        active = np.flatnonzero(lengths > step)
        next_tags[active] = backpointers[starts[active] + step, next_tags[active]]
        tags[starts[active] + step] = next_tags[active]
    return tags
