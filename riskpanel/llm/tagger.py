"""A character-level BiLSTM-CRF span tagger.

Texts of any length are split into overlapping windows. Each character takes its scores from the
window that gives it the most context, and the CRF decodes the concatenated scores as one sequence,
so a span that crosses a window boundary is neither split nor duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from riskpanel.llm import crf
from riskpanel.llm.batches import lengths_to_offsets
from riskpanel.llm.lstm import BiLstm
from riskpanel.llm.optimizer import minimize

# Encode each character by its first UTF-8 byte. Digits share one symbol, non-ASCII another.
_BYTE_TO_SYMBOL = bytes(
    ord("0") if 0x30 <= byte <= 0x39 else min(byte, 0x80) for byte in range(256)
)
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_PAD_SYMBOL = b"\n"
_FORBIDDEN_SCORE = -1e4
_WINDOWS_PER_BATCH = 720
_TRAINING_WINDOWS, _TRAINING_LENGTH = 48, 56


class Span(NamedTuple):
    """A labelled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def _encode_symbols(text: str) -> bytes:
    return text.encode().translate(_BYTE_TO_SYMBOL, _UTF8_CONTINUATION_BYTES)


def _build_transition_mask(num_kinds: int) -> np.ndarray:
    """Build the BIO mask: kind k's inside tag 2k + 2 only follows its begin tag 2k + 1 or itself."""
    source, target = np.indices((1 + 2 * num_kinds, 1 + 2 * num_kinds))
    is_inside = (target > 0) & (target % 2 == 0)
    return np.where(
        is_inside & (source != target) & (source != target - 1), _FORBIDDEN_SCORE, 0
    ).astype("f4")


def whole_words(text: str, spans: Sequence[Span]) -> list[Span]:
    """Expand spans, sorted by position, so that none splits a run of ASCII letters and digits.

    Spans that share such a run are merged and take the kind of the first one.
    """

    def splits_word(position: int) -> bool:
        adjacent = text[max(position - 1, 0) : position + 1]
        return len(adjacent) == 2 and adjacent.isascii() and adjacent.isalnum()

    expanded: list[Span] = []
    for kind, start, end in spans:
        if expanded and start < expanded[-1].end:
            kind, start, previous_end = expanded.pop()
            end = max(end, previous_end)
        while splits_word(start):
            start -= 1
        while splits_word(end):
            end += 1
        expanded.append(Span(kind, start, end))
    return expanded


@dataclass(frozen=True)
class SpanTagger:
    """A trained tagger. Each window scores ``core`` characters with ``margin`` context per side.

    The margin equals the training window length, so for any span that fits in a training window,
    every character is scored with the entire span in context.
    """

    kinds: tuple[str, ...]
    network: BiLstm
    transitions: np.ndarray
    core: int = 256
    margin: int = _TRAINING_LENGTH

    def _scores(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the emission scores of every window's core and each text's window offsets."""
        windows = []
        window_counts = [len(text) // self.core + 1 for text in texts]
        length = self.core + 2 * self.margin
        for text, count in zip(texts, window_counts):
            padded = (
                _PAD_SYMBOL * self.margin + _encode_symbols(text) + _PAD_SYMBOL * length
            )
            starts = range(0, count * self.core, self.core)
            windows.extend(padded[start : start + length] for start in starts)
        symbols = np.frombuffer(b"".join(windows), np.uint8).reshape(-1, length)
        batches = np.array_split(symbols, -(-len(symbols) // _WINDOWS_PER_BATCH))
        core_slice = slice(self.margin, self.margin + self.core)
        scores = [self.network.run(batch.T)[0][core_slice] for batch in batches]
        return (
            scores[0] if len(scores) == 1 else np.concatenate(scores, axis=2)
        ), lengths_to_offsets(window_counts)

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's Viterbi-decoded spans, in order and expanded to word boundaries."""
        if not texts:
            return []
        scores, window_offsets = self._scores(texts)
        text_starts = window_offsets * self.core
        gains = crf.max_inside_gains(scores, self.transitions).T.ravel()
        for text, start, stop in zip(texts, text_starts, text_starts[1:]):
            gains[start + len(text) : stop] = _FORBIDDEN_SCORE

        candidates = crf.find_candidate_positions(gains, self.transitions)
        candidates = candidates[gains[candidates] > _FORBIDDEN_SCORE]
        run_offsets = np.append(
            np.flatnonzero(np.diff(candidates, prepend=-2) > 1), len(candidates)
        )
        window, position = np.divmod(candidates, self.core)
        tags = crf.viterbi_decode(
            scores[position, :, window], run_offsets, self.transitions
        )

        begin_indices = np.flatnonzero(tags % 2)
        boundaries = np.append(np.flatnonzero((tags == 0) | (tags % 2 == 1)), len(tags))
        lengths = (
            boundaries[np.searchsorted(boundaries, begin_indices, "right")]
            - begin_indices
        )
        text_indices = (
            np.searchsorted(text_starts, candidates[begin_indices], "right") - 1
        )
        starts = (candidates[begin_indices] - text_starts[text_indices]).tolist()
        spans = [[] for _ in texts]
        for text_index, tag, start, length in zip(
            text_indices, tags[begin_indices], starts, lengths.tolist()
        ):
            spans[text_index].append(Span(self.kinds[tag // 2], start, start + length))
        return list(map(whole_words, texts, spans))


def train_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]],
    kinds: Sequence[str],
    hidden_size: int = 10,
    width: int = 7,
    steps: int = 600,
    seed: int = 0,
) -> SpanTagger:
    """Train a tagger by maximum likelihood on random windows of the labelled example texts.

    A per-character softmax loss is added to the CRF loss. This makes ordinary text score
    confidently as outside, which leaves few candidate positions to decode.
    """
    corpus = _PAD_SYMBOL.join(
        [
            *(_encode_symbols(text) for text, _ in examples),
            _PAD_SYMBOL * _TRAINING_LENGTH,
        ]
    )
    symbols = np.frombuffer(corpus, np.uint8)
    tags = np.zeros(len(corpus), np.int8)
    for offset, (_, spans) in zip(
        lengths_to_offsets([len(text) + 1 for text, _ in examples]), examples
    ):
        for kind, start, end in spans:
            tags[offset + start : offset + end] = 2 * kinds.index(kind) + 2
            tags[offset + start] -= 1

    rng = np.random.default_rng(seed)
    transitions = _build_transition_mask(len(kinds))
    network = BiLstm.initial(
        max(_BYTE_TO_SYMBOL) + 1, width, hidden_size, len(transitions), seed
    )

    # Truncated spans are often ambiguous, so undersample windows that start or end inside a span.
    is_outside = tags == 0
    untruncated_starts = np.flatnonzero(
        is_outside[: 1 - _TRAINING_LENGTH] & is_outside[_TRAINING_LENGTH - 1 :]
    )
    starts = np.append(
        untruncated_starts, np.arange(0, len(tags) - _TRAINING_LENGTH, 16)
    )

    def compute_gradients() -> list[np.ndarray]:
        positions = (
            rng.choice(starts, _TRAINING_WINDOWS) + np.arange(_TRAINING_LENGTH)[:, None]
        )
        trace = []
        scores, inputs = network.run(symbols[positions], trace)
        score_grad, transition_grad = crf.crf_loss_gradients(
            scores, transitions, tags[positions]
        )
        score_grad += crf.softmax_loss_gradients(scores, tags[positions])
        grads = [
            *network.gradients(symbols[positions], inputs, trace, score_grad),
            transition_grad,
        ]
        grad_norm = np.sqrt(sum(np.square(grad, dtype=float).sum() for grad in grads))
        return [grad / max(grad_norm, 1) for grad in grads]

    minimize([*network, transitions], compute_gradients, steps, rate=0.03)
    return SpanTagger(tuple(kinds), network, transitions)
