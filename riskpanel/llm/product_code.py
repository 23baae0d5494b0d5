"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A randomly rotated vector is split into two halves, each with a list of random unit codewords.
Every pair of codewords is a filter direction, so two lists of n codewords give n squared filters.
A vector passes a filter when their inner product reaches a threshold, the cap height. List decoding
finds those filters from the 2n inner products of the halves, without enumerating the rest.

Filters that share a codeword are correlated. Several small independent codes therefore reach a
given recall with far fewer filters per vector than one large code.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from riskpanel.llm.batches import lengths_to_offsets, segment_ids, segment_positions

# Shorter vectors are padded to this width so that random codewords point in distinct directions.
_MIN_WIDTH = 32
_NUM_CODES = 24
_SCORES_PER_BATCH = 1 << 20
# Calibration draws enough trial pairs that the target recall allows this many misses.
_TRIAL_MISSES = 30
_THRESHOLD_DECAY = 0.98
# For a vector far from all filters, the threshold drops to this fraction of its best inner product.
_MIN_FRACTION_OF_BEST = 0.9


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero vectors along the last axis, avoiding overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


@dataclass(frozen=True)
class ProductCode:
    """A set of random product codes and their filter threshold, ``height``.

    ``words`` holds the codewords, rotated back into the input space and indexed by
    (input component, half, code, codeword).
    """

    words: np.ndarray
    height: float

    @property
    def width(self) -> int:
        """The dimension that input vectors are padded to."""
        return len(self.words)

    def half_scores(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return inner products with all codewords, indexed by (half, vector, code, codeword)."""
        return np.stack(
            [np.tensordot(unit_vectors, self.words[:, half], 1) for half in range(2)]
        )

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted ids of the filters each vector passes, and the per-vector offsets."""
        *_, num_codes, num_codewords = self.words.shape
        batch_size = max(1, _SCORES_PER_BATCH // (num_codes * num_codewords))
        filter_ids = [np.empty(0, np.int64)]
        counts = [np.empty(0, np.int64)]
        for start in range(0, len(unit_vectors), batch_size):
            # Each row holds the scores of one (vector, code) pair.
            first, second = self.half_scores(
                unit_vectors[start : start + batch_size]
            ).reshape(2, -1, num_codewords)
            best_first = first.max(axis=1)
            best_second = second.max(axis=1)
            best_scores = (best_first + best_second).reshape(-1, num_codes).max(axis=1)
            thresholds = np.minimum(
                self.height, _MIN_FRACTION_OF_BEST * best_scores
            ).repeat(num_codes)
            # Prune codewords that miss the threshold even with the other half's best codeword.
            rows, i = np.nonzero(first >= (thresholds - best_second)[:, None])
            is_candidate = second >= (thresholds - best_first)[:, None]
            candidates = np.nonzero(is_candidate)[1]
            candidate_offsets = lengths_to_offsets(is_candidate.sum(axis=1))
            pair_offsets = lengths_to_offsets(np.diff(candidate_offsets)[rows])
            rows = rows[segment_ids(pair_offsets)]
            i = i[segment_ids(pair_offsets)]
            j = candidates[candidate_offsets[rows] + segment_positions(pair_offsets)]
            passes = first[rows, i] + second[rows, j] >= thresholds[rows]
            vector_indices, code_indices = np.divmod(rows[passes], num_codes)
            filter_ids.append(
                (code_indices * num_codewords + i[passes]) * num_codewords + j[passes]
            )
            counts.append(np.bincount(vector_indices, minlength=len(best_scores)))
        return np.concatenate(filter_ids), lengths_to_offsets(np.concatenate(counts))

    def meet(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of unit vectors collides, i.e. passes a common filter."""
        num_filters = self.words.shape[2] * self.words.shape[3] ** 2
        collision_keys = [
            segment_ids(offsets).astype(np.int64) * num_filters + filter_ids
            for filter_ids, offsets in map(self.decode, (left, right))
        ]
        common_keys = np.intersect1d(*collision_keys, assume_unique=True)
        return np.bincount(common_keys // num_filters, minlength=len(left)) > 0


def build_product_code(
    width: int, filters: int, cosine: float, recall: float, seed: int
) -> ProductCode:
    """Build a code with about ``filters`` filters, calibrated to reach ``recall`` at ``cosine``.

    The threshold is lowered until enough random trial pairs collide. The code is randomly rotated,
    so every pair at that angle has the same collision probability and no training data is needed.
    Closer pairs are more likely to collide.
    """
    rng = np.random.default_rng(seed)
    half_width = (max(width, _MIN_WIDTH) + 1) // 2
    num_codewords = max(8, round((filters / _NUM_CODES) ** 0.5))
    rotations = np.linalg.qr(
        rng.standard_normal((_NUM_CODES, 2 * half_width, 2 * half_width))
    )[0]
    codewords = normalize_rows(
        rng.standard_normal((_NUM_CODES, 2, num_codewords, half_width))
    ) / np.sqrt(2)
    codewords = (
        (codewords @ rotations.reshape(_NUM_CODES, 2, half_width, -1))
        .transpose(3, 1, 0, 2)
        .copy()
    )

    num_trials = round(_TRIAL_MISSES / (1 - recall))
    left, orthogonal = normalize_rows(
        rng.standard_normal((2, num_trials, 2 * half_width))
    )
    orthogonal = normalize_rows(
        orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
    )
    right = cosine * left + np.sqrt(1 - cosine**2) * orthogonal

    code = ProductCode(codewords, height=1)
    code = replace(
        code, height=code.half_scores(left[:100]).max(axis=3).sum(axis=0).max(1).mean()
    )
    while (missed := ~code.meet(left, right)).sum() > _TRIAL_MISSES:
        left, right = left[missed], right[missed]
        code = replace(code, height=code.height * _THRESHOLD_DECAY)
    return code
