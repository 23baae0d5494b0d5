"""Word shingle sets as sorted 64-bit hashes, with MinHash signatures and intersection sizes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from riskpanel.llm.batches import lengths_to_offsets, splitmix64, segment_ids
from riskpanel.llm.words import split_words

_WORD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 1 << 16
_CELLS_AT_ONCE = 1 << 22


def build_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct lowercased ``size``-word shingle hashes, and per-text offsets.

    A text with fewer than ``size`` words yields one shingle, and a text without words yields none.
    """
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that its shingles do not include words from the next text.
    padded = np.insert(
        words.hashes()[words.codes], np.repeat(words.bounds[1:], size - 1), 0
    )
    hashes = padded.copy()
    for shift in range(1, size):
        hashes *= _WORD_HASH_MULTIPLIER
        hashes[:-shift] += padded[shift:]
    hashes = splitmix64(hashes)

    starts = words.bounds[:-1] + (size - 1) * np.arange(len(word_counts))
    lengths = np.where(word_counts > 0, np.maximum(word_counts - size + 1, 1), 0)
    sorted_hashes = [
        np.sort(hashes[start : start + length])
        for start, length in zip(starts, lengths)
    ]
    hashes, offsets = np.concatenate([hashes[:0], *sorted_hashes]), lengths_to_offsets(
        lengths
    )
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[offsets[:-1][lengths > 0]] = True
    return hashes[is_first], lengths_to_offsets(is_first)[offsets]


def minhash_signatures(
    hashes: np.ndarray, bounds: np.ndarray, count: int, seed: int
) -> np.ndarray:
    """Return each set's 16-bit MinHash values under ``count`` random permutations."""
    multipliers = (
        np.random.default_rng(seed).integers(1 << 32, size=count, dtype=np.uint32) | 1
    )
    signatures = np.zeros((count, len(bounds) - 1), np.uint32)
    non_empty = np.flatnonzero(np.diff(bounds))
    batch_starts = np.searchsorted(
        bounds[non_empty], np.arange(0, len(hashes), _SHINGLES_PER_BATCH)
    )
    for low, high in pairwise(np.unique([*batch_starts, len(non_empty)])):
        set_ids = non_empty[low:high]
        starts = bounds[set_ids] - bounds[set_ids[0]]
        elements = hashes[bounds[set_ids[0]] : bounds[set_ids[-1] + 1]].astype(
            np.uint32
        )
        signatures[:, set_ids] = [
            np.minimum.reduceat(elements * multiplier, starts)
            for multiplier in multipliers
        ]
    return np.ascontiguousarray(signatures.T.astype("<u2"))


def intersection_sizes(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise set intersection sizes. The diagonal is not meaningful."""
    num_sets = len(bounds) - 1
    order = np.argsort(elements)
    is_duplicate = np.diff(elements[order]) == 0
    equals_previous = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    is_shared = equals_previous | equals_next
    set_ids = segment_ids(bounds)[order[is_shared]]
    columns = np.cumsum(~equals_previous[is_shared]) - 1

    sizes = np.zeros((num_sets, num_sets), np.int64)
    batch_size = max(1, _CELLS_AT_ONCE // num_sets)
    num_columns = int(columns.max(initial=-1)) + 1
    for start in range(0, num_columns, batch_size):
        low, high = np.searchsorted(columns, [start, start + batch_size])
        membership = np.zeros(
            (num_sets, min(batch_size, num_columns - start)), np.float32
        )
        membership[set_ids[low:high], columns[low:high] - start] = 1
        sizes += (membership @ membership.T).astype(np.int64)
    return sizes
