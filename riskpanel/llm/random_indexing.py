"""Word vectors by random indexing (Kanerva; Sahlgren), pooled per document.

Every word has a sparse random index vector, and its context vector is the sum of the index
vectors of its neighbours across the corpus. The same is done for each word's *shape* (form): its
length, first-byte class and suffix. Shapes give rare and unseen words a useful vector too. Words
and shapes are hashed to a fixed number of slots, so the table size is independent of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskpanel.llm.batches import (
    splitmix64,
    get_string_buffers,
    iter_text_blocks,
    iter_text_slices,
    select_texts,
)
from riskpanel.llm.sparse_counts import (
    SHARD_SCHEMA,
    sum_shards,
    to_shard_batch,
    unpack_counts,
)
from riskpanel.llm.words import split_words

_BLOCK_BYTES = 4 << 20
_SHARD_CELLS = 1 << 12
_WORDS_AT_ONCE = 2048
_MAX_WORD_SHAPE_LENGTH = 12
# Bin edges that separate ASCII punctuation, digits, uppercase, lowercase and non-ASCII bytes.
_BYTE_CLASS_BOUNDARIES = (0x30, 0x3A, 0x41, 0x5B, 0x61, 0x7B, 0x80)


@dataclass(frozen=True)
class RandomIndex:
    """Random indexing with ``width`` dimensions and ``marks`` signed entries per index vector."""

    word_slots: int = 1 << 15
    form_slots: int = 1 << 13
    width: int = 48
    marks: int = 4
    seed: int = 0

    @property
    def slots(self) -> int:
        """The number of rows in the embedding table."""
        return self.word_slots + self.form_slots

    @property
    def features(self) -> int:
        """The number of feature columns returned by :meth:`pool`."""
        return 4 * self.width + 1

    def _marks(self) -> list[tuple[np.ndarray, int]]:
        """Return one (component per slot, sign) pair for each sparse index vector entry."""
        rng = np.random.default_rng(self.seed)
        components = rng.integers(
            self.width, size=(self.marks, self.slots), dtype=np.int32
        )
        return [(component, (-1) ** i) for i, component in enumerate(components)]

    def _slots_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word slot and shape slot of every word, and the per-text word offsets."""
        words = split_words(texts, lower=False)
        data, offsets = get_string_buffers(words.distinct)
        first_byte_class = np.digitize(data[offsets[:-1]], _BYTE_CLASS_BOUNDARIES)
        length_bucket = np.minimum(np.diff(offsets), _MAX_WORD_SHAPE_LENGTH) // 2
        word_shape = (
            words.endings(1 << 20).astype(np.int64) << 8
            | first_byte_class << 4
            | length_bucket
        ).astype("u8")
        slots = [
            words.hashes() % self.word_slots,
            self.word_slots + splitmix64(word_shape) % self.form_slots,
        ]
        return (
            np.column_stack(slots).astype(np.int32).take(words.codes, axis=0),
            words.bounds,
        )

    def _sum_contexts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(self.slots * self.width, np.int64)
        index_entries = self._marks()
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            slots, offsets = self._slots_of(block["text"])
            has_previous = np.ones(len(slots) + 1, bool)
            has_previous[offsets] = False
            positions = np.flatnonzero(has_previous)
            left = slots.take(positions - 1, axis=0).ravel()
            right = slots.take(positions, axis=0).ravel()
            for target, neighbour in ((left, right), (right, left)):
                for component, sign in index_entries:
                    np.add.at(totals, target * self.width + component[neighbour], sign)
        cells = np.flatnonzero(totals)
        yield to_shard_batch(cells, totals[cells], _SHARD_CELLS)

    def learn_vectors(self, docs: DataFrame) -> np.ndarray:
        """Return each slot's L2-normalized context vector over all texts, plus its index vector."""
        partial_sums = select_texts(docs).mapInArrow(self._sum_contexts, SHARD_SCHEMA)
        totals = np.zeros(self.slots * self.width)
        for shard, packed in sum_shards(partial_sums, _SHARD_CELLS).collect():
            cells, sums = unpack_counts(packed)
            totals[shard * _SHARD_CELLS + cells] = sums
        vectors = totals.reshape(self.slots, self.width)
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
        for component, sign in self._marks():
            vectors[np.arange(self.slots), component] += sign / self.marks
        return vectors.astype(np.float32)

    def pool(self, vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
        """Return each text's mean vector, RMS difference between adjacent words, and log length.

        Differences treat the text as zero-padded at both ends, which distinguishes a single word
        from a repeated one. The last column is 0 only for a text without words.
        """
        feature_batches = [np.empty((0, self.features))]
        for batch in iter_text_slices(texts, _BLOCK_BYTES):
            slots, offsets = self._slots_of(batch)
            sums, squared_diffs = np.zeros((2, len(batch), 2 * self.width))
            for text_idx, (start, stop) in enumerate(pairwise(offsets.tolist())):
                if start < stop:
                    squared_diffs[text_idx] = (
                        np.square(vectors[slots[[start, stop - 1]]]).sum(axis=0).ravel()
                    )
                for chunk_start in range(start, stop, _WORDS_AT_ONCE):
                    chunk = slots[
                        chunk_start : min(chunk_start + _WORDS_AT_ONCE + 1, stop)
                    ]
                    chunk = vectors.take(chunk, axis=0).reshape(len(chunk), -1)
                    diffs = chunk[1:] - chunk[:-1]
                    sums[text_idx] += chunk[:_WORDS_AT_ONCE].sum(axis=0)
                    squared_diffs[text_idx] += np.einsum("ij,ij->j", diffs, diffs)
            word_counts = np.diff(offsets)[:, None]
            rms_diffs = np.sqrt(squared_diffs / (word_counts + 1))
            feature_batches.append(
                np.hstack(
                    [
                        sums / np.maximum(word_counts, 1),
                        rms_diffs,
                        np.log1p(word_counts),
                    ]
                )
            )
        return np.vstack(feature_batches).astype(np.float32)
