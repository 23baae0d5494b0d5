"""Quantize unit vectors to four bits per component to cheaply prune pairs within a bucket.

Each sketch also stores its angular quantization error. By the triangle inequality, the angle
between two vectors is at least the angle between their sketches minus both errors, so the
prefilter never drops a matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from riskpanel.llm.batches import (
    to_binary_array,
    get_string_buffers,
    iter_sorted_groups,
)
from riskpanel.llm.components import find_local_roots
from riskpanel.llm.product_code import normalize_rows

# The 16 levels are symmetric around zero and exclude it, so no sketch is the zero vector.
_QUANTIZATION_MIDPOINT = 7.5
_ANGLE_STEP = np.pi / 2 / 254
_GROUPS_PER_BATCH = 2_000


def _random_rotate(unit_vectors: np.ndarray) -> np.ndarray:
    """Spread out outlier components with random signs and a Hartley transform, preserving angles."""
    signs = np.random.default_rng(0).choice([-1, 1], unit_vectors.shape[1])
    spectrum = np.fft.fft(unit_vectors * signs, norm="ortho")
    return spectrum.real - spectrum.imag


def sketch_vectors(unit_vectors: np.ndarray) -> pa.Array:
    """Pack unit vectors of even dimension as two components per byte, plus a final error byte."""
    unit_vectors = _random_rotate(unit_vectors)
    scaled = unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True)
    levels = np.rint(_QUANTIZATION_MIDPOINT * (scaled + 1)).astype(np.uint8)
    error = np.arccos(
        np.minimum(
            (unit_vectors * normalize_rows(levels - _QUANTIZATION_MIDPOINT)).sum(
                axis=1
            ),
            1,
        )
    )
    # The extra half step is an ample safety margin for floating-point rounding error.
    error_steps = np.ceil(error / _ANGLE_STEP + 0.5).astype(np.uint8)
    packed = np.column_stack([levels[:, ::2] << 4 | levels[:, 1::2], error_steps])
    return to_binary_array(packed.ravel(), np.arange(len(packed) + 1) * packed.shape[1])


def find_candidate_pairs(
    sketches: pa.Array, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of pairs whose cosine similarity could be at least ``min_cosine``."""
    packed = get_string_buffers(sketches)[0].reshape(len(sketches), -1)
    levels = packed[:, :-1]
    errors = packed[:, -1] * _ANGLE_STEP
    unit_vectors = normalize_rows(
        np.hstack([levels >> 4, levels & 15]) - _QUANTIZATION_MIDPOINT
    )
    similarities = unit_vectors @ unit_vectors.T
    max_angle = np.arccos(min_cosine)
    left, right = np.nonzero(
        similarities >= np.cos(min(max_angle + 2 * errors.max(), np.pi))
    )
    angle_lower_bound = (
        np.arccos(similarities[left, right].clip(-1, 1)) - errors[left] - errors[right]
    )
    is_candidate = (left < right) & (angle_lower_bound <= max_angle)
    return left[is_candidate], right[is_candidate]


def _find_candidate_groups(
    bucket: pa.RecordBatch, min_cosine: float
) -> list[np.ndarray]:
    left, right = find_candidate_pairs(bucket["sketch"], min_cosine)
    if not len(left):
        return []
    members = bucket["member"].to_numpy()
    roots = find_local_roots(len(bucket), left, right)
    return [members[roots == root] for root in np.unique(roots[left])]


def prefilter_buckets(postings: DataFrame, min_cosine: float) -> DataFrame:
    """Filter rows of ``bucket``, ``member`` and ``sketch`` to candidates for exact comparison.

    Bucket sizes must be bounded. Near-duplicates collide in many buckets, so identical candidate
    groups are deduplicated, keeping the lowest bucket ID. Every matching pair is therefore retained
    in the first bucket that contains it.
    """

    def prefilter_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buckets = iter_sorted_groups(batches, "bucket")
        groups = (
            (bucket["bucket"][0].as_py(), members)
            for bucket in buckets
            for members in _find_candidate_groups(bucket, min_cosine)
        )
        while group_batch := list(islice(groups, _GROUPS_PER_BATCH)):
            yield pa.record_batch(
                list(map(pa.array, zip(*group_batch))), ["bucket", "members"]
            )

    sorted_postings = postings.repartition("bucket").sortWithinPartitions(
        "bucket", "member"
    )
    groups = sorted_postings.mapInArrow(
        prefilter_partition, "bucket bigint, members array<bigint>"
    )
    distinct_groups = groups.groupBy("members").agg(F.min("bucket").alias("bucket"))
    return distinct_groups.select("bucket", explode("members").alias("member"))
