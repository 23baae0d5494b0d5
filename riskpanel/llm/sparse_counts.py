"""Aggregate a large fixed-shape count table that each task populates sparsely.

Each task emits one compressed value per shard of the table instead of one row per cell. Shards are
summed with a two-level tree aggregation, which bounds the shuffle data any one task reads.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SHARD_SCHEMA = "shard bigint, team bigint, packed binary"
_TASKS_PER_MERGE_GROUP = 1024


def _pack_counts(cells: np.ndarray, counts: np.ndarray) -> bytes:
    """Compress sorted, delta-encoded cells and their counts, byte-shuffled as most bytes are 0."""
    values = np.concatenate([np.diff(cells, prepend=0), counts]).astype("<i8")
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack_counts(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decode a shard into sorted cell indices, relative to the shard start, and their counts."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    deltas, counts = np.stack(byte_planes, axis=1).view("<i8").reshape(2, -1)
    return np.cumsum(deltas), counts


def to_shard_batch(
    cells: np.ndarray, counts: np.ndarray, shard_cells: int
) -> pa.RecordBatch:
    """Pack a task's counts into one row per shard, given sorted, distinct global cell indices."""
    shards = np.arange(
        cells[-1] // shard_cells + 1 if len(cells) else 0, dtype=np.int64
    )
    offsets = [*np.searchsorted(cells, shards * shard_cells), len(cells)]
    packed = [
        _pack_counts(cells[start:stop] - shard * shard_cells, counts[start:stop])
        for shard, (start, stop) in zip(shards, pairwise(offsets))
    ]
    merge_groups = np.full(
        len(shards), TaskContext.get().partitionId() // _TASKS_PER_MERGE_GROUP
    )
    return pa.record_batch(
        {"shard": shards, "team": merge_groups, "packed": pa.array(packed, "binary")}
    )


def _sum_sorted_shards(
    batches: Iterator[pa.RecordBatch], shard_cells: int
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for (shard, merge_group), partial_sums in groupby(
        rows, lambda row: (row["shard"], row["team"])
    ):
        totals = np.zeros(shard_cells, np.int64)
        for partial_sum in partial_sums:
            cells, counts = unpack_counts(partial_sum["packed"])
            totals[cells] += counts
        cells = np.flatnonzero(totals)
        packed = _pack_counts(cells, totals[cells])
        yield pa.record_batch(
            {"shard": [shard], "team": [merge_group], "packed": [packed]}
        )


def sum_shards(shards: DataFrame, shard_cells: int) -> DataFrame:
    """Sum the partial counts from :func:`to_shard_batch` into one row per shard."""

    def sum_by_merge_group(df: DataFrame) -> DataFrame:
        sorted_df = df.repartition("shard", "team").sortWithinPartitions(
            "shard", "team"
        )
        return sorted_df.mapInArrow(
            partial(_sum_sorted_shards, shard_cells=shard_cells), SHARD_SCHEMA
        )

    return sum_by_merge_group(
        sum_by_merge_group(shards).withColumn("team", lit(0).cast("bigint"))
    ).drop("team")
