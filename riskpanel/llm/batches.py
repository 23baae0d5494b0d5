"""Arrow and NumPy helpers for tasks that stream through a partition in bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 256
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def clean_text(column: str = "text") -> Column:
    """Normalize text for all operators: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias("text")


def select_texts(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and the full cleaned text for transfer to Python workers.

    Caps the session's Arrow batch size at a few megabytes unless a limit is already set. By default
    a batch holds 10,000 texts, and both the JVM and Python keep several copies of each batch.
    """
    conf = docs.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, "4m")
    return docs.select(*columns, clean_text())


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks, each ending once its cumulative ``text`` size reaches ``max_bytes``.

    Arrow's allocator retains freed memory and Python workers outlive their tasks, so unused
    memory is released after each block.
    """
    buffered = []
    remaining_bytes = max_bytes
    pool = pa.default_memory_pool()
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        start, consumed_bytes = 0, 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(cumulative_bytes, consumed_bytes + remaining_bytes))
                + 1,
                len(batch),
            )
            buffered.append(batch.slice(start, stop - start))
            remaining_bytes -= cumulative_bytes[stop - 1] - consumed_bytes
            start = stop
            consumed_bytes = cumulative_bytes[stop - 1]
            if remaining_bytes <= 0:
                yield _concat_batches(buffered)
                buffered, remaining_bytes = [], max_bytes
                pool.release_unused()
    if buffered:
        yield _concat_batches(buffered)
        pool.release_unused()


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of a text array, each about ``max_bytes`` in size."""
    for block in iter_text_blocks([pa.record_batch({"text": texts})], max_bytes):
        yield block["text"]


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group of consecutive rows with equal keys.

    Keys must be non-null integers. Groups are buffered in memory, so callers must bound their size.
    """
    buffered, current_key = [], None
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            key = key_values[start].tolist()
            if buffered and key != current_key:
                yield _concat_batches(buffered)
                buffered = []
            current_key = key
            buffered.append(batch.slice(start, stop - start))
    if buffered:
        yield _concat_batches(buffered)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to offsets: the start of each segment, then the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of an array of non-null strings."""
    strings = strings.cast(pa.binary())
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int32)
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with the raw bytes of each segment of ``values``."""
    byte_offsets = pa.array(offsets.astype(np.int64) * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def flatten_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of an array of non-null lists."""
    offsets = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(), offsets - offsets[0]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
