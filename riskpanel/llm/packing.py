"""Pack tokenized documents into fixed-capacity training sequences.

Each task tokenizes its partition in blocks and bin-packs each block using multiway differencing.
There is no shuffle, so a large source or group of duplicates cannot cause key skew.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32, expr, inline

from riskpanel.checks import require
from riskpanel.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    iter_text_blocks,
    iter_text_slices,
    select_texts,
)
from riskpanel.llm.differencing import pack_windows
from riskpanel.llm.pretokens import SPLIT_PATTERN, encode_in_chunks

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, offset bigint"
)
SEQUENCE_SCHEMA = f"sequence_id bigint, n_tokens bigint, token_ids binary, pieces array<struct<{_PIECE_SCHEMA}>>"

# Large blocks pack tightly, but tokenizing needs about 15x the input size, so it runs on slices.
_BLOCK_BYTES, _SLICE_BYTES = 14 << 20, 3 << 20
# Contains a guaranteed word boundary, so it can never occur inside a chunk.
_CHUNK_SEPARATOR = "\x00a\x01"
# Equivalent to SPLIT_PATTERN, but consumes long whitespace runs in chunks to avoid stack overflow.
_STACK_SAFE_PATTERN = SPLIT_PATTERN.replace(
    r"\s+(?!\S)", r"(?:\s{256}(?=\s\s))*\s+(?!\S)"
)
# While padding exceeds the limit, split every nth piece into fillers, down to 1/64 of a window.
_FILLER_INTERVALS = (8, 4, 2, 1)
_FILLERS_PER_WINDOW = 64


class Piece(NamedTuple):
    """A contiguous range of token ids from one row of a block."""

    row: int
    start: int
    length: int


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Load the token-to-id mapping from a ``tokenizers`` JSON file.

    The tokenizer must be plain byte-level BPE, with token ids in merge order.
    """
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    require(
        "merges" in model
        and not tokenizer.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space"),
        f"{path} is not a plain byte-level BPE tokenizer",
    )
    # Byte-level BPE maps visible Latin-1 bytes to themselves and the rest to U+0100 onwards.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {chr(256 + index): byte for index, byte in enumerate(non_printable)}

    ids = model["vocab"]
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    require(
        merged == sorted(merged, key=ids.get),
        f"the ids of {path} are not in merge order",
    )
    return {
        bytes(map(char_to_byte.get, token)): ids[token]
        for token in [*char_to_byte, *merged]
    }


def _build_chunk_encoder(
    vocabulary: dict[bytes, int],
) -> Callable[[pa.Array], pa.ListArray]:
    """Build a tiktoken encoder for text chunks.

    For plain byte-level BPE, tiktoken produces the same ids as ``tokenizers`` six times faster.
    """
    separator_id = max(vocabulary.values()) + 1
    encoding = tiktoken.Encoding(
        "packing",
        pat_str=_STACK_SAFE_PATTERN,
        mergeable_ranks=vocabulary,
        special_tokens={_CHUNK_SEPARATOR: separator_id},
    )

    def encode(chunks: pa.Array) -> pa.ListArray:
        text = _CHUNK_SEPARATOR.join([*chunks.to_numpy(zero_copy_only=False), ""])
        ids = encoding.encode_to_numpy(text, allowed_special="all")
        ends = np.flatnonzero(ids == separator_id)
        return to_list_array(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )

    return encode


def _tokenize_documents(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray], end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids, with ``end_id`` after each text, and the text offsets."""
    parts, lengths = [], []
    for text_slice in iter_text_slices(texts, _SLICE_BYTES):
        ids, bounds = encode_in_chunks(text_slice, encode)
        parts.append(np.insert(ids, bounds[1:], end_id))
        lengths.append(np.diff(bounds) + 1)
    return np.concatenate(parts), lengths_to_offsets(np.concatenate(lengths))


def _split_into_fillers(piece: Piece, shortest: int) -> Iterator[Piece]:
    """Split a piece into a half, a quarter and so on, so the parts can fill gaps of any size."""
    row, start, length = piece
    while length:
        size = length if length <= shortest else length - length // 2
        yield Piece(row, start, size)
        start, length = start + size, length - size


def plan_windows(
    doc_tokens: list[int], capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Assign document pieces to windows, given each document's token count.

    Each document fills as many full windows as possible, and its remainder is packed as one piece.
    Remainders are split into fillers only if the padding fraction would exceed ``max_padding``.
    """
    full_windows = [
        [Piece(row, start, capacity)]
        for row, num_tokens in enumerate(doc_tokens)
        for start in range(0, num_tokens - capacity + 1, capacity)
    ]
    remainders = [
        Piece(row, num_tokens - remainder, remainder)
        for row, num_tokens in enumerate(doc_tokens)
        if (remainder := num_tokens % capacity)
    ]
    min_windows = sum(doc_tokens) / capacity
    window_budget = max(np.ceil(min_windows), min_windows / (1 - max_padding)) - len(
        full_windows
    )

    def pack(pieces: list[Piece]) -> list[list[Piece]]:
        windows = pack_windows([piece.length for piece in pieces], capacity)
        return [[pieces[index] for index in sorted(indices)] for indices in windows]

    best_packing = pack(remainders)
    shortest = max(1, capacity // _FILLERS_PER_WINDOW)
    for interval in _FILLER_INTERVALS:
        if len(best_packing) <= window_budget:
            break
        unsplit = [piece for index, piece in enumerate(remainders) if index % interval]
        fillers = [
            part
            for piece in remainders[::interval]
            for part in _split_into_fillers(piece, shortest)
        ]
        best_packing = min(best_packing, pack(unsplit + fillers), key=len)
    return full_windows + best_packing


def _build_sequence_batch(
    doc_ids: pa.Array,
    ids: np.ndarray,
    bounds: np.ndarray,
    windows: list[list[Piece]],
    first: int,
) -> pa.RecordBatch:
    row, start, length = np.array(
        [piece for window in windows for piece in window], np.int64
    ).T
    piece_counts = [len(window) for window in windows]
    piece_bounds = lengths_to_offsets(piece_counts)
    packed_offsets = lengths_to_offsets(length)
    token_bounds = packed_offsets[piece_bounds]
    pieces = {
        "doc_id": doc_ids.take(row),
        "start": start,
        "length": length,
        "doc_tokens": np.diff(bounds)[row],
        "offset": packed_offsets[:-1] - np.repeat(token_bounds[:-1], piece_counts),
    }
    packed = np.concatenate(
        [ids[pos : pos + n] for pos, n in zip(bounds[row] + start, length)]
    )
    sequences = {
        "sequence_id": first + np.arange(len(windows)),
        "n_tokens": np.diff(token_bounds),
        "token_ids": to_binary_array(packed, token_bounds),
        "pieces": to_list_array(
            pa.record_batch(pieces).to_struct_array(), piece_bounds
        ),
    }
    return pa.record_batch(sequences)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.02,
) -> DataFrame:
    """Return one row per packed sequence, with its unpadded ``token_ids`` and source ``pieces``.

    Each document is encoded as its token ids followed by ``end_id``; special token strings are
    treated as ordinary text. Every token belongs to exactly one piece. Token ids are stored as
    little-endian unsigned 32-bit integers. Sequence ids are unique but not consecutive, and
    depend on the input partitioning.

    A null or empty text is encoded as just ``end_id``, and a long text spans several sequences.
    Every row is packed, including rows with null or duplicate ids; ties are broken by row order.
    Other columns are ignored, and empty input produces no sequences.
    """
    require(
        capacity > 0 and 0 <= max_padding < 1, "capacity or max_padding is out of range"
    )
    encoder_factory = partial(_build_chunk_encoder, read_vocabulary(tokenizer_path))
    sequences_per_batch = max(1, (1 << 20) // capacity)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder_factory()
        next_id = TaskContext.get().partitionId() << 32
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            ids, bounds = _tokenize_documents(block["text"], encode, end_id)
            windows = plan_windows(np.diff(bounds).tolist(), capacity, max_padding)
            for i in range(0, len(windows), sequences_per_batch):
                batch_windows = windows[i : i + sequences_per_batch]
                yield _build_sequence_batch(
                    block["doc_id"], ids, bounds, batch_windows, next_id + i
                )
            next_id += len(windows)

    texts = select_texts(docs, docs["doc_id"].cast("bigint"))
    return texts.mapInArrow(pack_partition, SEQUENCE_SCHEMA)


def build_piece_index(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its slice of the sequence's token ids and their CRC-32."""
    pieces = sequences.select("sequence_id", "token_ids", inline("pieces"))
    ids = expr("substring(token_ids, 4 * `offset` + 1, 4 * length)").alias("token_ids")
    checksum = crc32(ids).alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        ids,
    )
