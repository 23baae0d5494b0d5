"""Byte-level BPE encoding and decoding, run as DuckDB queries inside each Spark partition.

Token ids are serialized as one binary value per document, as little-endian unsigned 32-bit
integers. There is no shuffle, and each task holds one block of texts in memory at a time.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping
from contextlib import closing
from itertools import pairwise

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from riskpanel.checks import require
from riskpanel.llm.batches import (
    to_binary_array,
    to_list_array,
    flatten_list_array,
    get_string_buffers,
    segment_ids,
    iter_text_blocks,
    select_texts,
)
from riskpanel.llm.pretokens import SPLIT_PATTERN, encode_in_chunks

_BLOCK_BYTES = 14 << 20
_BYTES_PER_ENCODE = 400_000
_TOKENS_PER_DECODE = 250_000
# The recursive CTE applies one merge per word per iteration, so cost is quadratic in word length.
MAX_RECURSIVE_WORD_LENGTH = 512

# Each row is a token spanning the byte range [start, stop). Merging a pair drops the left row,
# extends the right row, and updates next_token on the preceding row.
MERGE_PAIRS_SQL = """
WITH RECURSIVE state(word, start, stop, token, next_token, settled) AS (
    SELECT word, start, start + 1, token, next_token, false FROM word_bytes
    UNION ALL
    SELECT s.word,
           CASE WHEN s.start = best.stop THEN best.start ELSE s.start END,
           s.stop,
           CASE WHEN s.start = best.stop THEN best.merged ELSE s.token END,
           CASE WHEN s.stop = best.start THEN best.merged ELSE s.next_token END,
           best.word IS NULL
    FROM state s
    LEFT JOIN (
        SELECT word,
               min(merged) AS merged,
               (min(priority + start) & 4294967295)::INTEGER AS start,
               (min(priority + stop) & 4294967295)::INTEGER AS stop
        FROM state JOIN merges USING (token, next_token)
        WHERE NOT settled
        GROUP BY word
    ) best ON best.word = s.word
    WHERE NOT s.settled AND s.start IS DISTINCT FROM best.start
)
SELECT start, token FROM state WHERE settled
"""

DECODE_TOKENS_SQL = """
SELECT part, count(*) AS n_tokens, unhex(string_agg(spelling, '' ORDER BY position)) AS bytes
FROM token_rows JOIN vocabulary USING (token)
GROUP BY part
ORDER BY part
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a BPE rank file. Each line holds a base64 token and its rank, which is also its id."""
    with open(path, "rb") as lines:
        fields = [line.split() for line in lines if line.strip()]
    ranks = {base64.b64decode(token): int(rank) for token, rank in fields}
    require(
        all(bytes([byte]) in ranks for byte in range(256)), f"{path} lacks single bytes"
    )
    return ranks


def _build_merge_table(ranks: Mapping[bytes, int]) -> pa.Table:
    """Build a table of all token pairs whose concatenation is also in the vocabulary."""
    merges = [
        (ranks[token[:split]], ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
    priority = merged.astype(np.int64) << 32
    return pa.table(
        {"token": left, "next_token": right, "merged": merged, "priority": priority}
    )


def _pretokenize_chunks(chunks: pa.Array) -> pa.ListArray:
    """Split each chunk into words. Most chunks are a single run of letters and skip the Python regex."""
    is_word = pc.match_substring_regex(chunks, r"^ ?\p{L}+$").to_numpy(
        zero_copy_only=False
    )
    words = chunks.filter(is_word)
    other_chunks = chunks.filter(~is_word).to_numpy(zero_copy_only=False)
    word_lists = [
        to_list_array(words, np.arange(len(words) + 1)),
        pa.array(
            list(map(regex.compile(SPLIT_PATTERN).findall, other_chunks)),
            pa.list_(pa.string()),
        ),
    ]
    indices = (
        np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
    )
    return pa.concat_arrays(word_lists).take(indices)


def _merge_long_word(
    word: bytes, ranks: Mapping[bytes, int]
) -> Iterator[tuple[int, int]]:
    """Return each token's start offset and id, applying the recursive CTE's merge rule with a heap."""
    stops = list(range(1, len(word) + 1))
    starts = list(range(-1, len(word)))
    heap: list[tuple[int, int, int, int]] = []

    def push_pair(boundary: int) -> None:
        if 0 < boundary < len(word):
            start, stop = starts[boundary], stops[boundary]
            if (rank := ranks.get(word[start:stop])) is not None:
                heapq.heappush(heap, (rank, start, boundary, stop))

    for boundary in range(1, len(word)):
        push_pair(boundary)
    while heap:
        _, start, boundary, stop = heapq.heappop(heap)
        if stops[start] == boundary and stops[boundary] == stop:
            stops[start], stops[boundary], starts[stop] = stop, 0, start
            push_pair(start)
            push_pair(stop)
    return (
        (start, ranks[word[start:stop]]) for start, stop in enumerate(stops) if stop
    )


class _BpeCodec:
    """Per-task BPE codec backed by an in-memory DuckDB connection that holds the vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int], merges: pa.Table) -> None:
        self.ranks = ranks
        self.spellings = pa.array(list(ranks), pa.binary())
        self.ids = np.fromiter(ranks.values(), np.int32, len(ranks))
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        # Disable join reordering: the queries already put the smaller (build) side last, and
        # DuckDB cannot estimate the cardinality of a recursive CTE.
        self.db.execute("SET disabled_optimizers = 'join_order,build_side_probe_side'")
        self.db.execute("SET enable_progress_bar = false")
        self.db.from_arrow(merges).create("merges")
        tokens = self.db.from_arrow(
            pa.table({"token": self.ids, "bytes": self.spellings})
        )
        tokens.project("token, hex(bytes) AS spelling").create("vocabulary")

    def close(self) -> None:
        self.db.close()

    def _query(self, sql: str, view_name: str, **columns: np.ndarray) -> pa.Table:
        self.db.register(view_name, pa.table(columns))
        return self.db.sql(sql).to_arrow_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text's ids."""
        return encode_in_chunks(texts, self._encode_stretches)

    def _encode_stretches(self, chunks: pa.Array) -> pa.ListArray:
        word_lists = _pretokenize_chunks(chunks)
        words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
        ids, offsets = flatten_list_array(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return to_list_array(ids, offsets[word_lists.offsets.to_numpy()])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = get_string_buffers(words)
        lengths = np.diff(offsets)
        token_by_offset = np.full(len(data), -1, np.int32)

        # A word in the vocabulary maps directly to its token, even if merging would differ.
        vocab_index = pc.index_in(words, self.spellings).fill_null(-1).to_numpy()
        token_by_offset[offsets[:-1][vocab_index >= 0]] = self.ids[
            vocab_index[vocab_index >= 0]
        ]

        is_long = lengths > MAX_RECURSIVE_WORD_LENGTH
        for word_index in np.flatnonzero((vocab_index < 0) & is_long):
            for start, token in _merge_long_word(words[word_index].as_py(), self.ranks):
                token_by_offset[offsets[word_index] + start] = token

        word_by_offset = segment_ids(offsets)
        tokens = self.byte_ids[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        starts = np.flatnonzero(
            np.repeat((vocab_index < 0) & ~is_long, lengths)
        ).astype(np.int32)
        split_points = np.searchsorted(
            starts, offsets[word_by_offset[starts[::_BYTES_PER_ENCODE]]]
        )
        for batch_starts in np.split(starts, split_points)[1:]:
            merged = self._query(
                MERGE_PAIRS_SQL,
                "word_bytes",
                word=word_by_offset[batch_starts],
                start=batch_starts,
                token=tokens[batch_starts],
                next_token=next_tokens[batch_starts],
            )
            token_by_offset[merged["start"].to_numpy()] = merged["token"].to_numpy()

        starts = np.flatnonzero(token_by_offset >= 0)
        return to_list_array(
            token_by_offset[starts].astype(np.uint32), np.searchsorted(starts, offsets)
        )

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Decode each segment of ``ids`` to bytes. Long segments are decoded in parts."""
        batch_offsets = [*range(0, len(ids), _TOKENS_PER_DECODE), len(ids)]
        split_points = np.union1d(bounds, batch_offsets)
        parts = [pa.array([], pa.binary())]
        for start, stop in pairwise(batch_offsets):
            decoded = self._query(
                DECODE_TOKENS_SQL,
                "token_rows",
                part=segment_ids(
                    split_points[(split_points >= start) & (split_points <= stop)]
                ),
                position=np.arange(stop - start, dtype=np.int32),
                token=ids[start:stop].astype(np.int32),
            )
            matched_count = decoded["n_tokens"].to_numpy().sum()
            require(
                matched_count == stop - start,
                "some token ids are not in the vocabulary",
            )
            parts.extend(decoded["bytes"].cast(pa.binary()).chunks)
        data, part_offsets = get_string_buffers(pa.concat_arrays(parts))
        return to_binary_array(
            data, part_offsets[np.searchsorted(split_points, bounds)]
        )


def encode_documents(
    docs: DataFrame, ranks_path: str, decode: bool = False
) -> DataFrame:
    """Tokenize full texts, returning ``doc_id``, ``n_tokens`` and ``token_ids`` per input row.

    Each word matched by the split pattern starts as single bytes, and its leftmost lowest-rank
    pair is merged until no mergeable pair remains. There are no special tokens. With ``decode``,
    a ``decoded`` column holds the decoded bytes, for checking the round trip in the same pass.

    A null or empty text has no tokens. Null and duplicate document ids pass through, other columns
    are ignored, and empty input gives empty output.
    """
    ranks = read_ranks(ranks_path)
    merges = _build_merge_table(ranks)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(_BpeCodec(ranks, merges)) as codec:
            for block in iter_text_blocks(batches, _BLOCK_BYTES):
                ids, offsets = codec.encode(block["text"])
                columns = {
                    "doc_id": block["doc_id"],
                    "n_tokens": np.diff(offsets).astype(np.int64),
                    "token_ids": to_binary_array(ids, offsets),
                }
                if decode:
                    columns["decoded"] = codec.decode(ids, offsets)
                yield pa.record_batch(columns)

    schema = "doc_id bigint, n_tokens bigint, token_ids binary"
    texts_df = select_texts(docs, docs["doc_id"].cast("bigint"))
    return texts_df.mapInArrow(
        encode_partition, f"{schema}, decoded binary" if decode else schema
    )


def decode_documents(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``token_ids``, returning ``doc_id`` and the ``decoded`` bytes per input row.

    Null or empty ``token_ids`` decode to empty bytes. An out-of-vocabulary id fails the job.
    """
    ranks = read_ranks(ranks_path)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(_BpeCodec(ranks, _build_merge_table({}))) as codec:
            for batch in batches:
                data, offsets = get_string_buffers(batch["token_ids"].fill_null(b""))
                require(not (offsets % 4).any(), "token ids must have four bytes each")
                decoded = codec.decode(data.view("<u4"), offsets // 4)
                yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    tokens_df = encoded_df.select(encoded_df["doc_id"].cast("bigint"), "token_ids")
    return tokens_df.mapInArrow(decode_partition, "doc_id bigint, decoded binary")
