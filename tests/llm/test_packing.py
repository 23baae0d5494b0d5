import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskpanel.checks import DataCheckError
from riskpanel.llm import packing
from riskpanel.llm.differencing import balance_windows, pack_windows
from riskpanel.llm.pretokens import encode_in_chunks, resolve_tokenizer_path
from riskpanel.llm.queries import PACKING_TOKENIZER
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_DOCS, make_random_text, table


def test_differencing_matches_known_karmarkar_karp_partitions():
    assert [load for load, _ in balance_windows([8, 7, 6, 5, 4], 2)] == [14, 16]
    assert [load for load, _ in balance_windows([8, 7, 6, 5, 4], 3)] == [8, 11, 11]


def test_adds_windows_until_all_fit_within_capacity():
    assert len(pack_windows([8, 7, 6, 5, 4], 16)) == 2
    assert len(pack_windows([8, 7, 6, 5, 4], 15)) == 3
    assert pack_windows([], 15) == []


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.integers(1, 300), min_size=1, max_size=60), st.integers(1, 128))
def test_plan_packs_every_token_exactly_once_within_capacity(lengths, capacity):
    windows = packing.plan_windows(lengths, capacity, max_padding=0.02)
    assert all(
        0 < sum(piece.length for piece in window) <= capacity for window in windows
    )
    packed_positions = [
        (p.row, p.start + n)
        for window in windows
        for p in window
        for n in range(p.length)
    ]
    assert sorted(packed_positions) == [
        (row, n) for row, length in enumerate(lengths) for n in range(length)
    ]


def test_splits_documents_only_when_padding_exceeds_limit():
    unsplit_windows = packing.plan_windows([1500, 548] * 50, 2048, max_padding=0.02)
    assert sorted(map(len, unsplit_windows)) == [2] * 50
    split_windows = packing.plan_windows([1100] * 400, 2048, max_padding=0.02)
    assert 400 * 1100 / (2048 * len(split_windows)) >= 0.98


def test_packed_pieces_match_reference_tokenizer_and_are_contiguous(spark):
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rows = [
        *EDGE_CASE_DOCS,
        (1, "\x00a\x01 x"),
        *((n, make_random_text(7 * n, n)) for n in range(2, 120)),
    ]
    encoded_docs = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for _, text in rows
    ]
    expected = Counter(
        (doc_id, len(token_ids), *token)
        for (doc_id, _), token_ids in zip(rows, encoded_docs)
        for token in enumerate(token_ids)
    )

    packed_df = packing.pack_documents(table(spark, DOCS_SCHEMA, rows), path, end_id=1)
    pieces = packing.build_piece_index(packed_df).collect()
    assert expected == Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(
            np.frombuffer(piece.token_ids, "<u4").tolist(), piece.start
        )
    )
    assert all(piece.ids_crc32 == zlib.crc32(piece.token_ids) for piece in pieces)
    pieces.sort(key=lambda piece: (piece.sequence_id, piece.offset))
    sequences = [
        list(group) for _, group in groupby(pieces, lambda piece: piece.sequence_id)
    ]
    for sequence in sequences:
        end_offsets = np.cumsum([piece.length for piece in sequence])
        assert [piece.offset for piece in sequence] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= 2048
    assert expected.total() / (2048 * len(sequences)) > 0.97


def test_long_repeated_character_runs_match_reference_tokenizer():
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    encode = packing._build_chunk_encoder(packing.read_vocabulary(path))
    runs = [
        *("\n" * length for length in range(255, 260)),
        *(c * 1_100_000 for c in "\ta7="),
    ]
    for text in (run + suffix for run in runs for suffix in ("", "\u2019")):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode_in_chunks(pa.array([text]), encode)[0].tolist() == expected


def test_handles_empty_input_and_rejects_unsupported_tokenizer(spark):
    docs_df = table(spark, DOCS_SCHEMA, [])
    assert packing.pack_documents(
        docs_df, resolve_tokenizer_path(PACKING_TOKENIZER), 1
    ).isEmpty()
    with pytest.raises(DataCheckError, match="not a plain byte-level"):
        packing.pack_documents(docs_df, resolve_tokenizer_path("word_bpe_49k.json"), 1)


def test_token_ids_are_independent_of_slice_size(monkeypatch):
    encode = packing._build_chunk_encoder(
        packing.read_vocabulary(resolve_tokenizer_path(PACKING_TOKENIZER))
    )
    texts = pa.array(
        [text or "" for _, text in EDGE_CASE_DOCS]
        + [make_random_text(9 * n, n) for n in range(40)]
    )
    expected = packing._tokenize_documents(texts, encode, end_id=1)
    monkeypatch.setattr(packing, "_SLICE_BYTES", 700)
    actual = packing._tokenize_documents(texts, encode, end_id=1)
    assert all(map(np.array_equal, expected, actual)) and actual[0].dtype == "<u4"
