from contextlib import closing
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from riskpanel.checks import DataCheckError
from riskpanel.llm import bpe
from riskpanel.llm.pretokens import (
    SPLIT_PATTERN,
    encode_in_chunks,
    resolve_tokenizer_path,
)
from riskpanel.llm.queries import MULTILINGUAL_RANKS
from tests.builders import make_df
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    to_sorted_tuples,
    make_random_text,
    table,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\u00a0\u2003\u3000'sé1.!漢🙂ab\x00",
    "'ll",
    "  ",
    "the",
    "\u2019",
    "£",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
    max_size=30,
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(MULTILINGUAL_RANKS)


@pytest.fixture(scope="module")
def library(path):
    ranks = bpe.read_ranks(path)
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(path):
    ranks = bpe.read_ranks(path)
    with closing(bpe._BpeCodec(ranks, bpe._build_merge_table(ranks))) as bpe_codec:
        yield bpe_codec


def encode_texts(codec, texts):
    token_ids, offsets = codec.encode(pa.array(texts, pa.string()))
    assert codec.decode(token_ids, offsets).to_pylist() == [
        text.encode() for text in texts
    ]
    return [token_ids[start:stop].tolist() for start, stop in pairwise(offsets)]


def test_edge_case_docs_match_tiktoken_and_round_trip(spark, path, library):
    encoded_df = bpe.encode_documents(
        table(spark, DOCS_SCHEMA, EDGE_CASE_DOCS), path, decode=True
    )
    expected = [
        (
            doc_id,
            len(token_ids),
            np.array(token_ids, "<u4").tobytes(),
            (text or "").encode(),
        )
        for doc_id, text in EDGE_CASE_DOCS
        for token_ids in [library.encode_ordinary(text or "")]
    ]
    assert to_sorted_tuples(encoded_df) == to_sorted_tuples(expected)
    assert to_sorted_tuples(bpe.decode_documents(encoded_df, path)) == to_sorted_tuples(
        row[::3] for row in expected
    )


@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_chunking_preserves_word_boundaries(texts):
    def get_word_lengths(batch):
        return [
            [len(word) for word in regex.findall(SPLIT_PATTERN, text)] for text in batch
        ]

    lengths, offsets = encode_in_chunks(
        pa.array(texts, pa.string()),
        lambda chunks: pa.array(
            get_word_lengths(chunks.to_pylist()), pa.list_(pa.uint32())
        ),
    )
    assert [
        list(lengths[start:stop]) for start, stop in pairwise(offsets)
    ] == get_word_lengths(texts)


@settings(max_examples=40, deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_mixed_whitespace_and_scripts_match_tiktoken(codec, library, texts):
    assert encode_texts(codec, texts) == [
        library.encode_ordinary(text) for text in texts
    ]


def test_long_words_match_tiktoken_at_and_above_recursion_limit(codec, library):
    long_word = make_random_text(9000, seed=1).replace(" ", "")
    limit = bpe.MAX_RECURSIVE_WORD_LENGTH
    texts = [
        "a" * limit,
        "a" * (limit + 1),
        long_word[:300],
        long_word,
        "=" * 20_001,
        " " * 5000,
    ]
    assert encode_texts(codec, texts) == [
        library.encode_ordinary(text) for text in texts
    ]


def test_results_are_independent_of_batch_size(codec, library, monkeypatch):
    monkeypatch.setattr(bpe, "_BYTES_PER_ENCODE", 50)
    monkeypatch.setattr(bpe, "_TOKENS_PER_DECODE", 37)
    texts = ["", make_random_text(60, 1), "", "", "q" * 200, make_random_text(5, 2), ""]
    assert encode_texts(codec, texts) == [
        library.encode_ordinary(text) for text in texts
    ]


def test_merges_leftmost_lowest_rank_pair_first():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"aa": 257,
        b"ab": 258,
    }
    with closing(bpe._BpeCodec(ranks, bpe._build_merge_table(ranks))) as small_codec:
        assert encode_texts(small_codec, ["aaa", "abc", "aaab"]) == [
            [257, 97],
            [97, 256],
            [257, 258],
        ]
        with pytest.raises(DataCheckError, match="not in the vocabulary"):
            small_codec.decode(np.array([97, 999], "<u4"), np.array([0, 2]))


def test_handles_empty_input_and_null_token_ids(spark, path):
    assert bpe.encode_documents(table(spark, DOCS_SCHEMA, []), path).isEmpty()
    encoded_df = make_df(spark, "doc_id bigint, token_ids binary", [(1, None)])
    assert bpe.decode_documents(encoded_df, path).collect() == [(1, b"")]
