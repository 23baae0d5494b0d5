"""Byte-level tokenization that encodes each distinct chunk in a batch of texts only once."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from riskpanel.checks import require
from riskpanel.llm.batches import (
    to_binary_array,
    flatten_list_array,
    get_string_buffers,
)

# Pre-tokenization regex that byte-level BPE tokenizers use to split text into words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    require(folder, "name the folder of the tokenizers, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def find_safe_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where the split pattern always starts a word.

    These are the last whitespace before other text, and any ASCII non-letter that follows an ASCII
    letter. The text on either side can be tokenized independently. The mask has one extra entry
    for the end offset.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_space = (data == ord(" ")) | (data == ord("\n"))
    # Non-ASCII whitespace starts with one of the lead bytes C2, E1, E2 or E3.
    is_visible = (data > 0x20) & (data != 0xC2) & (data - np.uint8(0xE1) > 2)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[:-2] = is_space[:-1] & is_visible[1:]
    is_word_start[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return is_word_start


def encode_in_chunks(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the per-text offsets into them.

    Texts are split into chunks at safe word starts, and ``encode`` receives the distinct chunks.
    """
    data, text_offsets = get_string_buffers(texts)
    is_boundary = find_safe_word_starts(data)
    # Trailing whitespace must not be split based on the first byte of the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
    encoded = encode(chunks.dictionary.cast(pa.string()))
    token_ids, token_offsets = flatten_list_array(encoded.take(chunks.indices))
    return (
        token_ids.astype("<u4", copy=False),
        token_offsets[np.searchsorted(chunk_offsets, text_offsets)],
    )
