"""Tokenise batches of texts, dictionary-encoding the words so each is processed only once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskpanel.llm.batches import lengths_to_offsets, splitmix64, get_string_buffers


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. Text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def endings(self, num_buckets: int) -> np.ndarray:
        """Hash the last two bytes of each distinct word into one of ``num_buckets`` buckets."""
        data, offsets = get_string_buffers(self.distinct)
        last_index = offsets[1:] - 1
        previous_byte = np.where(
            last_index > offsets[:-1], data[last_index - 1], 0
        ).astype(np.uint64)
        return (
            splitmix64(previous_byte * np.uint64(256) + data[last_index])
            % np.uint64(num_buckets)
        ).astype(np.int32)


def split_words(texts: pa.Array, lower: bool = True) -> TokenizedTexts:
    """Split non-null texts on ASCII whitespace, lower-casing ASCII letters first by default."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = (tokens if is_word.all() else tokens.filter(is_word)).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)
