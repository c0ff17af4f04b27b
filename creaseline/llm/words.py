"""Dictionary-encoded word sequences. Expensive steps such as hashing run once per distinct word in a chunk."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from creaseline.llm.arrays import group_offsets


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. The words of text `i` are `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    bounds: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return the hash of every word, in text order."""
        return hash_strings(self.vocabulary)[self.codes]

    def respelled(self, vocabulary: pa.Array) -> TokenizedTexts:
        """Return a copy with the vocabulary replaced, dropping words that map to an empty string."""
        dropped = np.flatnonzero(
            (pc.binary_length(vocabulary).to_numpy() == 0)[self.codes]
        )
        return TokenizedTexts(
            self.bounds - np.searchsorted(dropped, self.bounds),
            np.delete(self.codes, dropped),
            vocabulary,
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. The input must not contain nulls."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    words = TokenizedTexts(
        group_offsets(pc.list_value_length(word_lists).to_numpy()),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )
    return words.respelled(words.vocabulary)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string or binary value."""
    byte_strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )
