"""Token ids for whole texts. A byte-level BPE encodes words one by one, so each distinct word is encoded only once.

Plain words go to `tiktoken`, which is several times quicker, if the vocabulary is one for which it must give the same
ids as `tokenizers`. All other words and vocabularies go to `tokenizers` itself.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from creaseline.llm.arrays import binary_array, group_offsets, chunk_slices, raw_bytes

_WORDS_PER_STRING = 256
_BYTES_PER_CALL = 2**18
# How a byte-level BPE splits text, and the bytes that its vocabulary spells as the Latin-1 character of that number.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# A plain word is short, as merging by rank takes quadratic time, and has no character of three or four bytes, whose
# class can depend on a library's version of Unicode.
_MAX_PLAIN_BYTES = 128
_FIRST_WIDE_LEAD = 0xE0


class TextEncoder:
    """Gives the ids that the `tokenizers` library gives without special tokens added, as binary values of `id_type`."""

    def __init__(self, definition: str, id_type: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.id_type = id_type
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parsed = json.loads(definition)
        by_words = _respects_word_boundaries(parsed)
        self.token_bytes = _token_bytes(self.tokenizer) if by_words else None
        self.ranked = (
            _build_tiktoken_encoding(self.tokenizer, parsed["model"])
            if by_words
            else None
        )
        self.unusual_byte = np.arange(256) >= _FIRST_WIDE_LEAD
        self.unusual_byte[
            [token["content"].encode()[0] for token in parsed.get("added_tokens", ())]
        ] = True

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of texts without nulls."""
        if self.token_bytes is None:
            return self._encode_each(texts)
        data, bounds = raw_bytes(texts)
        is_cut = _word_ends(data)
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)
        words = binary_array(data, cuts).dictionary_encode()
        ids, word_bounds = raw_bytes(
            self._encode_distinct(words.dictionary).take(words.indices)
        )
        return binary_array(ids, word_bounds[np.searchsorted(cuts, bounds)])

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        if self.ranked is None:
            return self._encode_words(words, self._encode_each)
        data, bounds = raw_bytes(words)
        unusual = np.diff(bounds) > _MAX_PLAIN_BYTES
        unusual[
            np.searchsorted(
                bounds, np.flatnonzero(self.unusual_byte[data]), side="right"
            )
            - 1
        ] = True
        plain_ids = self._encode_words(words.filter(~unusual), self._encode_plain)
        other_ids = self._encode_words(words.filter(unusual), self._encode_each)
        places = (
            np.where(unusual, len(plain_ids) + np.cumsum(unusual), np.cumsum(~unusual))
            - 1
        )
        return pa.concat_arrays([plain_ids, other_ids]).take(places)

    def _encode_words(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """A string costs the tokenizer more than a word, so words go in runs and are told apart by their bytes."""
        data, bounds = raw_bytes(words)
        is_cut = ~_word_ends(data)[bounds]
        is_cut[::_WORDS_PER_STRING] = True
        ids = raw_bytes(encode(binary_array(data, bounds[is_cut]).cast(pa.string())))[
            0
        ].view(self.id_type)
        return binary_array(
            ids, np.searchsorted(group_offsets(self.token_bytes[ids]), bounds)
        )

    def _encode_plain(self, texts: pa.Array) -> pa.Array:
        encoded = (
            self.ranked.encode_to_numpy(text, disallowed_special=())
            for text in texts.to_pylist()
        )
        return pa.array(
            [ids.astype(self.id_type).tobytes() for ids in encoded], pa.binary()
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encoded = [pa.array([], pa.binary())]
        for chunk in chunk_slices(texts, _BYTES_PER_CALL):
            encodings = self.tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings),
                self.id_type,
            )
            encoded.append(
                binary_array(
                    ids,
                    group_offsets(np.array([len(encoding) for encoding in encodings])),
                )
            )
        return pa.concat_arrays(encoded)


@lru_cache(maxsize=1)
def shared_encoder(definition: str, id_type: str) -> TextEncoder:
    """An encoder that a worker keeps from one task to the next."""
    return TextEncoder(definition, id_type)


def id_type_for(definition: str, end_id: int) -> str:
    """The narrowest numpy type that holds the tokenizer's ids and `end_id`.

    The ids are read off the definition, since a process that builds the tokenizer never gets that memory back.
    """
    parsed = json.loads(definition)
    entries = parsed["model"]["vocab"]
    ids = (
        entries
        if isinstance(entries, dict)
        else {piece: number for number, (piece, _) in enumerate(entries)}
    )
    # Added tokens that the model lacks are numbered on from its own, whatever ids the definition gives them.
    added = {token["content"] for token in parsed.get("added_tokens", ())} - ids.keys()
    return (
        "<u2"
        if max(end_id, max(ids.values(), default=-1) + len(added)) < 2**16
        else "<u4"
    )


def _respects_word_boundaries(definition: dict) -> bool:
    """Whether no token of this tokenizer reaches from a word into the white space behind it."""
    splitter = definition.get("pre_tokenizer") or {}
    return (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not definition.get("normalizer")
        and all(
            not t["rstrip"] and t["content"].split() == [t["content"]]
            for t in definition.get("added_tokens", ())
        )
    )


def _build_tiktoken_encoding(
    tokenizer: Tokenizer, model: dict
) -> tiktoken.Encoding | None:
    """The vocabulary as an encoding that merges the pair with the lowest id, or None if that could give other ids.

    It cannot if the ids rise with the merges and every token's own bytes merge into that token: two neighbours that
    spell a token are then always the pair of its merge.
    """
    variants = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if model.get("type") != "BPE" or any(model.get(name) for name in variants):
        return None
    hidden = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    byte_of = {byte: byte for byte in _VISIBLE_BYTES} | dict(enumerate(hidden, 256))
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, byte_of), *merged]
    vocabulary = model["vocab"]
    if any(
        [part.value for part in tokenizer.model.tokenize(token)] != [token]
        for token in tokens
    ):
        return None
    if np.any(np.diff([vocabulary[token] for token in merged]) <= 0):
        return None
    ranks = {
        token.translate(byte_of).encode("latin-1"): vocabulary[token]
        for token in tokens
    }
    return tiktoken.Encoding(
        "ranked", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """The bytes of text behind each id. A byte-level vocabulary spells every byte as one character."""
    sizes = {number: len(token) for token, number in tokenizer.get_vocab().items()}
    sizes |= {
        number: len(token.content.encode())
        for number, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.array(
        [sizes.get(number, 0) for number in range(max(sizes) + 1)], np.int32
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Marks the spaces and line feeds that follow a character which is certainly no white space."""
    ends = np.zeros(len(data) + 1, bool)
    ends[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    # In UTF-8, all white space beyond ASCII has two bytes led by C2, or three led by E1, E2 or E3.
    ends[2:-1] &= data[:-2] != 0xC2
    ends[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return ends
