"""One shard of a trigram model, stored in a file as an Elias-Fano trie (Pibiri and Venturini, 2017).

For the trigram (first, middle, last) the trie has four levels, each with a one-byte quantised value per node:

    middles    root    -> middle   the backoff weight of the context (middle)
    bigrams    middle  -> last     the probability of last given middle
    contexts   middle  -> first    the backoff weight of the context (first, middle)
    trigrams   context -> last     the probability of last given first and middle

All values needed to score a trigram are stored under its middle word. However, the contexts of a frequent middle word
(a "spread" word) are split across several shards, so no shard sees all of its bigrams. Those bigrams are stored in
separate tries, which provide the bigram-to-unigram probability ratio, while the context's trie provides the
trigram-to-bigram ratio.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

from creaseline.llm.arrays import group_offsets, find_runs
from creaseline.llm.elias_fano import EliasFano, encode_monotone

TRIGRAM = np.dtype([("middle", "<i4"), ("first", "<i4"), ("last", "<i4")])
WORD_BITS = 31
_WORD_MASK = 2**WORD_BITS - 1
_QUANTIZATION_LEVELS = 256
_EMPTY = np.zeros(0, np.int64)
# Counts are capped at this value when estimating discounts.
MAX_SPECTRUM_COUNT = 5


def trigram_keys(first: np.ndarray, middle: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Build one structured key per trigram. The keys sort in trie order."""
    keys = np.empty(len(last), TRIGRAM)
    keys["first"], keys["middle"], keys["last"] = first, middle, last
    return keys


def trigram_words(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack trigram keys into their first, middle and last words."""
    return keys["first"], keys["middle"], keys["last"]


def trigram_ranks(keys: np.ndarray) -> np.ndarray:
    """Map keys to integers that preserve their order within this array and sort much faster."""
    first, middle, last = trigram_words(keys)
    contexts = (middle - middle.min()).astype(np.int64) * (int(first.max()) + 1) + first
    radix = int(last.max()) + 1
    if (int(contexts.max()) + 1) * radix >= 2**63:
        contexts = np.unique(contexts, return_inverse=True)[1]
    return contexts * radix + last


def bigram_keys(middle: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Pack each bigram into an integer key. The keys sort in trie order."""
    return (middle.astype(np.int64) << WORD_BITS) | last


def continuation_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the middle word, last word and predecessor count for each suffix bigram of the distinct trigrams."""
    bigrams, predecessor_counts = np.unique(
        bigram_keys(*trigram_words(keys)[1:]), return_counts=True
    )
    return bigrams >> WORD_BITS, bigrams & _WORD_MASK, predecessor_counts


@dataclass(frozen=True)
class CorpusStatistics:
    """Cross-shard statistics: the discounts, and the `totals` and `backoffs` of the sorted `spread` middle words."""

    bigram_discounts: np.ndarray
    trigram_discounts: np.ndarray
    spread: np.ndarray
    totals: np.ndarray
    backoffs: np.ndarray

    def spread_chances(
        self,
        middle: np.ndarray,
        predecessor_counts: np.ndarray,
        unigram_probs: np.ndarray,
    ) -> np.ndarray:
        """Compute bigram probabilities for spread middle words from their corpus-wide continuation counts."""
        indices = np.searchsorted(self.spread, middle)
        discounted_counts = (
            predecessor_counts
            - self.bigram_discounts[np.minimum(predecessor_counts, 3) - 1]
        )
        return (
            discounted_counts / self.totals[indices]
            + self.backoffs[indices] * unigram_probs
        )


def estimate_kneser_ney(
    keys: np.ndarray,
    counts: np.ndarray,
    unigrams: np.ndarray,
    stats: CorpusStatistics | None = None,
    spread_counts: np.ndarray = _EMPTY,
) -> dict[str, np.ndarray]:
    """Build the trie arrays for sorted, distinct trigrams using interpolated modified Kneser-Ney smoothing.

    If the trigrams are only part of a corpus, `stats` holds the corpus-wide statistics and `spread_counts` holds the
    corpus-wide continuation counts of their bigrams that have a spread middle word, in trie order.
    """
    stats = stats or CorpusStatistics(
        estimate_discounts(continuation_counts(keys)[2]),
        estimate_discounts(counts),
        _EMPTY,
        _EMPTY,
        _EMPTY,
    )
    first, middle, last = trigram_words(keys)
    arrays, bigram_probs, is_spread = _estimate_bigrams(
        middle, last, unigrams, stats, spread_counts
    )
    starts, successor_counts = find_runs(bigram_keys(middle, first))
    probs, backoffs = _interpolate(
        counts, stats.trigram_discounts, starts, successor_counts, bigram_probs
    )
    probs[is_spread] *= unigrams[last[is_spread]] / bigram_probs[is_spread]
    arrays |= _encode_level(
        "contexts", find_runs(middle[starts])[1], first[starts], backoffs
    )
    return arrays | _encode_level("trigrams", successor_counts, last, probs)


def estimate_spread_bigrams(
    middles: np.ndarray,
    bigrams: np.ndarray,
    predecessor_counts: np.ndarray,
    unigrams: np.ndarray,
    stats: CorpusStatistics,
) -> dict[str, np.ndarray]:
    """Build bigram-only trie arrays for the spread `middles` and a subset of their `bigrams`, given as sorted keys."""
    middle = bigrams >> WORD_BITS
    last = bigrams & _WORD_MASK
    successor_counts = np.diff(np.searchsorted(middle, middles), append=len(middle))
    backoffs = stats.backoffs[np.searchsorted(stats.spread, middles)]
    return (
        _encode_level("middles", np.array([len(middles)]), middles, backoffs)
        | _encode_level(
            "bigrams",
            successor_counts,
            last,
            stats.spread_chances(middle, predecessor_counts, unigrams[last]),
        )
        | _encode_level("contexts", np.zeros_like(middles), _EMPTY, _EMPTY)
        | _encode_level("trigrams", _EMPTY, _EMPTY, _EMPTY)
    )


def _estimate_bigrams(
    middle: np.ndarray,
    last: np.ndarray,
    unigrams: np.ndarray,
    stats: CorpusStatistics,
    spread_counts: np.ndarray,
) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Return the top two trie levels, each trigram's bigram probability, and whether another trie stores that bigram.

    Uses continuation counts: a bigram is counted once per distinct preceding word.
    """
    bigrams, bigram_idx, predecessor_counts = np.unique(
        bigram_keys(middle, last), return_inverse=True, return_counts=True
    )
    middle = bigrams >> WORD_BITS
    last = bigrams & _WORD_MASK
    starts, successor_counts = find_runs(middle)
    probs, backoffs = _interpolate(
        predecessor_counts,
        stats.bigram_discounts,
        starts,
        successor_counts,
        unigrams[last],
    )
    is_spread = np.isin(middle[starts], stats.spread)
    is_external = np.repeat(is_spread, successor_counts)
    probs[is_external] = stats.spread_chances(
        middle[is_external], spread_counts, unigrams[last[is_external]]
    )
    arrays = _encode_level(
        "middles",
        np.array([len(starts)]),
        middle[starts],
        np.where(is_spread, 1, backoffs),
    )
    arrays |= _encode_level(
        "bigrams",
        successor_counts * ~is_spread,
        last[~is_external],
        probs[~is_external],
    )
    return arrays, probs[bigram_idx], is_external[bigram_idx]


def write_trie(
    arrays: Mapping[str, np.ndarray], uri: str, compression: str | None = None
) -> None:
    """Write an Arrow file, uncompressed by default. The write is atomic, so tasks can safely be killed or retried."""
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    file_system, path = _resolve_filesystem(uri)
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(a)], a)
            for name, a in arrays.items()
        }
    )
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema, options=options
    ) as writer:
        writer.write_batch(batch)
    file_system.move(temp_path, path)


def read_trie(uri: str) -> dict[str, np.ndarray]:
    """Load a trie's arrays, memory-mapped from a mounted file system or read in full from an object store."""
    file_system, path = _resolve_filesystem(uri)
    source = (
        pa.memory_map(path)
        if isinstance(file_system, LocalFileSystem)
        else file_system.open_input_file(path)
    )
    with source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def log_probability_ratios(
    arrays: Mapping[str, np.ndarray], keys: np.ndarray, unigrams: np.ndarray
) -> np.ndarray:
    """Return log10(P(last | first, middle) / P(last)) for each of the sorted trigrams."""
    middles, bigrams, contexts, trigrams = (
        _TrieLevel(arrays, n) for n in ("middles", "bigrams", "contexts", "trigrams")
    )
    first, middle, last = trigram_words(keys)
    middle_node = middles.find(np.zeros(len(keys), np.int64), middle)
    context_node = contexts.find(middle_node, first)
    trigram_node = trigrams.find(context_node, last)
    bigram_node = bigrams.find(np.where(trigram_node < 0, middle_node, -1), last)

    found = (trigram_node >= 0) | (bigram_node >= 0)
    unigram_log_probs = np.log10(unigrams[last], out=np.zeros(len(keys)), where=found)
    lower_order_scores = np.where(
        bigram_node >= 0, bigrams.value(bigram_node), middles.value(middle_node)
    )
    return (
        np.where(
            trigram_node >= 0,
            trigrams.value(trigram_node),
            contexts.value(context_node) + lower_order_scores,
        )
        - unigram_log_probs
    )


class _TrieLevel:
    """One level of the trie, stored as consecutive groups of sibling nodes.

    `pointers` holds the start offset of each group. A node's label is its word id offset by the last label of the
    previous group, so labels increase monotonically across the level and a word is looked up relative to its context.
    """

    def __init__(self, arrays: Mapping[str, np.ndarray], name: str):
        self.pointers, self.labels = (
            EliasFano(_select_by_prefix(arrays, f"{name}.{part}."))
            for part in ("pointers", "labels")
        )
        self.codes = arrays[f"{name}.codes"]
        self.codebook = arrays[f"{name}.codebook"]

    def find(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the node for each (parent, word) pair, or -1 if missing. Consecutive duplicates are looked up once."""
        starts, run_lengths = find_runs((parents << WORD_BITS) | words)
        has_parent = parents[starts] >= 0
        parents = parents[starts[has_parent]]
        words = words[starts[has_parent]]
        group_starts, group_sizes = find_runs(parents)
        begin, end = self.pointers[
            np.stack([parents[group_starts], parents[group_starts] + 1])
        ]
        index, is_match = self.labels.successor(
            np.repeat(self.labels[begin], group_sizes) + words + 1
        )
        nodes = np.full(len(starts), -1)
        nodes[has_parent] = np.where(
            is_match & (index <= np.repeat(end, group_sizes)), index - 1, -1
        )
        return np.repeat(nodes, run_lengths)

    def value(self, nodes: np.ndarray) -> np.ndarray:
        """Return the log10 value of each node, or 0 for missing nodes."""
        return (
            self.codebook[self.codes[nodes]] * (nodes >= 0)
            if len(self.codes)
            else np.zeros(len(nodes))
        )


def _encode_level(
    name: str, group_sizes: np.ndarray, words: np.ndarray, values: np.ndarray
) -> dict[str, np.ndarray]:
    pointers = group_offsets(group_sizes)
    non_empty = group_sizes > 0
    labels = (
        np.repeat(
            group_offsets(words[pointers[1:][non_empty] - 1] + 1)[:-1],
            group_sizes[non_empty],
        )
        + words
        + 1
    )
    log_values = np.log10(values)
    log_min, log_range = (
        (log_values.min(), np.ptp(log_values)) if len(log_values) else (0, 0)
    )
    codes = np.rint(
        (log_values - log_min) * ((_QUANTIZATION_LEVELS - 1) / (log_range or 1))
    ).astype(np.uint8)
    arrays = {
        "codes": codes,
        "codebook": np.bincount(codes, log_values) / np.maximum(np.bincount(codes), 1),
    }
    for part, sequence in (("pointers", pointers), ("labels", np.append(0, labels))):
        arrays |= {
            f"{part}.{field}": array
            for field, array in encode_monotone(sequence).items()
        }
    return {f"{name}.{field}": array for field, array in arrays.items()}


def _select_by_prefix(
    arrays: Mapping[str, np.ndarray], prefix: str
) -> dict[str, np.ndarray]:
    return {
        name.removeprefix(prefix): array
        for name, array in arrays.items()
        if name.startswith(prefix)
    }


def frequency_spectrum(counts: np.ndarray) -> np.ndarray:
    """Return the counts of counts from 0 to `MAX_SPECTRUM_COUNT`. The last bin includes all larger counts."""
    return np.bincount(
        np.minimum(counts, MAX_SPECTRUM_COUNT), minlength=MAX_SPECTRUM_COUNT + 1
    )


def estimate_discounts(counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for one n-gram order from its counts."""
    return spectrum_discounts(frequency_spectrum(counts))


def spectrum_discounts(spectrum: np.ndarray) -> np.ndarray:
    """Compute the discounts for counts of 1, 2 and 3+ (Chen and Goodman, 1999), clipped so 0 < discount < count."""
    frequency = spectrum[1:MAX_SPECTRUM_COUNT] + 1.0
    count = np.arange(1, 4)
    discounts = (
        count
        - (count + 1)
        * frequency[0]
        / (frequency[0] + 2 * frequency[1])
        * frequency[1:]
        / frequency[:-1]
    )
    return np.clip(discounts, 0.5, count - 0.01)


def _interpolate(
    counts: np.ndarray,
    discounts: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    lower_order_probs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the interpolated probability of each n-gram and the backoff weight of each context."""
    ngram_discounts = discounts[np.minimum(counts, 3) - 1]
    totals = np.add.reduceat(counts, starts)
    backoffs = np.add.reduceat(ngram_discounts, starts) / totals
    return (counts - ngram_discounts) / np.repeat(totals, sizes) + np.repeat(
        backoffs, sizes
    ) * lower_order_probs, backoffs


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
