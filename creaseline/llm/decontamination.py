"""Detect benchmark contamination in training text using spaced seeds (Ma, Tromp and Li, 2002; Kucherov et al., 2005).

A mask hashes the words at its 1s and ignores those at its 0s, so substitutions at the 0s do not change the hash.
Benchmark and corpus are joined on these hashes, and each candidate match is verified against its surrounding words.
A size-bounded Bloom filter removes nearly all unmatched corpus hashes before the join, with no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
)

from creaseline.llm.arrays import binary_array, chunk_slices, hash_windows, raw_bytes
from creaseline.llm.frames import join_results, document_key, staged, sanitize_text
from creaseline.llm.words import split_words

_FILTER_BITS_PER_SEED = 256
_MAX_FILTER_ADDRESS_BITS = 27


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks that guarantee at least one hit in any `window` words with at most `substitutions` mismatches."""

    masks: tuple[str, ...] = ("11111111", "1011111", "1110001101")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        placements = [
            {start + offset for offset in offsets}
            for offsets in self.offsets
            for start in range(self.window - offsets[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(f"no mask survives substitutions at {mismatches}")

    @property
    def offsets(self) -> list[list[int]]:
        """The offsets of the 1s in each mask."""
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]


DEFAULT_SEEDS = SpacedSeeds()


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    seeds: SpacedSeeds = DEFAULT_SEEDS,
    min_item_words: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a `contaminated` flag and an `overlaps` array of `item_id`, `first_word` and `last_word` per matched item.

    `benchmark` has the columns `item_id` and `text`. A document matches an item if the two share an aligned window of
    `seeds.window` words with at most `seeds.substitutions` mismatches: by default, 11 of 13 words must match.
    Shorter items must match in full, and items under `min_item_words` words are ignored as too short to be evidence.
    Matching ignores case and punctuation, and word positions are zero-based.

    Null and empty texts on either side never match, and an empty benchmark flags no documents. Texts are never
    truncated. All rows are returned, including those with null or duplicate ids; duplicate items count once.
    """
    if min_item_words < min(map(len, seeds.masks)):
        raise ValueError("items of min_item_words must have room for a mask")
    items = benchmark.select(
        col("item_id").alias("key"), sanitize_text("text").alias("text")
    )
    min_matches = least("words", lit(seeds.window - seeds.substitutions)).alias(
        "needed"
    )
    item_seeds = _explode_seeds(
        items, seeds, lambda hashes: np.arange(len(hashes))
    ).filter(col("words") >= min_item_words)
    item_seeds = item_seeds.select(
        "seed", col("key").alias("item_id"), col("around").alias("in_item"), min_matches
    )
    item_seeds = staged(item_seeds.distinct())

    key = document_key(id_column, text_column)
    texts = docs.select(key.alias("key"), sanitize_text(text_column).alias("text"))
    candidates = _explode_seeds(texts, seeds, _build_bloom_filter(item_seeds)).join(
        item_seeds, "seed"
    )
    compared = candidates.withColumn(
        "overlap", _match_windows("around", "in_item", "needed", seeds.window)
    )
    spans = (
        compared.filter("overlap.found")
        .groupBy("key", "item_id")
        .agg(
            F.min(col("position") + col("overlap.first")).alias("first_word"),
            F.max(col("position") + col("overlap.last")).alias("last_word"),
        )
    )
    overlaps = sort_array(collect_list(struct("item_id", "first_word", "last_word")))
    doc_overlaps = staged(spans.groupBy("key").agg(overlaps.alias("overlaps")))
    return join_results(
        docs,
        key,
        doc_overlaps,
        lambda result: {
            "contaminated": result.isNotNull(),
            "overlaps": coalesce(result["overlaps"], array()),
        },
    )


def _explode_seeds(
    texts: DataFrame,
    seeds: SpacedSeeds,
    seed_filter: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return one row per mask and position selected by `seed_filter`.

    The `around` column holds the hashes of the surrounding words, zero-padded beyond the text boundaries.
    """
    context_offsets = np.arange(1 - seeds.window, seeds.window)

    def generate_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in chunk_slices(batch["text"])
        ):
            words = split_words(chunk["text"])
            words = words.respelled(
                pc.replace_substring_regex(
                    pc.utf8_lower(words.vocabulary), r"[^\pL\pN]+", ""
                )
            )
            hashes = words.hashes()
            for mask_idx, offsets in enumerate(seeds.offsets):
                seed_hashes = hash_windows(hashes, offsets) + np.uint64(mask_idx)
                selected = seed_filter(seed_hashes)
                for pos in np.array_split(selected, 1 + len(selected) // 2**16):
                    rows = np.searchsorted(words.bounds, pos, "right") - 1
                    in_bounds = pos + offsets[-1] < words.bounds[rows + 1]
                    pos, rows = pos[in_bounds], rows[in_bounds]
                    start = words.bounds[rows]
                    stop = words.bounds[rows + 1]
                    ctx_pos = pos[:, None] + context_offsets
                    context = hashes.take(ctx_pos, mode="clip") * (
                        (ctx_pos >= start[:, None]) & (ctx_pos < stop[:, None])
                    )
                    packed = binary_array(
                        context.ravel(), np.arange(len(pos) + 1) * len(context_offsets)
                    )
                    columns = [
                        chunk["key"].take(rows),
                        stop - start,
                        pos - start,
                        seed_hashes[pos].view(np.int64),
                        packed,
                    ]
                    yield pa.record_batch(
                        columns, ["key", "words", "position", "seed", "around"]
                    )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        generate_seeds,
        f"key {key_type}, words BIGINT, position BIGINT, seed BIGINT, around BINARY",
    )


def _build_bloom_filter(item_seeds: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter of the seeds (at most 16 MiB), as a function returning the indices of possible matches."""
    address_bits = min(
        ((item_seeds.count() + 1) * _FILTER_BITS_PER_SEED).bit_length(),
        _MAX_FILTER_ADDRESS_BITS,
    )
    mask = 2**address_bits - 1
    shifts = (64 - address_bits, 64 - 2 * address_bits)
    probes = array(
        *(shiftrightunsigned("seed", shift).bitwiseAND(mask) for shift in shifts)
    )
    addresses = item_seeds.select(explode(probes).alias("address"))
    bit = expr("shiftleft(1L, int(address % 64))")
    cells = (
        addresses.groupBy(shiftright("address", 6).alias("cell"))
        .agg(bit_or(bit).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(2**address_bits // 64, np.int64)
    bitset[cells["cell"].to_numpy()] = cells["bits"].to_numpy()

    def is_set(hashes: np.ndarray, shift: int) -> np.ndarray:
        address = (hashes >> np.uint64(shift)).view(np.int64) & mask
        return (bitset[address >> 6] >> (address & 63)) & 1 == 1

    def find_candidates(hashes: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(is_set(hashes, shifts[0]))
        return candidates[is_set(hashes[candidates], shifts[1])]

    return find_candidates


def _match_windows(
    doc_context_column: str,
    item_context_column: str,
    min_matches_column: str,
    window: int,
) -> Column:
    """Check whether any window covering a seed hit has enough matching words.

    Returns a struct of `found` and the offsets of the `first` and `last` matching words relative to the hit.
    """

    def compare_contexts(
        left: pa.Array, right: pa.Array, min_matches: pa.Array
    ) -> pa.Array:
        doc_hashes, item_hashes = (
            raw_bytes(side)[0].view(np.uint64).reshape(-1, 2 * window - 1)
            for side in (left, right)
        )
        equal = (doc_hashes == item_hashes) & (doc_hashes != 0)
        window_masks = sum(
            np.eye(window, 2 * window - 1, offset, np.float32)
            for offset in range(window)
        )
        meets_threshold = equal @ window_masks.T >= min_matches.to_numpy()[:, None]
        matched = equal & (meets_threshold @ window_masks > 0)
        first = matched.argmax(axis=1) - (window - 1)
        last = (window - 1) - matched[:, ::-1].argmax(axis=1)
        return pa.StructArray.from_arrays(
            [matched.any(axis=1), first, last], ["found", "first", "last"]
        )

    compare_udf = arrow_udf(
        compare_contexts, "found BOOLEAN, first BIGINT, last BIGINT"
    )
    # Mark the UDF nondeterministic so the optimiser does not evaluate it in both the filter and the projection.
    return compare_udf.asNondeterministic()(
        doc_context_column, item_context_column, min_matches_column
    )
