"""Prefix filtering for word sets, with words ordered rarest first and prefixes computed map-side.

Word frequencies are counted in a fixed number of hash slots, so every task can hold the counts and ranking words does
not require shuffling them. Hash collisions overestimate frequencies. This can add candidate pairs but never drops any,
because the prefix filter is correct for any ordering that is consistent across all sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from creaseline.llm.arrays import (
    binary_array,
    group_offsets,
    chunk_slices,
    list_array,
    group_indices,
    concat_ranges,
    raw_bytes,
)

SLOTS = 2**20
_BLOCKS = 64
_EARLIER_WORDS = 4


def explode_prefix_words(
    sets: DataFrame, threshold: float, num_slots: int = SLOTS
) -> DataFrame:
    """Explode each `set` into one row per prefix `word`, with `left` counting the words from it to the end of the set.

    If two sets differ in `class` and their overlap is at least the fraction `threshold` of the larger set, both get a
    row for their first common word. A word may be pruned if it occurs in the prefixes of only one class, so a large
    group of near duplicates produces rows only where it could match another class. `earlier` holds the last few words
    emitted for the set before this one, which lets a join deduplicate candidate pairs. `num_slots` must be a multiple
    of 64.
    """

    def quantize_counts(counts: np.ndarray) -> np.ndarray:
        return np.rint(4 * np.log2(counts + 1))

    log_counts = _aggregate_slots(
        sets,
        lambda chunk: (chunk["set"].flatten().to_numpy() % num_slots, 1),
        np.add,
        num_slots,
        quantize_counts,
    )

    def extract_prefixes(
        chunk: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = chunk["set"].flatten().to_numpy()
        sizes = pc.list_value_length(chunk["set"]).to_numpy()
        row_idx = group_indices(sizes)
        remaining = -concat_ranges(-sizes, sizes)
        sorted_words = words[
            np.lexsort((words, log_counts[words % num_slots], row_idx))
        ]
        in_prefix = remaining >= sizes[row_idx] * threshold - 1e-6
        return row_idx[in_prefix], sorted_words[in_prefix], remaining[in_prefix]

    def extract_class_bits(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        row_idx, words, _ = extract_prefixes(chunk)
        classes = chunk["class"].to_numpy()[row_idx]
        return np.append(words % num_slots * 2, words % num_slots * 2 + 1), np.append(
            classes, ~classes
        )

    # A slot contains multiple classes if and only if some bit is set in one class id and clear in another.
    has_multiple_classes = _aggregate_slots(
        sets,
        extract_class_bits,
        np.bitwise_or,
        2 * num_slots,
        lambda bits: (bits[::2] & bits[1::2]) != 0,
    ).view(bool)

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _split_batches(batches):
            row_idx, words, remaining = extract_prefixes(chunk)
            is_candidate = has_multiple_classes[words % num_slots]
            row_idx = row_idx[is_candidate]
            words = words[is_candidate]
            remaining = remaining[is_candidate]
            positions = np.arange(len(words))
            lookback = np.minimum(
                positions - np.searchsorted(row_idx, row_idx), _EARLIER_WORDS
            )
            earlier_words = list_array(
                words[concat_ranges(positions - lookback, lookback)],
                group_offsets(lookback),
            )
            rows = chunk.drop_columns("set").take(row_idx)
            yield pa.record_batch(
                [*rows.columns, words, remaining, earlier_words], schema.names
            )

    schema = (
        sets.drop("set")
        .selectExpr("*", "0L AS word", "0L AS left", "array(bigint(NULL)) AS earlier")
        .schema
    )
    return sets.mapInArrow(explode_batches, schema)


def _aggregate_slots(
    sets: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray | int]],
    combine: np.ufunc,
    num_slots: int,
    finalize: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each slot's values from `extract_entries` with `combine`, starting at 0, then `finalize` them into bytes.

    Per-partition tables are merged and finalised by block on the executors, so the 64-bit values are never collected
    to the driver.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        table = np.zeros(num_slots, np.int64)
        for chunk in _split_batches(batches):
            combine.at(table, *extract_entries(chunk))
        for block_id, block in enumerate(np.split(table, _BLOCKS)):
            used_slots = np.flatnonzero(block)
            cells = np.column_stack(
                [used_slots + block_id * len(block), block[used_slots]]
            )
            yield pa.record_batch({"block": [block_id], "cells": [cells.tobytes()]})

    def merge_block(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block = np.zeros(num_slots // _BLOCKS, np.int64)
        for batch in batches:
            used_slots, values = (
                raw_bytes(batch["cells"])[0].view(np.int64).reshape(-1, 2).T
            )
            combine.at(block, used_slots % len(block), values)
        yield pa.record_batch(
            {
                "block": [key[0].as_py()],
                "values": [finalize(block).astype(np.uint8).tobytes()],
            }
        )

    partial_aggregates = sets.mapInArrow(
        aggregate_partition, "block BIGINT, cells BINARY"
    )
    table = np.tile(
        finalize(np.zeros(num_slots // _BLOCKS, np.int64)).astype(np.uint8),
        (_BLOCKS, 1),
    )
    for block_id, values in (
        partial_aggregates.groupBy("block")
        .applyInArrow(merge_block, "block BIGINT, values BINARY")
        .collect()
    ):
        table[block_id] = np.frombuffer(values, np.uint8)
    return table.ravel()


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = group_offsets(pc.list_value_length(batch["set"]).to_numpy())
        yield from (
            batch[row_slice]
            for row_slice in chunk_slices(
                binary_array(batch["set"].flatten().to_numpy(), offsets)
            )
        )
