"""Elias-Fano encoding of non-decreasing integers (Elias, 1974; Vigna, 2013), with vectorised in-place queries.

The low bits of each value are bit-packed unchanged. A value at index i with high bits h sets bit h + i + 1 of a bit
vector. The i-th one therefore gives that value's high bits, and the h-th zero marks the start of the bucket for h.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from creaseline.llm.arrays import group_offsets

_BLOCK_BITS = 512


def encode_monotone(values: np.ndarray) -> dict[str, np.ndarray]:
    """Encode sorted values as the arrays read by `EliasFano`. Requires at least one value, all in [0, 2 ** 56]."""
    values = values.astype("<i8")
    low_width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
    low_bits = np.unpackbits(
        values.view(np.uint8).reshape(-1, 8), axis=1, count=low_width, bitorder="little"
    )
    max_high = int(values[-1]) >> low_width
    high_bits = np.zeros(
        ((max_high + len(values) + 3) // _BLOCK_BITS + 1, _BLOCK_BITS), bool
    )
    high_bits.ravel()[(values >> low_width) + np.arange(1, len(values) + 1)] = True
    return {
        "shape": np.array([low_width, max_high]),
        "low": np.concatenate(
            [np.packbits(low_bits, bitorder="little"), np.zeros(8, np.uint8)]
        ),
        "high": np.packbits(high_bits, bitorder="little"),
        "ones_before": group_offsets(np.count_nonzero(high_bits, axis=1)),
    }


class EliasFano:
    """An encoded sequence supporting random access and successor search. Queries read only the blocks they need."""

    def __init__(self, arrays: Mapping[str, np.ndarray]):
        self._width, self._top = arrays["shape"].tolist()
        self._low_mask = (1 << self._width) - 1
        # View as overlapping 64-bit words, one per byte offset, so any value's low bits fit within a single word.
        self._low_words = np.ndarray(
            (len(arrays["low"]) - 7,), "<i8", arrays["low"], strides=(1,)
        )
        self._blocks = arrays["high"].reshape(-1, _BLOCK_BITS // 8)
        self._ones_before = arrays["ones_before"]

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (
            (self._select(indices, ones=True) - indices - 1) << self._width
        ) | self._low(indices)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match."""
        high = np.minimum(values >> self._width, self._top + 1)
        low = values & self._low_mask
        zero_ranks = np.stack([high, high + 1])
        start, end = self._select(zero_ranks, ones=False) - zero_ranks
        exact_match = np.zeros(len(values), bool)
        active = np.flatnonzero(start < end)
        while len(active):
            middle = (start[active] + end[active]) >> 1
            diff = self._low(middle) - low[active]
            below = diff < 0
            start[active[below]], end[active[~below]] = (
                middle[below] + 1,
                middle[~below],
            )
            exact_match[active[diff == 0]] = True
            active = active[start[active] < end[active]]
        return start, exact_match

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return (self._low_words[bit_offsets >> 3] >> (bit_offsets & 7)) & self._low_mask

    def _select(self, ranks: np.ndarray, *, ones: bool) -> np.ndarray:
        """Return the bit position for each rank: select1 if `ones` is true, otherwise select0."""
        block_ranks = (
            self._ones_before
            if ones
            else np.arange(len(self._ones_before)) * _BLOCK_BITS - self._ones_before
        )
        block_idx = np.searchsorted(block_ranks, ranks, "right") - 1
        skipped = np.ones(len(self._blocks), bool)
        skipped[block_idx] = False
        blocks = self._blocks[~skipped]
        positions = np.flatnonzero(
            np.unpackbits(blocks if ones else ~blocks, bitorder="little").view(bool)
        )
        ranks_skipped = np.cumsum(np.diff(block_ranks) * skipped)
        bits_skipped = np.cumsum(skipped) * _BLOCK_BITS
        return positions[ranks - ranks_skipped[block_idx]] + bits_skipped[block_idx]
