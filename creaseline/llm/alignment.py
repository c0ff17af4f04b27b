"""Banded, bit-parallel edit distance, computed one column at a time (Ukkonen, 1985; Myers, 1999)."""

from __future__ import annotations

import numpy as np

_INITIAL_BAND_WIDTH = 32
_COLUMNS_PER_BLOCK = 128


def within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most `max_distance`.

    The banded distance is an upper bound, so the band stops widening as soon as the result is within the threshold.
    """
    if len(left) == len(right) and np.count_nonzero(left != right) <= max_distance:
        return True
    left, right = _strip_common_affixes(left, right)
    if (
        max(len(left), len(right)) - _multiset_intersection_size(left, right)
        > max_distance
    ):
        return False
    band_width = min(abs(len(left) - len(right)) + _INITIAL_BAND_WIDTH, max_distance)
    while banded_distance(left, right, band_width) > max_distance:
        if band_width == max_distance:
            return False
        band_width = min(8 * band_width, max_distance)
    return True


def banded_distance(rows: np.ndarray, columns: np.ndarray, band_width: int) -> int:
    """Return the edit distance if it is at most `band_width`, otherwise an upper bound.

    The sequence lengths must differ by at most `band_width`.
    """
    # Bit i of `vp` / `vn` marks a +1 / -1 vertical delta from row first_row + i to the next; `score` is at `first_row`.
    first_row = last_row = score = vp = vn = 0
    for start in range(0, len(columns), _COLUMNS_PER_BLOCK):
        block = columns[start : start + _COLUMNS_PER_BLOCK]
        shift = max(start - band_width, 0) - first_row
        dropped_mask = (1 << shift) - 1
        score += (
            (vp & dropped_mask).bit_count()
            - (vn & dropped_mask).bit_count()
            + len(block)
        )
        first_row += shift
        retained_mask = (1 << (last_row - first_row)) - 1
        last_row = min(start + len(block) + band_width, len(rows))
        band_mask = (1 << (last_row - first_row)) - 1
        vp = (vp >> shift) | (band_mask ^ retained_mask)
        vn = vn >> shift

        for packed in np.packbits(
            block[:, None] == rows[first_row:last_row], axis=1, bitorder="little"
        ):
            match_mask = int.from_bytes(packed.tobytes(), "little")
            diagonal_zero = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
            hp = ((vn | ~(diagonal_zero | vp)) << 1) | 1
            hn = (vp & diagonal_zero) << 1
            vp = (hn | ~(diagonal_zero | hp)) & band_mask
            vn = hp & diagonal_zero & band_mask
    return score + vp.bit_count() - vn.bit_count() + len(rows) - last_row


def _strip_common_affixes(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Strip the common prefix and suffix from both sequences, which does not change their edit distance."""
    for _ in range(2):
        min_length = min(len(left), len(right))
        prefix_length = np.append(
            left[:min_length] != right[:min_length], True
        ).argmax()
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    return left, right


def _multiset_intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the multiset intersection, an upper bound on the number of matches in any alignment."""
    left, right = np.sort(left), np.sort(right)
    match_indices = (
        np.searchsorted(right, left)
        + np.arange(len(left))
        - np.searchsorted(left, left)
    )
    return np.count_nonzero(match_indices < np.searchsorted(right, left, "right"))
