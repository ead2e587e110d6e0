"""Check whether two sequences are within an edit distance, using banded bit-parallel alignment (Hyyrö, 2003)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_INITIAL_BAND_WIDTH = 64
_MAX_CELLS_PER_BATCH = 2**20
_PADDING_SYMBOL = 2**40


def max_edit_distance(
    longer_length: int | np.ndarray, similarity: float
) -> int | np.ndarray:
    """Return the largest edit count with ``1 - edits / longer_length >= similarity``, allowing for rounding error."""
    return np.floor((1 - similarity) * longer_length + 1e-9).astype(np.int64)


def are_similar(left: np.ndarray, right: np.ndarray, similarity: float) -> bool:
    """Return whether two sequences of 32-bit symbols meet the edit similarity threshold.

    The band starts narrow and widens only as needed, so near-duplicates are cheap to compare even when long.
    It is never widened if the symbol counts alone rule out a match.
    """
    longer, shorter = sorted((left, right), key=len, reverse=True)
    limit = int(max_edit_distance(len(longer), similarity))
    longer, shorter = _strip_common_affixes(longer, shorter)
    band_width = min(_INITIAL_BAND_WIDTH, limit)
    while not within_edits(longer, shorter, band_width):
        if band_width == limit or _count_unmatched_symbols(longer, shorter) > limit:
            return False
        band_width = min(4 * band_width, limit)
    return True


def _strip_common_affixes(
    longer: np.ndarray, shorter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Strip the common prefix and suffix from two sequences. This does not change their edit distance."""
    for _ in ("beginning", "ending"):
        common_length = np.append(longer[: len(shorter)] != shorter, True).argmax()
        longer = longer[common_length:][::-1]
        shorter = shorter[common_length:][::-1]
    return longer, shorter


def _count_unmatched_symbols(longer: np.ndarray, shorter: np.ndarray) -> int:
    """Return the size of the multiset difference ``longer - shorter``, a lower bound on the edit distance."""
    _, symbol_ids = np.unique(np.concatenate([longer, shorter]), return_inverse=True)
    return int(
        np.bincount(symbol_ids, np.repeat([1, -1], [len(longer), len(shorter)]))
        .clip(0)
        .sum()
    )


def within_edits(longer: np.ndarray, shorter: np.ndarray, limit: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``limit``.

    Any such alignment stays within a diagonal band of the DP matrix. Two bit vectors, with one bit per diagonal,
    hold the positive and negative vertical deltas of the current column. The distance is tracked along the diagonal
    that ends in the last cell, where it never decreases.
    """
    distance = len(longer) - len(shorter)
    if distance > limit or not len(shorter):
        return distance <= limit
    margin = (limit - distance) // 2
    width = distance + 2 * margin + 1
    band_mask = (1 << width) - 1
    final_diagonal = 1 << (distance + margin)
    vert_neg = (1 << margin) - 1
    vert_pos = band_mask ^ vert_neg
    for match_mask in _iter_match_masks(longer, shorter, margin, width):
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        ) & band_mask
        if not diag_zero & final_diagonal:
            distance += 1
            if distance > limit:
                return False
        horiz_pos = vert_neg | (band_mask ^ (diag_zero | vert_pos))
        horiz_neg = diag_zero & vert_pos
        diag_zero >>= 1
        vert_pos = horiz_neg | (band_mask ^ (diag_zero | horiz_pos))
        vert_neg = diag_zero & horiz_pos
    return True


def _iter_match_masks(
    longer: np.ndarray, shorter: np.ndarray, margin: int, width: int
) -> Iterator[int]:
    """For each symbol in ``shorter``, yield a bitmask of the band diagonals where it matches ``longer``."""
    padded = np.full(len(longer) + 2 * margin, _PADDING_SYMBOL)
    padded[margin : margin + len(longer)] = longer
    windows = sliding_window_view(padded, width)
    batch_size = math.ceil(_MAX_CELLS_PER_BATCH / width)
    mask_bytes = math.ceil(width / 8)
    for start in range(0, len(shorter), batch_size):
        matches = (
            windows[start : start + batch_size]
            == shorter[start : start + batch_size, None]
        )
        packed = np.packbits(matches, axis=1, bitorder="little").tobytes()
        for offset in range(0, len(packed), mask_bytes):
            yield int.from_bytes(packed[offset : offset + mask_bytes], "little")
