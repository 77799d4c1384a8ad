"""Depth-limited most-significant-digit (MSD) radix sort of suffixes."""

from __future__ import annotations

import numpy as np

from modelyard.llm.arrays import singleton_mask, group_start_mask
from modelyard.llm.texts import Texts

_DIGIT_BYTES = 8


def sort_suffixes(
    texts: Texts, starts: np.ndarray, is_group_start: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes, within the buckets marked by ``is_group_start``.

    Each pass reads the next digit of the suffixes that are still tied, and reorders only the groups in which that
    digit differs. Returns the sort order and a mask of group starts; suffixes in a group share all ``depth`` bytes.
    """
    digit_view = texts.eight_bytes()
    order = np.arange(len(starts))
    is_group_start = is_group_start.copy()
    tied = np.flatnonzero(~singleton_mask(is_group_start))
    positions = starts[tied]
    tied_start_mask = is_group_start[tied]
    for offset in range(0, depth, _DIGIT_BYTES):
        digits = digit_view[offset:][positions] >> np.uint64(
            8 * max(offset + _DIGIT_BYTES - depth, 0)
        )
        differs = group_start_mask(digits) & ~tied_start_mask
        if not differs.any():
            continue
        group_ids = np.cumsum(tied_start_mask)
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[differs]] = True
        rows = np.flatnonzero(needs_sort[group_ids])
        sorted_rows = rows[np.lexsort((digits[rows], group_ids[rows]))]
        order[tied[rows]], positions[rows] = (
            order[tied[sorted_rows]],
            positions[sorted_rows],
        )
        tied_start_mask[rows] |= group_start_mask(digits[sorted_rows])
        is_group_start[tied[rows]] = tied_start_mask[rows]
        still_tied = ~singleton_mask(tied_start_mask)
        tied = tied[still_tied]
        positions = positions[still_tied]
        tied_start_mask = tied_start_mask[still_tied]
    return order, is_group_start
