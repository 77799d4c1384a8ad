"""A suffix array over a shard of token ids, with vectorised binary search for multiple patterns."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from modelyard.llm.arrays import (
    singleton_mask,
    group_start_mask,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
)

# Marks the end of a text or a token absent from all patterns. It sorts before all tokens and never matches.
SENTINEL = -1


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array over ``tokens``. ``order`` holds the non-sentinel positions in sorted suffix order."""

    tokens: np.ndarray
    order: np.ndarray

    @classmethod
    def build(cls, tokens: np.ndarray) -> SuffixArray:
        """Build by prefix doubling, re-sorting only tied suffixes each round. ``tokens`` must end with a sentinel."""
        n = len(tokens)
        order = np.flatnonzero(tokens != SENTINEL)
        ranks = np.arange(n)
        active = np.arange(len(order))
        keys = tokens[order]
        prefix_length = 1
        while len(active):
            sort_indices = np.argsort(keys)
            order[active] = positions = order[active[sort_indices]]
            is_group_start = group_start_mask(keys[sort_indices])
            group_starts = np.maximum.accumulate(active * is_group_start)
            ranks[positions] = n + group_starts
            tied = np.flatnonzero(~singleton_mask(is_group_start))
            active = active[tied]
            keys = group_starts[tied] * (2 * n) + ranks[positions[tied] + prefix_length]
            prefix_length = 2 * prefix_length
        return cls(tokens, order)

    def longest_matches(
        self, patterns: np.ndarray, item_ids: np.ndarray, min_lengths: np.ndarray
    ) -> np.ndarray:
        """Find maximal matches for all suffixes of ``patterns``, a concatenation of sentinel-terminated items.

        ``item_ids`` maps each position to its item, and ``min_lengths`` gives each item's minimum match length. The
        result has four rows: item id, position in the shard, position in ``patterns`` and match length. It has one
        column per match that is not contained in a longer match of the same item.
        """
        query_starts = np.flatnonzero(patterns != SENTINEL)
        widths = min_lengths[item_ids[query_starts]]
        low = np.zeros_like(query_starts)
        high = np.full_like(query_starts, len(self.order))
        for depth in range(widths.max(initial=0)):
            active = np.flatnonzero((low < high) & (depth < widths))
            targets = patterns[query_starts[active] + depth]
            bounds = (low[active], high[active], depth)
            low[active], high[active] = self._bisect(*bounds, targets), self._bisect(
                *bounds, targets + (targets != SENTINEL)
            )
        query_starts, widths, low, high = np.stack([query_starts, widths, low, high])[
            :, low < high
        ]

        # The first and last windows of matches alternate along each diagonal, so they pair up by index.
        first_windows, positions = self._breaks(
            patterns, query_starts, low, high, np.full_like(widths, -1)
        )
        last_windows, _ = self._breaks(patterns, query_starts, low, high, widths)
        matches = np.stack(
            [
                item_ids[first_windows],
                positions,
                first_windows,
                last_windows - first_windows + min_lengths[item_ids[first_windows]],
            ]
        )
        matches = matches[
            :, np.lexsort((first_windows, -matches[3], positions, matches[0]))
        ]
        ends = matches[0] * len(self.tokens) + matches[1] + matches[3]
        return matches[:, group_start_mask(np.maximum.accumulate(ends))]

    def _breaks(
        self,
        patterns: np.ndarray,
        query_starts: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        shifts: np.ndarray,
    ) -> np.ndarray:
        """Return the (query start, shard position) pairs in each range whose tokens differ at offset ``shifts``.

        Pairs are ordered by diagonal. Each range is sorted once by the token at that offset, which avoids
        materialising the much larger set of matching pairs.
        """
        (range_lows, range_highs, range_shifts), range_ids = np.unique(
            [low, high, shifts], axis=1, return_inverse=True
        )
        sizes = range_highs - range_lows
        base = int(patterns.max(initial=0)) + 2
        positions = self.order[ranges(range_lows, sizes)]
        keys = (
            lengths_to_segment_ids(sizes) * base
            + self.tokens[positions + np.repeat(range_shifts, sizes)]
        )
        keys, positions = np.sort(keys), positions[np.argsort(keys)]

        targets = patterns[query_starts + shifts]
        offsets = lengths_to_offsets(sizes)
        equal_starts, equal_ends = np.searchsorted(
            keys, range_ids * base + [targets, targets + (targets != SENTINEL)]
        )
        starts = np.concatenate([offsets[range_ids], equal_ends])
        counts = np.concatenate([equal_starts, offsets[range_ids + 1]]) - starts
        pairs = np.stack(
            [
                np.repeat(np.tile(query_starts, 2), counts),
                positions[ranges(starts, counts)],
            ]
        )
        return pairs[:, np.lexsort((pairs[0], pairs[1] - pairs[0]))]

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Find each target's lower bound at offset ``depth``. Suffixes in a range must share their first ``depth`` tokens."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_below = self.tokens[self.order[mid] + depth] < targets[active]
            low[active[is_below]], high[active[~is_below]] = (
                mid[is_below] + 1,
                mid[~is_below],
            )
            active = active[low[active] < high[active]]
        return low
