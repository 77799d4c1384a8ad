"""Recompression (Jeż, 2016): iteratively replace runs and pairs of symbols with new symbols.

Whether two adjacent symbols merge depends only on their values. Every occurrence of a word window is therefore parsed
identically except at its boundaries, where a symbol may merge with one outside. Dropping those boundary symbols in
every round leaves the window's *core*, which is shared by all its occurrences.

A new symbol's id is a hash of its parts. Every task therefore assigns the same id in the same round, without
building or joining a global symbol dictionary.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np

from modelyard.llm.arrays import group_start_mask, group_starts_and_sizes

# Run compression drops both boundary symbols of a core, and runs are rare, so three pair rounds follow each run round.
_ROUNDS_PER_CYCLE = 4


@dataclass(frozen=True)
class Round:
    """The result of one compression round: merge masks for the input symbols, and the new symbol ids in ``names``."""

    opens: np.ndarray
    may_join_previous: np.ndarray
    may_join_next: np.ndarray
    names: np.ndarray


def compress_runs(symbols: np.ndarray) -> Round:
    """Replace each maximal run of a repeated symbol with a single new symbol."""
    is_group_start = group_start_mask(symbols)
    run_starts, lengths = group_starts_and_sizes(is_group_start)
    merged = symbols[run_starts]
    runs = np.flatnonzero(lengths > 1)
    merged[runs] = _hash_pair(merged[runs], lengths[runs].astype(np.uint64))
    all_true = np.ones(len(symbols), bool)
    return Round(is_group_start, all_true, all_true, merged)


def compress_pairs(symbols: np.ndarray, round_no: int) -> Round:
    """Partition the alphabet into left and right symbols, seeded by ``round_no``, and merge each left-right pair."""
    is_left = _hash_pair(symbols, np.uint64(round_no)) >= np.uint64(2**63)
    pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    is_group_start = np.ones(len(symbols), bool)
    merged = symbols.copy()
    is_group_start[pair_starts + 1] = False
    merged[pair_starts] = _hash_pair(symbols[pair_starts], symbols[pair_starts + 1])
    return Round(is_group_start, ~is_left, is_left, merged[is_group_start])


def core_symbols(
    symbols: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of word ``symbols``, compute a symbol that lies inside it and is shared by identical windows.

    Compression continues while the core spans at least half the window. The shortest prefix of that last core that
    spans half the window is then hashed into one symbol. Adjacent windows often share it, so the result is run-length
    encoded: each run's symbol, its first start position, and its window count, which is at most ``window``.
    """
    min_span = (window + 1) // 2
    offsets = np.arange(len(symbols) + 1)
    low, high = starts, starts + window
    runs = [(symbols[:0], starts[:0], starts[:0])]
    for round_no in count():
        if not len(starts):
            return tuple(map(np.concatenate, zip(*runs, strict=True)))
        step = (
            compress_pairs(symbols, round_no)
            if round_no % _ROUNDS_PER_CYCLE
            else compress_runs(symbols)
        )
        merged_idx = np.cumsum(step.opens) - 1
        new_offsets = offsets[np.append(step.opens, True)]
        new_low = (merged_idx + step.may_join_previous)[low]
        new_high = (merged_idx + ~step.may_join_next)[high - 1]
        active = new_offsets[new_high] - new_offsets[new_low] >= min_span

        done = np.flatnonzero(~active)
        run_idx, sizes = group_starts_and_sizes(
            group_start_mask(low[done], starts[done] - np.arange(len(done)))
        )
        runs.append(
            (
                _leading_symbols(symbols, offsets, low[done[run_idx]], min_span),
                starts[done[run_idx]],
                sizes,
            )
        )
        symbols = step.names
        offsets = new_offsets
        starts = starts[active]
        low = new_low[active]
        high = new_high[active]


def _leading_symbols(
    symbols: np.ndarray, offsets: np.ndarray, starts: np.ndarray, n_words: int
) -> np.ndarray:
    """Hash the shortest symbol sequence that spans at least ``n_words`` words from each index in ``starts``."""
    hashes = symbols[starts]
    rows = np.arange(len(starts))
    next_idx = starts + 1
    targets = offsets[starts] + n_words
    while len(rows):
        pending = np.flatnonzero(offsets[next_idx] < targets)
        rows = rows[pending]
        next_idx = next_idx[pending]
        targets = targets[pending]
        hashes[rows] = _hash_pair(hashes[rows], symbols[next_idx])
        next_idx += 1
    return hashes


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # Odd multipliers from the SplitMix64 generator.
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))
