"""K-way merge using a loser tree (Knuth, The Art of Computer Programming, 5.4.1)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import Any

_EXHAUSTED = (True,)


def merge_runs(runs: Sequence[Iterable[Any]]) -> Iterator[Any]:
    """Merge sorted runs in ascending order, using one comparison per tree level for each item.

    Each internal node stores the run that lost the comparison there. When the winning run advances to its next item,
    only the comparisons on the path from its leaf to the root are repeated.
    """
    k = len(runs)
    if not k:
        return
    sources = [((False, item) for item in run) for run in runs]
    heads = [next(source, _EXHAUSTED) for source in sources]
    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = sorted(
            winners[2 * node : 2 * node + 2], key=heads.__getitem__
        )
    winner = winners[1]
    while heads[winner] != _EXHAUSTED:
        yield heads[winner][1]
        heads[winner] = next(sources[winner], _EXHAUSTED)
        node = k + winner
        while node := node // 2:
            if heads[losers[node]] < heads[winner]:
                winner, losers[node] = losers[node], winner
