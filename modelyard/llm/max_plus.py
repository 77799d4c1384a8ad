"""Find the best path through a chain of transfer matrices using a scan in the max-plus semiring."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the associative max-plus product: the best score per entry and exit state over all intermediate states."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_best_path(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the state at every boundary, including both endpoints, of the best path that starts and ends in state 0.

    The up-sweep multiplies adjacent matrices level by level. The down-sweep then uses the known entry and exit states
    of each product to select its intermediate state.
    """
    levels = [list(matrices)]
    while len(level := levels[-1]) > 1:
        levels.append(
            [*map(product, level[::2], level[1::2]), *level[len(level) // 2 * 2 :]]
        )
    if levels.pop()[0][0, 0] == -np.inf:
        raise ValueError("No path leads through the matrices.")
    states = [0, 0]
    for level in reversed(levels):
        level_states = []
        for i, entry_state in enumerate(states[:-1]):
            level_states.append(entry_state)
            if 2 * i + 1 < len(level):
                level_states.append(
                    int(
                        np.argmax(
                            level[2 * i][entry_state]
                            + level[2 * i + 1][:, states[i + 1]]
                        )
                    )
                )
        states = [*level_states, 0]
    return states
