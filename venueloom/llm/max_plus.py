"""Find the best path through a chain of transition matrices using a scan in the (max, +) semiring."""

from collections.abc import Sequence

import numpy as np


def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the max-plus product: the best score from each state before `left` to each after `right`."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_best_path(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the state at each matrix boundary on the best path that starts and ends in state 0.

    The product is associative, so adjacent matrices are reduced pairwise into a tree. A top-down
    pass then uses each node's start and end states to recover the state between its two children.
    """
    levels = [list(matrices)]
    while len(levels[-1]) > 1:
        children = levels[-1]
        unpaired = children[len(children) - len(children) % 2 :]
        levels.append([*map(product, children[::2], children[1::2]), *unpaired])
    states = [0, 0]
    for level in reversed(levels[:-1]):
        refined_states = states[:1]
        for node, (start_state, end_state) in enumerate(zip(states, states[1:])):
            if 2 * node + 1 < len(level):
                midpoint_scores = (
                    level[2 * node][start_state] + level[2 * node + 1][:, end_state]
                )
                refined_states.append(int(midpoint_scores.argmax()))
            refined_states.append(end_state)
        states = refined_states
    return states
