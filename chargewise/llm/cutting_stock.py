"""How to cut lengths from bars of one size: the cutting-stock problem by column generation.

A pattern says how many pieces of each length go on one bar. The linear program finds how often to use
each pattern so that all demand is met with the fewest bars. It starts with one pattern per length; then,
again and again, its prices tell what a piece of each length is worth, a knapsack over these prices finds the
best new pattern, and the program takes it in, until no pattern is worth noticeably more than a bar.

The input is a histogram of lengths, so the work depends on the number of different lengths only.
"""

from __future__ import annotations

import numpy as np

#: The program may use this share of bars more than the best one.
TOLERANCE = 0.002
#: Passes are cut off here in any case; a plan is valid after any number of them.
PASSES_PER_LENGTH = 20


def best_pattern(prices: np.ndarray, lengths: np.ndarray, bar: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern, by dynamic programming over the room on the bar."""
    order = np.argsort(lengths)
    lengths_up, prices_up = lengths[order], prices[order]
    fitting = np.searchsorted(lengths_up, np.arange(bar + 1), side="right").tolist()
    value, took = np.zeros(bar + 1), np.full(bar + 1, -1)
    for room in range(1, bar + 1):
        value[room] = value[room - 1]
        if n := fitting[room]:
            worth = value[room - lengths_up[:n]] + prices_up[:n]
            best = worth.argmax()
            if worth[best] > value[room]:
                value[room], took[room] = worth[best], order[best]
    pattern, room = np.zeros(len(lengths), np.int64), bar
    while room > 0:
        if took[room] < 0:
            room -= 1
        else:
            pattern[took[room]] += 1
            room -= lengths[took[room]]
    return float(value[bar]), pattern


def relaxed_plan(lengths: np.ndarray, demand: np.ndarray, bar: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per row) and how often to use each; the use may be fractional."""
    basis = np.diag(bar // lengths)  # a pattern per column
    inverse = np.diag(1 / (bar // lengths))
    # Slightly uneven demand keeps the program from going round in circles where patterns tie.
    uneven = demand + 1e-3 * np.modf(np.arange(1, len(demand) + 1) * 0.6180339887)[0]
    use = (inverse * uneven).sum(axis=1)
    for _ in range(PASSES_PER_LENGTH * len(lengths)):
        # If no pattern is worth more than v bars, the bars in use are at most v times the fewest possible.
        value, pattern = best_pattern(inverse.sum(axis=0), lengths, bar)
        if value <= 1 + TOLERANCE:
            break
        direction = (inverse * pattern).sum(axis=1)
        up = direction > 1e-9
        ratios = np.full(len(use), np.inf)
        ratios[up] = np.maximum(use[up], 0) / direction[up]
        leaves = int(ratios.argmin())
        basis[:, leaves] = pattern
        inverse[leaves] /= direction[leaves]
        others = np.arange(len(use)) != leaves
        inverse[others] -= np.outer(direction[others], inverse[leaves])
        use = (inverse * uneven).sum(axis=1)
    return basis.T, np.maximum(use, 0)


def cutting_plan(lengths: np.ndarray, demand: np.ndarray, bar: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and whole numbers of bars that hold at least the demand.

    ``lengths`` differ from each other and lie from 1 to ``bar``; ``demand`` counts the pieces of each.
    The linear program's use of each pattern is rounded down, and the few pieces left go on further bars, each
    filled with the longest pieces that fit.
    """
    if not len(lengths):
        return np.empty((0, 0), np.int64), np.empty(0, np.int64)
    patterns, use = relaxed_plan(lengths, demand, bar)
    use = np.floor(use + 1e-6).astype(np.int64)
    left = np.maximum(demand - use @ patterns, 0)
    by_length = np.argsort(-lengths)
    more = []
    while left.any():
        pattern, room = np.zeros(len(lengths), np.int64), bar
        for i in by_length:
            pattern[i] = min(left[i], room // lengths[i])
            room -= pattern[i] * lengths[i]
        more.append(pattern)
        left -= pattern
    patterns = np.vstack([patterns, *more])
    use = np.append(use, np.ones(len(more), np.int64))
    return patterns[use > 0], use[use > 0]
