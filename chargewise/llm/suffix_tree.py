"""Longest common extensions of two places in a sequence, in constant time, from a suffix tree."""

from __future__ import annotations

import numpy as np

#: Ends the sequence; smaller than every symbol.
END = 0


def _grow(symbols: list[int], base: int) -> tuple[dict[int, int], list[int], list[int]]:
    """Ukkonen's suffix tree of ``symbols``, which must close with ``END``.

    Returns the branches (``node * base + first symbol`` to child), and of each node its string depth and the start of
    its suffix, which is -1 for inner nodes. Node 0 is the root.
    """
    size = len(symbols)
    branches: dict[int, int] = {}
    begins, ends, links, depths, suffixes = [0], [0], [0], [0], [-1]
    # The active point: ``length`` symbols from ``edge`` on, below ``node``. ``suffix`` is the next to be closed.
    node = edge = length = suffix = 0
    for place, symbol in enumerate(symbols):
        unlinked = 0
        while suffix <= place:
            if not length:
                edge = place
            branch = node * base + symbols[edge]
            child = branches.get(branch)
            if child is None:
                above = node
            else:
                begin = begins[child]
                span = ends[child] - begin
                if length >= span:
                    node, edge, length = child, edge + span, length - span
                    continue
                if symbols[begin + length] == symbol:
                    length += 1
                    if unlinked:
                        links[unlinked] = node
                    break
                above = len(begins)
                begins.append(begin)
                ends.append(begin + length)
                links.append(0)
                depths.append(place - suffix)
                suffixes.append(-1)
                branches[branch] = above
                begins[child] = begin + length
                branches[above * base + symbols[begin + length]] = child
                branch = above * base + symbol
            branches[branch] = len(begins)
            begins.append(place)
            ends.append(size)
            links.append(0)
            depths.append(size - suffix)
            suffixes.append(suffix)
            if unlinked:
                links[unlinked] = above
            unlinked = above if child is not None else 0
            suffix += 1
            if node:
                node = links[node]
            elif length:
                length -= 1
                edge += 1
    return branches, depths, suffixes


class SuffixTree:
    """A suffix tree with its Euler tour, for sequences of integers above ``END``.

    The tour is kept as the order of the leaves and, between neighbours, the depth of the shallowest node that it passes,
    which is their lowest common ancestor. A table of minima over spans of 1, 2, 4, ... then answers any pair.
    """

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        self.base = int(symbols.max(initial=END)) + 1
        branches, depths, suffixes = _grow([*symbols.tolist(), END], self.base)
        keys = np.fromiter(branches.keys(), np.int64, len(branches))
        self._children = np.fromiter(branches.values(), np.int64, len(branches))
        self._parents, self._first = np.divmod(keys, self.base)
        self._depths, self._suffixes = np.array(depths), np.array(suffixes)
        self._above = np.zeros(len(depths), np.int64)
        self._above[self._children] = self._parents
        tour = self._tour(self._first)
        leaves = np.flatnonzero(self._suffixes[tour] >= 0)
        self.places = self._ranks(tour[leaves])
        # After a leaf, the tour goes on with a child of the ancestor that the leaf shares with the next one.
        lows = self._depths[self._above[tour[leaves[:-1] + 1]]]
        self._minima = [lows]
        while 2 ** len(self._minima) <= len(lows):
            half = 2 ** (len(self._minima) - 1)
            self._minima.append(np.minimum(self._minima[-1][:-half], self._minima[-1][half:]))

    def _tour(self, order: np.ndarray) -> np.ndarray:
        """All nodes as a walk from the root first meets them, with the children of a node in the given order."""
        # Children are taken from the end of the list, so they are laid down in reverse.
        ranked = np.lexsort((-order, self._parents))
        children = self._children[ranked].tolist()
        borders = np.searchsorted(self._parents[ranked], np.arange(len(self._depths) + 1)).tolist()
        waiting, met = [0], []
        while waiting:
            node = waiting.pop()
            met.append(node)
            begin, end = borders[node], borders[node + 1]
            if begin < end:
                waiting += children[begin:end]
        return np.array(met)

    def _ranks(self, leaves: np.ndarray) -> np.ndarray:
        ranks = np.empty(len(leaves), np.int64)
        ranks[self._suffixes[leaves]] = np.arange(len(leaves))
        return ranks

    def reversed_ranks(self) -> np.ndarray:
        """Rank of each suffix when larger symbols come first; ``END`` still comes before all others."""
        tour = self._tour(np.where(self._first == END, END, self.base - self._first))
        return self._ranks(tour[self._suffixes[tour] >= 0])

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many symbols are equal from each place in ``one`` and in ``other`` on; the places must differ."""
        a, b = self.places[one], self.places[other]
        begin, end = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((end - begin).astype(np.float64))[1] - 1
        found = np.empty(len(begin), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            found[at] = np.minimum(self._minima[k][begin[at]], self._minima[k][end[at] - 2 ** int(k)])
        return found


def next_smaller(ranks: np.ndarray) -> np.ndarray:
    """For each place, the next one with a smaller rank, or the number of places."""
    values, found, open_places = ranks.tolist(), [len(ranks)] * len(ranks), []
    for place, value in enumerate(values):
        while open_places and values[open_places[-1]] > value:
            found[open_places.pop()] = place
        open_places.append(place)
    return np.array(found)
