"""Similarity links inside one block of sets, found with a signature tree."""

from __future__ import annotations

from functools import cached_property

import numpy as np

LEAF = 32


class Sets:
    """Distinct token sets of a block: sorted ``uint64`` arrays, with a bitmap of hashed tokens for each.

    ``spare`` is the number of tokens that share a bit with another token of
    their set, so the overlap of two sets is at most the number of bits they
    share plus the smaller ``spare``.
    """

    def __init__(self, tokens: list[np.ndarray]):
        self.tokens = tokens
        self.size = np.array([len(t) for t in tokens], np.int64)
        words = 1 << max(0, int(self.size.max()) * 4 // 64).bit_length()
        self.bits = np.zeros((len(tokens), words), np.uint64)
        for row, t in zip(self.bits, tokens):
            at = t & np.uint64(words * 64 - 1)
            np.bitwise_or.at(row, (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63)))
        self.spare = self.size - np.bitwise_count(self.bits).sum(1, dtype=np.int64)

    @cached_property
    def common(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens that several sets have, as small numbers, set after set; where each set starts; a mark for each token."""
        _, token, count = np.unique(np.concatenate(self.tokens), return_inverse=True, return_counts=True)
        several = count[token] > 1
        starts = np.r_[0, np.cumsum(several)][np.r_[0, np.cumsum(self.size)]]
        return token[several], starts, np.zeros(len(count), np.int32)

    def shared(self, i: int, others: np.ndarray) -> np.ndarray:
        """How many tokens set ``i`` shares with each of ``others``, which ascend."""
        token, starts, mark = self.common
        own = token[starts[i] : starts[i + 1]]
        mark[own] = 1
        low, high = starts[others], starts[others + 1]
        # The last mark belongs to no set: it closes the last range.
        found = np.append(mark.take(token[low[0] : high[-1]]), np.int32(0))
        mark[own] = 0
        ranges = np.column_stack((low, high)).ravel() - low[0]
        return np.where(high > low, np.add.reduceat(found, ranges)[::2], 0)


class Node:
    """A range of sets: their combined bitmap, smallest and largest size, and largest ``spare``."""

    __slots__ = ("bits", "children", "high", "low", "rows", "spare")

    def __init__(self, sets: Sets, rows: np.ndarray):
        self.rows = rows
        self.bits = np.bitwise_or.reduce(sets.bits[rows], axis=0)
        self.low, self.high = int(sets.size[rows].min()), int(sets.size[rows].max())
        self.spare = int(sets.spare[rows].max())
        half = len(rows) // 2
        self.children = [Node(sets, rows[:half]), Node(sets, rows[half:])] if len(rows) > LEAF else []


def linked_pairs(
    tokens: list[np.ndarray], percent: int, skip: np.ndarray | None = None, every: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Both ends of every pair of rows whose Jaccard similarity is at least ``percent`` / 100.

    Two sets link when ``100 * |A & B| >= percent * |A | B|``. Each pair is returned
    once; those marked in the symmetric matrix ``skip`` are left out. A pair of nodes
    is passed over when their sizes or bitmaps rule out any link between them. Without
    ``every``, so is one whose sets are all connected by pairs found before: the
    result then connects all linked sets, but lacks other pairs.
    """
    none = np.zeros(0, np.int64)
    if len(tokens) < 2:
        return none, none
    # Sets alike in size and smallest token stand together, which keeps combined bitmaps sparse.
    order = np.lexsort((np.array([len(t) for t in tokens]), [t[0] for t in tokens]))
    sets = Sets([tokens[i] for i in order])
    wanted = np.triu(np.ones((len(order), len(order)), bool) if skip is None else ~skip[np.ix_(order, order)], 1)
    root = Node(sets, np.arange(len(order)))
    group = None if every else np.arange(len(order))
    todo, left, right = [(root, root)], [none], [none]
    while todo:
        a, b = todo.pop()  # the rows of ``a`` are those of ``b`` or stand before them
        if group is not None and (group[a.rows] == group[b.rows[0]]).all() and (group[b.rows] == group[b.rows[0]]).all():
            continue
        if not _possible(a, b, percent):
            continue
        if a is b and a.children:
            x, y = a.children
            todo += [(x, y), (y, y), (x, x)]
        elif a.children and (not b.children or len(a.rows) >= len(b.rows)):
            todo += [(x, b) for x in a.children]
        elif b.children:
            todo += [(a, x) for x in b.children]
        else:
            for i, others in _linked(sets, a.rows, b.rows, wanted, percent, group):
                left.append(np.full(len(others), i))
                right.append(others)
    return order[np.concatenate(left)], order[np.concatenate(right)]


def _possible(a: Node, b: Node, percent: int) -> bool:
    if 100 * a.high < percent * b.low or 100 * b.high < percent * a.low:
        return False
    overlap = int(np.bitwise_count(a.bits & b.bits).sum(dtype=np.int64)) + min(a.spare, b.spare)
    return (100 + percent) * overlap >= percent * (a.low + b.low)


def _linked(
    sets: Sets, a: np.ndarray, b: np.ndarray, wanted: np.ndarray, percent: int, group: np.ndarray | None
) -> list[tuple[int, np.ndarray]]:
    """For rows of ``a`` the rows of ``b`` linked with them, among the ``wanted`` pairs.

    If ``group`` is given, only pairs of different groups count, and linked groups are merged in it.
    """
    found = []
    for i in a.tolist():
        others = b[wanted[i, b]]
        if group is not None:
            others = others[group[others] != group[i]]
        size = sets.size[others]
        others = others[(100 * size >= percent * sets.size[i]) & (100 * sets.size[i] >= percent * size)]
        if not len(others):
            continue
        most = np.bitwise_count(sets.bits[i] & sets.bits[others]).sum(1, dtype=np.int64) + np.minimum(sets.spare[i], sets.spare[others])
        others = others[(100 + percent) * most >= percent * (sets.size[i] + sets.size[others])]
        if not len(others):
            continue
        shared = sets.shared(i, others)
        others = others[100 * shared >= percent * (sets.size[i] + sets.size[others] - shared)]
        if len(others):
            found.append((i, others))
            if group is not None:
                group[np.isin(group, group[others])] = group[i]
    return found


def first_connected(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the first row that it is connected with over the given pairs, or itself."""
    first = np.arange(n)
    while True:
        low = np.minimum(first[left], first[right])
        new = first.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == first).all():
            return first
        first = new
