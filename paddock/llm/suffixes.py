"""Suffix arrays by linear grouping.

The construction first groups suffixes by their longest Lyndon prefix and
then emits the order within every group, without renaming and sorting a
reduced text.

*Grouping.*  Suffixes start out grouped by their first symbol.  Groups are
taken in descending order.  When a group is taken, its prefix is final.  The
nearest earlier suffix of a smaller group (the previous smaller pointer) is
a parent: its own prefix ends where the member begins, so it grows by the
member's prefix, once for each member that points to it.  Grown parents move
to the upper end of their group and form a new one there.

*Emitting.*  A suffix is its Lyndon prefix followed by the next smaller
suffix.  Going through the result from the smallest suffix on, everything
whose next smaller suffix is the current one takes the next free place of its
group; those are found along the previous smaller pointers.
"""

from __future__ import annotations

import gc

import numpy as np


def _lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """For each suffix the first place of its group, and its previous smaller pointer."""
    order = np.argsort(symbols, kind="stable")
    ranked = symbols[order]
    first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    starts = np.repeat(first, np.diff(np.r_[first, len(symbols)]))
    group = np.empty(len(symbols), np.int64)
    group[order] = starts
    place = np.empty(len(symbols), np.int64)
    place[order] = np.arange(len(symbols))
    ends = dict(zip(first.tolist(), np.r_[first[1:], len(symbols)].tolist(), strict=True))
    order, group, place = order.tolist(), group.tolist(), place.tolist()
    smaller = [-1] * len(order)

    high = len(order)
    while high > 0:
        low = group[order[high - 1]]
        members = order[low:high] if high - low == 1 else sorted(order[low:high])
        children: dict[int, int] = {}
        for i in members:
            p = i - 1
            while p >= 0 and group[p] >= low:
                p = smaller[p]
            smaller[i] = p
            if p >= 0:
                children[p] = children.get(p, 0) + 1
        by_count: dict[int, list[int]] = {}
        for p, n in children.items():
            by_count.setdefault(n, []).append(p)
        for n in sorted(by_count, reverse=True):
            moved: dict[int, list[int]] = {}
            for p in by_count[n]:
                g = group[p]
                end = ends[g] = ends[g] - 1
                other, here = order[end], place[p]
                order[here], place[other] = other, here
                order[end], place[p] = p, end
                moved.setdefault(g, []).append(p)
            for g, parents in moved.items():
                start = ends[g]
                for p in parents:
                    group[p] = start
                ends[start] = start + len(parents)
        high = low
    return group, smaller


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``symbols`` in ascending order.

    The last symbol must be smaller than all others and occur once.
    """
    if len(symbols) < 2:
        return np.arange(len(symbols))
    collecting = gc.isenabled()
    gc.disable()  # or each of the many small tables makes it go through the long lists again
    try:
        group, smaller = _lyndon_groups(symbols)
    finally:
        if collecting:
            gc.enable()
    free = list(range(len(group)))
    placed = bytearray(len(group))
    out = [0] * len(group)
    out[0] = len(group) - 1
    placed[-1] = 1
    for r in range(len(out)):
        j = out[r] - 1
        while j >= 0 and not placed[j]:
            g = group[j]
            out[free[g]] = j
            free[g] += 1
            placed[j] = 1
            j = smaller[j]
    return np.array(out)
