"""Suffix arrays built group by group, in linear time and without recursion.

Suffixes are first grouped by the Lyndon word that they start with.  The groups
are worked through in descending order: each suffix points to the closest
earlier suffix of a lower group, and suffixes that are pointed to move up into a
group of their own, as their Lyndon word just grew.  After that, one pass in
ascending order puts each suffix into the next free place of its group and
follows the pointers from there.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> list[int]:
    """The starts of all suffixes of ``symbols`` in ascending order; a shorter suffix precedes its extensions."""
    n = len(symbols) + 1  # with an end mark below every symbol
    text = np.append(symbols.astype(np.int64) + 1, 0) if len(symbols) else np.zeros(1, np.int64)
    order = np.argsort(text, kind="stable")
    ranked = text[order]
    firsts = np.maximum.accumulate(np.where(np.r_[True, ranked[1:] != ranked[:-1]], np.arange(n), 0))
    group = np.empty(n, np.int64)
    group[order] = firsts
    sizes = np.bincount(firsts, minlength=n).tolist()
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    order, group, place = order.tolist(), group.tolist(), place.tolist()

    lower = [-1] * n
    high = n
    while high:
        start = group[order[high - 1]]
        pointed: dict[int, int] = {}
        for i in sorted(order[start:high]) if high - start > 1 else (order[start],):
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = lower[j]
            lower[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        # Those pointed to most often move furthest; each old group gives up its own.
        moves: dict[tuple[int, int], list[int]] = {}
        for j, times in pointed.items():
            moves.setdefault((-times, group[j]), []).append(j)
        for _, old in sorted(moves) if len(moves) > 1 else moves:
            moved = moves[_, old]
            if len(moved) == sizes[old]:
                continue
            end = old + sizes[old]
            sizes[old] -= len(moved)
            new = end - len(moved)
            sizes[new] = len(moved)
            for j in moved:
                end -= 1
                at, other = place[j], order[end]
                order[at], place[other] = other, at
                order[end], place[j] = j, end
                group[j] = new
        high = start

    free = list(range(n))
    sorted_suffixes = [-1] * n
    sorted_suffixes[0] = n - 1
    done = bytearray(n)
    done[n - 1] = 1
    for i in range(n):
        j = sorted_suffixes[i] - 1
        while j >= 0 and not done[j]:
            at = group[j]
            sorted_suffixes[free[at]] = j
            free[at] += 1
            done[j] = 1
            j = lower[j]
    return sorted_suffixes[1:]
