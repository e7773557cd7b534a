"""Suffix arrays by linear grouping.

Every suffix starts with a Lyndon word: the part before the next smaller
suffix. First, suffixes are grouped by that word. Groups are processed from the
largest to the smallest; each suffix of a group points to the nearest suffix
before it in a smaller group, whose own word it extends. Suffixes so extended
leave their group for a new one right behind it, those extended more often
going further back.

Then the order within the groups is read off. The suffixes are emitted in
ascending order; a suffix that is emitted decides the order of those whose
words end where it begins, so each of these takes the next place in its group.
Nothing is renamed and sorted again.
"""

from __future__ import annotations

from collections import Counter

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``symbols`` (whole numbers above 0) in ascending order."""
    n = len(symbols)
    if n == 0:
        return np.zeros(0, np.int64)
    # Position 0 stands for "no suffix before", position n + 1 for the empty suffix, smaller than all others.
    order = np.argsort(symbols, kind="stable") + 1
    ranked = symbols[order - 1]
    begins = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    ends = np.append(begins[1:], n)
    group = np.empty(n + 2, np.int64)  # the group's first place in the result names it
    group[order] = np.repeat(begins, ends - begins) + 1
    group[0], group[n + 1] = -1, 0
    group = group.tolist()
    places = order.tolist()
    members: list = [None] * (n + 2)  # by group; some may have left for another group since
    end_of, begin_at = [0] * (n + 2), [0] * (n + 2)  # a group's end, and the group that ends at a place
    for b, e in zip(begins.tolist(), ends.tolist()):
        members[b + 1], end_of[b + 1], begin_at[e + 1] = places[b:e], e + 1, b + 1
    before = [0] * (n + 2)

    def split(old: int, leaving: list[int]) -> None:
        end = end_of[old]
        new = end - len(leaving)
        if new != old:  # else the whole group was extended alike
            for j in leaving:
                group[j] = new
            members[new] = leaving
            end_of[new] = end
            end_of[old] = begin_at[end] = new
            begin_at[new] = old

    upto = n + 1
    while upto > 1:
        start = begin_at[upto]
        own = members[start]
        members[start] = None
        if upto - start == 1:
            i = own[0] if len(own) == 1 else next(i for i in own if group[i] == start)
            j = i - 1
            while group[j] >= start:
                j = before[j]
            before[i] = j
            if j and end_of[group[j]] - group[j] > 1:
                split(group[j], [j])
            upto = start
            continue
        own = sorted(i for i in own if group[i] == start)
        for i in own:
            j = i - 1
            while group[j] >= start:
                j = before[j]
            before[i] = j
        extended = [before[i] for i in own if before[i]]
        if len(extended) == 1:
            split(group[extended[0]], extended)
            upto = start
            continue
        moved: dict[tuple[int, int], list[int]] = {}
        for j, times in Counter(extended).items():
            moved.setdefault((-times, group[j]), []).append(j)
        for key in sorted(moved):  # those extended most often first, to the far end of their group
            split(key[1], moved[key])
        upto = start

    result = [0] * (n + 1)
    result[0] = n + 1
    next_place = list(range(n + 2))  # by group
    placed = bytearray(n + 2)
    for k in range(n + 1):
        j = result[k] - 1
        while j > 0 and not placed[j]:
            name = group[j]
            place = next_place[name]
            next_place[name] = place + 1
            result[place] = j
            placed[j] = 1
            j = before[j]
    return np.array(result[1:], np.int64) - 1
