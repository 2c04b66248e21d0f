"""Suffix arrays by grouping, in linear time and without recursion.

Suffixes are grouped by their longest Lyndon prefix. Groups are taken from the largest to the
smallest; each suffix points at the previous one in a smaller group, and suffixes pointed at move
to groups of their own, since their common prefix just grew by the current one. In the end the
groups hold equal Lyndon prefixes in order, and one pass upwards puts each group's members in
order by what follows them.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: list[int]) -> list[int]:
    """Start positions of all suffixes of ``symbols`` in order; a suffix comes before its extensions."""
    n = len(symbols) + 1
    # the end counts as a suffix of its own, smaller than all others
    text = np.append(np.asarray(symbols, dtype=np.int64), np.int64(-1) if not len(symbols) else np.min(symbols) - 1)
    order = np.argsort(text, kind="stable")
    ranked = text[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    ends = np.append(first[1:], n)
    group = np.empty(n, dtype=np.int64)
    group[order] = np.repeat(first, ends - first)
    members = {int(a): order[a:b].tolist() for a, b in zip(first, ends, strict=True)}
    start_at_end = dict(zip((ends - 1).tolist(), first.tolist(), strict=True))
    return _order(_group(group.tolist(), members, start_at_end), n)


def _group(group: list[int], members: dict[int, list[int]], start_at_end: dict[int, int]) -> tuple[list[int], list[int]]:
    """Refine groups of equal first symbols to groups of equal Lyndon prefixes. Returns each suffix's group (the
    group's first place in the order) and the previous smaller suffix."""
    previous = [-1] * len(group)
    last = len(group) - 1
    while last > 0:
        start = start_at_end[last]
        pointed: dict[int, int] = {}
        for i in sorted(s for s in members.pop(start) if group[s] == start):
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = previous[j]
            previous[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for j, times in pointed.items():
            moved.setdefault((-times, group[j]), []).append(j)
        for (_, old), suffixes in sorted(moved.items()) if len(moved) > 1 else moved.items():
            end = _end_of(old, members)
            new = end + 1 - len(suffixes)
            if new != old:
                members[old, "end"] = new - 1
                start_at_end[new - 1] = old
                start_at_end[end] = new
                members[new] = suffixes
                members[new, "end"] = end
                for j in suffixes:
                    group[j] = new
        last = start - 1
    return group, previous


def _end_of(start: int, members: dict) -> int:
    end = members.get((start, "end"))
    return start + len(members[start]) - 1 if end is None else end


def _order(found: tuple[list[int], list[int]], n: int) -> list[int]:
    """Put each group's suffixes in order by the rank of what follows their Lyndon prefix."""
    group, previous = found
    free, order, placed = list(range(n)), [n - 1] + [-1] * (n - 1), [False] * n
    placed[n - 1] = True
    for i in range(n):
        j = order[i] - 1
        while j >= 0 and not placed[j]:
            placed[j] = True
            at = group[j]
            order[free[at]] = j
            free[at] += 1
            j = previous[j]
    return order[1:]


def longest_repeats(symbols: list[int], order: list[int]) -> np.ndarray:
    """For each position, how many symbols from there on also occur elsewhere in a row."""
    n = len(order)
    rank, out, common = [0] * n, [0] * n, 0
    for r, i in enumerate(order):
        rank[i] = r
    for i in range(n):
        r = rank[i]
        if not r:
            common = 0
            continue
        j = order[r - 1]
        while i + common < n and j + common < n and symbols[i + common] == symbols[j + common]:
            common += 1
        if common > out[i]:
            out[i] = common
        if common > out[j]:
            out[j] = common
        if common:
            common -= 1
    return np.array(out, dtype=np.int64)
