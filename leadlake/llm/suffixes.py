"""Suffix arrays by the linear grouping construction."""

from __future__ import annotations


def suffix_array(text: bytes) -> list[int]:
    """The starts of all suffixes of ``text`` in lexicographic order.

    Suffixes are grouped by first byte.  Going through the groups from the
    highest down, what a group's suffixes begin with is appended to the
    beginnings of the suffixes they follow, found by previous-smaller
    pointers, and those move up into groups of their own.  In the end a group
    shares its longest Lyndon prefix, so the order within it is that of the
    suffixes behind the prefix, which are smaller and known by then.
    """
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, start, end = [0] * n, [0] * n, [0] * n
    first = 0
    for i, suffix in enumerate(order):
        place[suffix] = i
        if i and text[suffix] != text[order[i - 1]]:
            end[first] = i - 1
            first = i
        start[suffix] = first
    if n:
        end[first] = n - 1
    before = [-1] * n
    top = n - 1
    while top >= 0:
        low = start[order[top]]
        followed: dict[int, int] = {}
        for suffix in order[low:top + 1]:
            p = suffix - 1
            while p >= 0 and start[p] > low:
                p = before[p]
            before[suffix] = p
        for suffix in order[low:top + 1]:
            p = before[suffix]
            while p >= 0 and start[p] == low:
                p = before[p]
            before[suffix] = p
            if p >= 0:
                followed[p] = followed.get(p, 0) + 1
        top = low - 1
        by_times: dict[int, list[int]] = {}
        for p, times in followed.items():
            by_times.setdefault(times, []).append(p)
        for times in sorted(by_times, reverse=True):
            moved: dict[int, int] = {}
            for p in by_times[times]:
                group = start[p]
                last = end[group]
                moved.setdefault(group, last)
                other, at = order[last], place[p]
                order[last], order[at] = p, other
                place[p], place[other] = last, at
                end[group] = last - 1
            for group, last in moved.items():
                new = end[group] + 1
                for i in range(new, last + 1):
                    start[order[i]] = new
                end[new] = last
    free = list(range(n))
    result = [-1] * n
    placed = bytearray(n)
    for i in range(-1, n):
        suffix = (n if i < 0 else result[i]) - 1
        while suffix >= 0 and not placed[suffix]:
            placed[suffix] = 1
            group = start[suffix]
            result[free[group]] = suffix
            free[group] += 1
            suffix = before[suffix]
    return result
