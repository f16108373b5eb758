"""Suffix arrays in linear time by grouping suffixes on their Lyndon prefixes."""

from __future__ import annotations

from collections import Counter


def suffix_array(text: bytes | list[int]) -> list[int]:
    """Starts of all suffixes in order. The last symbol must be smaller than all others.

    First every suffix joins the group of its longest Lyndon prefix. Groups are taken from the largest
    down; each member looks up the nearest earlier suffix of a smaller group, whose prefix it extends, and
    suffixes extended more often move to a higher group. Then the smallest suffix is known, and each suffix,
    in order, gives the next places in their groups to the suffixes that it decides: the one before it and
    its chain of smaller predecessors.
    """
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place = [0] * n
    group = [0] * n
    start = 0
    for at, i in enumerate(order):
        if text[i] != text[order[start]]:
            start = at
        place[i] = at
        group[i] = start
    size = Counter(group)
    smaller = [-1] * n
    end = n
    while end:
        first = group[order[end - 1]]
        extended: dict[int, int] = {}
        for i in order[first:end] if end - first == 1 else sorted(order[first:end]):
            p = i - 1
            while p >= 0 and group[p] >= first:
                p = smaller[p]
            smaller[i] = p
            if p >= 0:
                extended[p] = extended.get(p, 0) + 1
        end = first
        if len(extended) == 1:
            rounds = [extended]
        else:
            by_count: dict[int, list[int]] = {}
            for p, times in extended.items():
                by_count.setdefault(times, []).append(p)
            rounds = [by_count[times] for times in sorted(by_count, reverse=True)]
        for moving in rounds:
            moved: dict[int, int] = {}
            for p in moving:
                old = group[p]
                size[old] -= 1
                last = old + size[old]
                other, here = order[last], place[p]
                order[here], order[last] = other, p
                place[other], place[p] = here, last
                moved[old] = moved.get(old, 0) + 1
            for p in moving:
                old = group[p]
                new = old + size[old]
                if new != old:
                    group[p] = new
                    size[new] = size.get(new, 0) + 1
            for old, count in moved.items():
                if not size[old]:
                    size[old] = count
    out = [-1] * n
    free = list(range(n))
    done = bytearray(n)
    out[0] = n - 1
    done[n - 1] = 1
    for at in range(n):
        i = out[at] - 1
        while i >= 0 and not done[i]:
            own = group[i]
            out[free[own]] = i
            free[own] += 1
            done[i] = 1
            i = smaller[i]
    return out
