"""Edit distance for fuzzy matching: optimal string alignment in code points."""

from __future__ import annotations


def osa_distance(a: str, b: str, limit: int | None = None) -> int:
    """Insertions, deletions, substitutions and adjacent swaps, each costing 1;
    no substring is edited twice. Returns ``limit + 1`` early once the distance
    is known to exceed ``limit``."""
    if a == b:
        return 0
    la, lb = len(a), len(b)
    if limit is not None and abs(la - lb) > limit:
        return limit + 1
    prev2 = None
    prev = list(range(lb + 1))
    for i in range(1, la + 1):
        cur = [i] + [0] * lb
        ai = a[i - 1]
        for j in range(1, lb + 1):
            cost = 0 if ai == b[j - 1] else 1
            v = min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + cost)
            if i > 1 and j > 1 and ai == b[j - 2] and a[i - 2] == b[j - 1]:
                v = min(v, prev2[j - 2] + 1)
            cur[j] = v
        if limit is not None and min(cur) > limit:
            return limit + 1
        prev2, prev = prev, cur
    return prev[lb]
