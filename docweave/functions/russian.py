"""Russian stemming by the Snowball Russian algorithm (Porter, 2001).

Endings are removed only inside RV, the part of the word after its first
vowel; derivational endings also need to lie in R2. Among each group of
endings only the longest one present is considered, and for the endings that
must follow а or я that letter has to lie in RV as well.
"""

from __future__ import annotations

_V = frozenset("аеиоуыэюя")

# Ending groups of the algorithm; "after а/я" groups need that preceding letter.
PERFECTIVE_GERUND_AFTER_A = ("в", "вши", "вшись")
PERFECTIVE_GERUND = ("ив", "ивши", "ившись", "ыв", "ывши", "ывшись")
ADJECTIVE = (
    "ее", "ие", "ые", "ое", "ими", "ыми", "ей", "ий", "ый", "ой", "ем", "им", "ым", "ом",
    "его", "ого", "ему", "ому", "их", "ых", "ую", "юю", "ая", "яя", "ою", "ею",
)
PARTICIPLE_AFTER_A = ("ем", "нн", "вш", "ющ", "щ")
PARTICIPLE = ("ивш", "ывш", "ующ")
REFLEXIVE = ("ся", "сь")
VERB_AFTER_A = (
    "ла", "на", "ете", "йте", "ли", "й", "л", "ем", "н", "ло", "но", "ет", "ют", "ны",
    "ть", "ешь", "нно",
)
VERB = (
    "ила", "ыла", "ена", "ейте", "уйте", "ите", "или", "ыли", "ей", "уй", "ил", "ыл",
    "им", "ым", "ен", "ило", "ыло", "ено", "ят", "ует", "уют", "ит", "ыт", "ены", "ить",
    "ыть", "ишь", "ую", "ю",
)
NOUN = (
    "а", "ев", "ов", "ие", "ье", "е", "иями", "ями", "ами", "еи", "ии", "и", "ией", "ей",
    "ой", "ий", "й", "иям", "ям", "ием", "ем", "ам", "ом", "о", "у", "ах", "иях", "ях",
    "ы", "ь", "ию", "ью", "ю", "ия", "ья", "я",
)
SUPERLATIVE = ("ейш", "ейше")
DERIVATIONAL = ("ост", "ость")


def _regions(w: str) -> tuple[int, int]:
    n = len(w)
    i = 0
    while i < n and w[i] not in _V:
        i += 1
    if i >= n:
        return n, n
    rv = i + 1
    i = rv
    while i < n and w[i] in _V:
        i += 1
    if i >= n:
        return rv, n
    i += 1
    while i < n and w[i] not in _V:
        i += 1
    if i >= n:
        return rv, n
    i += 1
    while i < n and w[i] in _V:
        i += 1
    if i >= n:
        return rv, n
    return rv, i + 1


def _find(w: str, rv: int, groups) -> tuple[int, bool] | None:
    """Start of the longest ending of ``groups`` inside RV, and whether it needs а/я."""
    best = None
    for endings, after_a in groups:
        for e in endings:
            start = len(w) - len(e)
            if start >= rv and w.endswith(e) and (best is None or start < best[0]):
                best = (start, after_a)
    return best


def _remove(w: str, rv: int, groups) -> str | None:
    hit = _find(w, rv, groups)
    if hit is None:
        return None
    start, after_a = hit
    if after_a and not (start - 1 >= rv and w[start - 1] in "ая"):
        return None
    return w[:start]


def russian_stem(word: str) -> str:
    w = word
    rv, r2 = _regions(w)
    # Step 1
    res = _remove(w, rv, ((PERFECTIVE_GERUND_AFTER_A, True), (PERFECTIVE_GERUND, False)))
    if res is not None:
        w = res
    else:
        res = _remove(w, rv, ((REFLEXIVE, False),))
        if res is not None:
            w = res
        res = _remove(w, rv, ((ADJECTIVE, False),))
        if res is not None:
            w = res
            res = _remove(w, rv, ((PARTICIPLE_AFTER_A, True), (PARTICIPLE, False)))
            if res is not None:
                w = res
        else:
            res = _remove(w, rv, ((VERB_AFTER_A, True), (VERB, False)))
            if res is None:
                res = _remove(w, rv, ((NOUN, False),))
            if res is not None:
                w = res
    # Step 2
    if w.endswith("и") and len(w) - 1 >= rv:
        w = w[:-1]
    # Step 3
    hit = _find(w, rv, ((DERIVATIONAL, False),))
    if hit is not None and hit[0] >= r2:
        w = w[: hit[0]]
    # Step 4
    hit = _find(w, rv, ((SUPERLATIVE, False), (("н", "ь"), False)))
    if hit is not None:
        ending = w[hit[0]:]
        if ending == "ь":
            w = w[:-1]
        elif ending == "н":
            if len(w) - 2 >= rv and w[-2] == "н":
                w = w[:-1]
        else:
            w = w[: hit[0]]
            if w.endswith("нн") and len(w) - 2 >= rv:
                w = w[:-1]
    return w
