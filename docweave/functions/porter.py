"""English stemming by Porter's suffix-stripping algorithm (Porter, 1980).

The rules follow the published paper: a letter other than a, e, i, o, u is a
consonant, and so is y unless it follows a consonant; every other character
(digits, apostrophes, letters of other scripts) counts as a consonant. In each
of steps 2 to 4 only the longest matching suffix is considered.
"""

from __future__ import annotations

_VOWELS = frozenset("aeiou")


def _consonant(w: str, i: int) -> bool:
    c = w[i]
    if c in _VOWELS:
        return False
    if c == "y":
        return i == 0 or not _consonant(w, i - 1)
    return True


def _measure(w: str, end: int) -> int:
    """m in [C](VC)^m[V] for the prefix w[:end]."""
    i, m = 0, 0
    while i < end and _consonant(w, i):
        i += 1
    while i < end:
        while i < end and not _consonant(w, i):
            i += 1
        if i >= end:
            break
        while i < end and _consonant(w, i):
            i += 1
        m += 1
    return m


def _has_vowel(w: str, end: int) -> bool:
    return any(not _consonant(w, i) for i in range(end))


def _double_consonant(w: str, end: int) -> bool:
    return end >= 2 and w[end - 1] == w[end - 2] and _consonant(w, end - 1)


def _cvc(w: str, end: int) -> bool:
    return (
        end >= 3
        and _consonant(w, end - 3)
        and not _consonant(w, end - 2)
        and _consonant(w, end - 1)
        and w[end - 1] not in "wxy"
    )


# Suffix rules of steps 2, 3 and 4 of the paper, in its order.
STEP2 = (
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"),
    ("eli", "e"), ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"),
    ("ator", "ate"), ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"),
    ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
)
STEP3 = (
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"),
    ("ical", "ic"), ("ful", ""), ("ness", ""),
)
STEP4 = (
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
    "ent", "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
)


def _longest(w: str, suffixes) -> str | None:
    best = None
    for s in suffixes:
        if w.endswith(s) and (best is None or len(s) > len(best)):
            best = s
    return best


def _replace_if(w: str, rules, min_m: int) -> str:
    table = dict(rules)
    s = _longest(w, table)
    if s is not None and _measure(w, len(w) - len(s)) > min_m:
        return w[: len(w) - len(s)] + table[s]
    return w


def porter_stem(word: str) -> str:
    w = word
    # Step 1a
    if w.endswith("sses") or w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s"):
        w = w[:-1]
    # Step 1b
    extra = False
    if w.endswith("eed"):
        if _measure(w, len(w) - 3) > 0:
            w = w[:-1]
    elif w.endswith("ed") and _has_vowel(w, len(w) - 2):
        w, extra = w[:-2], True
    elif w.endswith("ing") and _has_vowel(w, len(w) - 3):
        w, extra = w[:-3], True
    if extra:
        if w.endswith("at") or w.endswith("bl") or w.endswith("iz"):
            w += "e"
        elif _double_consonant(w, len(w)) and w[-1] not in "lsz":
            w = w[:-1]
        elif _measure(w, len(w)) == 1 and _cvc(w, len(w)):
            w += "e"
    # Step 1c
    if w.endswith("y") and _has_vowel(w, len(w) - 1):
        w = w[:-1] + "i"
    # Steps 2 and 3
    w = _replace_if(w, STEP2, 0)
    w = _replace_if(w, STEP3, 0)
    # Step 4
    s = _longest(w, STEP4)
    if s is not None:
        stem_end = len(w) - len(s)
        if _measure(w, stem_end) > 1 and (s != "ion" or (stem_end > 0 and w[stem_end - 1] in "st")):
            w = w[:stem_end]
    # Step 5a
    if w.endswith("e"):
        m = _measure(w, len(w) - 1)
        if m > 1 or (m == 1 and not _cvc(w, len(w) - 1)):
            w = w[:-1]
    # Step 5b
    if _measure(w, len(w)) > 1 and _double_consonant(w, len(w)) and w.endswith("l"):
        w = w[:-1]
    return w
