"""Cut texts into runs of fixed-length windows that share an anchor, so equal windows meet wherever they lie."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from docweave.llm.textbytes import Powers, mixed

GRAM = 16


class Runs(NamedTuple):
    """Run ``i``: the windows that start at ``first[i]`` to ``last[i]``; their common anchor lies at ``place[i]``, with hash ``anchor[i]``."""

    first: np.ndarray
    last: np.ndarray
    place: np.ndarray
    anchor: np.ndarray


def window_runs(data: np.ndarray, starts: np.ndarray, length: int) -> Runs:
    """All windows of ``length`` bytes inside the rows of ``data``, as runs.

    A window's anchor is its ``GRAM``-byte substring with the lowest hash, the leftmost of equal ones. It
    depends on the window's content alone, so equal windows have equal anchors at equal places. Neighbouring
    windows mostly share theirs.
    """
    n = len(data)
    if n < length:
        return Runs(*(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64)))
    Powers.reach(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * Powers.up[:n], out=sums[1:])
    grams = mixed((sums[GRAM:] - sums[:-GRAM]) * Powers.down[: n + 1 - GRAM])
    # The place in the low half breaks ties and survives the minimum.
    low = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    span, reach = length - GRAM + 1, 1
    while 2 * reach <= span:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if span > reach:
        low = np.minimum(low[: len(low) - (span - reach)], low[span - reach :])
    place = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    room = np.zeros(n + 1, np.int32)
    ends = np.maximum(starts[1:] - length + 1, starts[:-1])
    np.add.at(room, starts[:-1], 1)
    np.add.at(room, ends, -1)
    inside = np.cumsum(room)[: len(place)] > 0
    new = np.ones(len(place), bool)
    new[1:] = (place[1:] != place[:-1]) | ~inside[:-1]
    edges = starts[starts < len(place)]
    new[edges] = True
    first = np.flatnonzero(new & inside)
    stop = np.flatnonzero(np.r_[new[1:] | ~inside[1:], True] & inside)
    return Runs(first, stop, place[first], grams[place[first]])
