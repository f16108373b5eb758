"""Hashed features of the words of a batch: character n-grams with word edges, and the word itself."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from docweave.llm.textbytes import IS_LETTER, flat, folded, mixed, span_hashes, word_spans


class Words(NamedTuple):
    """``which`` names each word's distinct word; texts begin at ``first``; features are per distinct word."""

    which: np.ndarray
    first: np.ndarray
    features: np.ndarray
    starts: np.ndarray


def words_of(texts: pa.Array, grams: tuple[int, ...], bits: int) -> Words:
    """Runs of letters in lower case, with features numbered below ``2 ** bits``.

    An n-gram spans bytes of the word with a space at either end, so it also tells prefixes and suffixes.
    """
    data, starts = flat(texts)
    data = folded(data)
    begin, end, first = word_spans(IS_LETTER[data], starts)
    hashes, example, which = np.unique(span_hashes(data, begin, end), return_index=True, return_inverse=True)
    size = end[example] - begin[example]
    at = np.cumsum(size + 1) - size
    padded = np.full(size.sum() + len(size) + 1 + max(grams), 32, np.uint8)
    source = np.arange(size.sum()) + np.repeat(begin[example] - (np.cumsum(size) - size), size)
    padded[np.arange(size.sum()) + np.repeat(at - (np.cumsum(size) - size), size)] = data[source]
    wide = padded.astype(np.uint64)
    owner, found = [np.arange(len(size))], [hashes]
    for n in grams:
        count = np.maximum(size + 3 - n, 0)
        where = np.arange(count.sum()) + np.repeat(at - 1 - (np.cumsum(count) - count), count)
        value = np.full(len(where), n, np.uint64)
        for i in range(n):
            value = value << np.uint64(8) | wide[where + i]
        owner.append(np.repeat(np.arange(len(size)), count))
        found.append(mixed(value))
    owner, found = np.concatenate(owner), np.concatenate(found)
    order = np.argsort(owner, kind="stable")
    return Words(which, first, (found[order] >> np.uint64(64 - bits)).astype(np.int64), np.searchsorted(owner[order], np.arange(len(size))))
