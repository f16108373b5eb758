"""Arrow text columns as flat byte arrays, for work that numpy does on whole batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b"\t\n\x0b\x0c\r "
_PRIME = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_PRIME, -1, 1 << 64)


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column, and where each row starts; a null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, where, data = texts.buffers()
    size = np.dtype(np.int64 if wide else np.int32)
    starts = np.frombuffer(where, size, len(texts) + 1, texts.offset * size.itemsize).astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def pieces(texts: pa.Array, most_bytes: int) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole rows of about ``most_bytes`` each, with the number of their first row."""
    _, starts = flat(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + most_bytes, "right")) - 1)
        yield row, texts.slice(row, end - row)
        row = end


def word_spans(in_word: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of word bytes; runs end with their row. Also the first word of each row."""
    n = len(in_word)
    first, last = in_word.copy(), in_word.copy()
    first[1:] &= ~in_word[:-1]
    last[:-1] &= ~in_word[1:]
    edges = starts[(starts > 0) & (starts < n)]
    first[edges] = in_word[edges]
    last[edges - 1] = in_word[edges - 1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return begin, end, np.searchsorted(begin, starts)


class Powers:
    """Powers of an odd number modulo 2**64 and of its inverse, kept for the longest batch so far."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        while len(cls.up) < n:
            k = len(cls.up)
            cls.up = np.concatenate([cls.up, cls.up * np.uint64(pow(_PRIME, k, 1 << 64))])
            cls.down = np.concatenate([cls.down, cls.down * np.uint64(pow(_INVERSE, k, 1 << 64))])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all of them."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, equal for equal content wherever it lies."""
    Powers.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * Powers.up[: len(data)], out=sums[1:])
    return mixed((sums[end] - sums[begin]) * Powers.down[begin] + (end - begin).astype(np.uint64))


_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
IS_LETTER = np.zeros(256, bool)
IS_LETTER[ord("a") : ord("z") + 1] = True
IS_LETTER[128:] = True
IS_WORD = IS_LETTER.copy()
IS_WORD[ord("0") : ord("9") + 1] = True


def folded(data: np.ndarray) -> np.ndarray:
    """Lower-case the ASCII and Latin-1 letters of UTF-8 bytes."""
    low = _FOLD[data]
    wide = np.flatnonzero((low[:-1] == 0xC3) & (low[1:] >= 0x80) & (low[1:] <= 0x9E) & (low[1:] != 0x97)) + 1 if len(low) > 1 else []
    low[wide] += 0x20
    return low
