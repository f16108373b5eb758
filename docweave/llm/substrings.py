"""Remove byte strings that an earlier document holds as well, found by suffix order."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm.suffix_order import suffix_array
from docweave.llm.textbytes import flat, pieces, span_hashes
from docweave.llm.windows import GRAM, window_runs
from docweave.session import checkpoint_root

LENGTH = 50
#: Size of the filter of anchors that several documents share, whatever the size of the corpus.
FILTER_BITS = 1 << 27
_PIECE = 2 << 20
_TEXT_BYTES = 1 << 18
_PACKER, _UNPACKER = zstandard.ZstdCompressor(), zstandard.ZstdDecompressor()


def _ragged(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Positions first[i], first[i] + 1, ... of every range, one range after the other."""
    return np.arange(size.sum()) + np.repeat(first - (np.cumsum(size) - size), size)


def _packed(values: np.ndarray) -> pa.Array:
    return pa.array([_PACKER.compress(np.ascontiguousarray(values).data)], pa.binary())


def _unpacked(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(map(_UNPACKER.decompress, table[name].to_pylist())), kind)


def _runs_of(batches: Iterator[pa.RecordBatch], length: int):
    """Per piece of a batch: its bytes, its runs of windows, and the document and offset of each run."""
    for batch in batches:
        for at, texts in pieces(batch.column(1), _PIECE):
            data, starts = flat(texts)
            runs = window_runs(data, starts, length)
            row = np.searchsorted(starts, runs.first, "right") - 1
            yield data, runs, batch.column(0).to_numpy()[at + row], runs.first - starts[row]


def _deal_anchors(parts: int, length: int):
    """Anchors of every document for each part of the filter, packed: documents, anchors of each, anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, runs, doc, _ in _runs_of(batches, length):
            part = (runs.anchor >> np.uint64(32)).astype(np.int64) % parts
            order = np.argsort(part.astype(np.min_scalar_type(parts)), kind="stable")
            part, doc, low = part[order], doc[order], runs.anchor[order].astype(np.uint32)
            new = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (doc[1:] != doc[:-1])]) if len(part) else part
            count = np.diff(np.r_[new, len(part)]).astype(np.int32)
            heads = part[new]
            for p in np.unique(heads):
                a, b = np.searchsorted(heads, [p, p + 1])
                own = low[new[a] : new[b] if b < len(new) else None]
                yield pa.RecordBatch.from_arrays([pa.array([int(p)]), *map(_packed, (doc[new[a:b]], count[a:b], own))], ["part", "docs", "counts", "anchors"])

    return run


def _shared_anchors(bits: int):
    """One part of the filter: a bit for every anchor that more than one document has."""

    def run(table: pa.Table) -> pa.Table:
        read = partial(_unpacked, table)
        doc = np.repeat(read("docs", np.int64), read("counts", np.int32))
        anchor = read("anchors", np.uint32)
        order = np.argsort(anchor, kind="stable")
        anchor, doc = anchor[order], doc[order]
        shared = anchor[1:][(anchor[1:] == anchor[:-1]) & (doc[1:] != doc[:-1])]
        known = np.zeros(bits, bool)
        known[shared % bits] = True
        packed = np.packbits(known, bitorder="little").tobytes()
        return pa.table({"part": table["part"].slice(0, 1), "bits": pa.array([packed], pa.binary())})

    return run


def _deal_strings(known: np.ndarray, parts: int, length: int):
    """Runs whose anchor others may share, with their bytes, for the task that compares this anchor."""
    bits = known.shape[1] * 8
    names = ["part", "anchors", "docs", "offsets", "sizes", "places", "data"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, runs, doc, offset in _runs_of(batches, length):
            part = (runs.anchor >> np.uint64(32)).astype(np.int64) % len(known)
            bit = (runs.anchor & np.uint64(0xFFFFFFFF)).astype(np.int64) % bits
            some = np.flatnonzero((known[part, bit >> 3] >> (bit & 7)) & 1)
            to = (runs.anchor[some] >> np.uint64(20)).astype(np.int64) % parts
            order = np.argsort(to.astype(np.min_scalar_type(parts)), kind="stable")
            some, to = some[order], to[order]
            size = (runs.last - runs.first + length)[some]
            for p in np.unique(to):
                a, b = np.searchsorted(to, [p, p + 1])
                own = some[a:b]
                blobs = [runs.anchor[own], doc[own], offset[own], size[a:b].astype(np.int32), (runs.place - runs.first)[own].astype(np.int32), data[_ragged(runs.first[own], size[a:b])]]
                yield pa.RecordBatch.from_arrays([pa.array([int(p)]), *map(_packed, blobs)], names)

    return run


def first_holders(data: np.ndarray, size: np.ndarray, doc: np.ndarray, length: int) -> np.ndarray:
    """For every window of the given strings, the smallest document that holds it in any of them.

    ``data`` holds the strings end to end, ``doc`` the smallest document of each. In the suffix array of all
    strings, equal windows are neighbours.
    """
    # A zero byte ends each string, and the others move up, so no match runs over an end.
    text = np.zeros(len(data) + len(size) + 1, np.int64)
    starts = np.cumsum(size + 1) - size - 1
    text[_ragged(starts, size)] = data.astype(np.int64) + 2
    text[starts + size] = 1
    order = np.array(suffix_array(text.tolist()))
    windows = size - length + 1
    owner = np.full(len(text), -1)
    owner[_ragged(starts, windows)] = np.repeat(np.arange(len(size)), windows)
    order = order[owner[order] >= 0]
    same = np.ones(len(order) - 1, bool)
    for i in range(length):
        same &= text[order[1:] + i] == text[order[:-1] + i]
    new = np.r_[0, np.flatnonzero(~same) + 1]
    least = np.minimum.reduceat(doc[owner[order]], new)
    out = np.zeros(len(text), np.int64)
    out[order] = np.repeat(least, np.diff(np.r_[new, len(order)]))
    return out[_ragged(starts, windows)]


def _contents(data: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A hash of each span of ``data``; the spans lie end to end."""
    found = [np.zeros(0, np.uint64)]
    for i, j in _slices(size, _PIECE):
        at = begin[i:j] - begin[i]
        found.append(span_hashes(data[begin[i] : begin[j - 1] + size[j - 1]], at, at + size[i:j]))
    return np.concatenate(found)


def shared_parts(data: np.ndarray, begin: np.ndarray, size: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The part of each string that others with its anchor may share, from ``low`` to ``high``.

    ``place`` is where the anchor lies in the string. Equal windows lie alike around their anchor, so a
    string shares no more than its longest match to the right of the anchor's start and to the left of its
    end. In sorted order the longest match is a neighbour's.
    """
    ends = []
    for step, start, room in ((1, begin + place, size - place), (-1, begin + place + GRAM - 1, place + GRAM)):
        width = int(room.max(initial=0))
        at = np.arange(width)
        side = np.where(at < room[:, None], data[np.clip(start[:, None] + step * at, 0, max(0, len(data) - 1))], 0)
        order = np.argsort(np.ascontiguousarray(side).view(f"V{width}").ravel(), kind="stable") if width else np.zeros(0, int)
        unlike = np.ones((max(0, len(order) - 1), width + 1), bool)
        unlike[:, :-1] = side[order[1:]] != side[order[:-1]]
        match = np.r_[0, unlike.argmax(1), 0]
        longest = np.zeros(len(begin), np.int64)
        longest[order] = np.maximum(match[:-1], match[1:])[: len(order)]
        ends.append(np.minimum(longest, room))
    return place + GRAM - ends[1], place + ends[0]


def _compare(length: int):
    """Covered stretches of every run whose windows an earlier document holds."""

    def run(table: pa.Table) -> pa.Table:
        read = partial(_unpacked, table)
        anchor, doc, offset = read("anchors", np.uint64), read("docs", np.int64), read("offsets", np.int64)
        size, data = read("sizes", np.int32).astype(np.int64), read("data", np.uint8)
        begin = np.cumsum(size) - size
        # Equal strings are compared once, for their smallest document.
        content = _contents(data, begin, size)
        order = np.lexsort((content, anchor))
        new = np.r_[True, (content[order][1:] != content[order][:-1]) | (anchor[order][1:] != anchor[order][:-1])]
        heads = np.flatnonzero(new)
        which = np.empty(len(order), np.int64)
        which[order] = np.cumsum(new) - 1
        least = np.minimum.reduceat(doc[order], heads)
        example = order[heads]
        windows = size[example] - length + 1
        first = np.cumsum(windows) - windows
        holder = np.repeat(least, windows)
        # Strings that share an anchor but differ may still share some windows.
        own = anchor[example]
        edge = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        count = np.diff(np.r_[edge, len(own)])
        mixed = np.flatnonzero(np.repeat(count > 1, count))
        low, high = shared_parts(data, begin[example[mixed]], size[example[mixed]], read("places", np.int32)[example[mixed]])
        fits = high - low >= length
        mixed, low, high = mixed[fits], low[fits], high[fits]
        span = high - low
        parts = data[_ragged(begin[example[mixed]] + low, span)]
        part = np.cumsum(span) - span
        _, one, same = np.unique(_contents(parts, part, span), return_index=True, return_inverse=True)
        earliest = np.full(len(one), np.iinfo(np.int64).max)
        np.minimum.at(earliest, same, least[mixed])
        # Parts of one anchor stay together; the longer a text, the fewer calls.
        order = np.argsort(own[mixed[one]], kind="stable")
        rank = np.empty(len(one), np.int64)
        rank[order] = np.arange(len(one))
        one, earliest = one[order], earliest[order]
        length_of = span[one]
        shared = [np.zeros(0, np.int64)]
        for i, j in _slices(length_of, _TEXT_BYTES, own[mixed[one]]):
            shared.append(first_holders(parts[_ragged(part[one[i:j]], length_of[i:j])], length_of[i:j], earliest[i:j], length))
        shared, room = np.concatenate(shared), length_of - length + 1
        holder[_ragged(first[mixed] + low, span - length + 1)] = shared[_ragged((np.cumsum(room) - room)[rank[same]], room[rank[same]])]
        found = []
        for i, j in _slices(windows[which], _PIECE):
            kind = which[i:j]
            covered = holder[_ragged(first[kind], windows[kind])] < np.repeat(doc[i:j], windows[kind])
            at = _ragged(offset[i:j], windows[kind])
            run_of = np.repeat(np.arange(i, j), windows[kind])
            at, run_of = at[covered], run_of[covered]
            if len(at):
                opens = np.flatnonzero(np.r_[True, (run_of[1:] != run_of[:-1]) | (at[1:] != at[:-1] + 1)])
                closes = np.r_[opens[1:], len(at)] - 1
                found.append((doc[run_of[opens]], at[opens], at[closes] + length))
        columns = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(x, pa.int64()) for x in columns], ["doc_id", "low", "high"])

    return run


def _slices(size: np.ndarray, most: int, group: np.ndarray | None = None) -> Iterator[tuple[int, int]]:
    """Ranges of items of about ``most`` bytes together; items of a group stay in one range."""
    ends = np.cumsum(size)
    low = 0
    while low < len(size):
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + most, "right")))
        if group is not None and high < len(size):
            high = int(np.searchsorted(group, group[high - 1], "right"))
        yield low, high
        low = high


def repeated_stretches(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Stretches ``low`` to ``high`` of each ``doc_id`` covered by strings of ``length`` bytes that start in a smaller one.

    Every window of ``length`` bytes has an anchor that depends on its content alone, and neighbouring
    windows form runs that share theirs. A first pass finds the anchors that several documents have and
    keeps them in a filter of fixed size; a second pass sends only runs with such anchors to the task of
    their anchor, once per distinct string there. Where differing strings meet, their suffix array tells
    which windows are equal. Stretches of neighbouring runs overlap.
    """
    spark = docs.sparkSession
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bits = FILTER_BITS // parts // 8 * 8 + 8
    packed = texts.mapInArrow(_deal_anchors(parts, length), "part long, docs binary, counts binary, anchors binary")
    known = np.zeros((parts, bits // 8), np.uint8)
    for part, row in packed.groupBy("part").applyInArrow(_shared_anchors(bits), "part long, bits binary").toLocalIterator():
        known[part] = np.frombuffer(row, np.uint8)
    shared = spark.sparkContext.broadcast(known)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _deal_strings(shared.value, 2 * parts, length)(batches)

    runs = texts.mapInArrow(deal, "part long, anchors binary, docs binary, offsets binary, sizes binary, places binary, data binary")
    return runs.groupBy("part").applyInArrow(_compare(length), "doc_id long, low long, high long")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut repeated strings: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary).

    A byte goes if a string of ``length`` bytes over it also starts in a document with a smaller id, as the
    documents were given; so the first of several copies stays whole. Texts are UTF-8 bytes, a null is
    empty, and what is left of a character may be part of it. Rows without an id stay whole and count for
    no other; rows that repeat an id are cut alike if their texts are equal; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    spans = (
        repeated_stretches(docs, length).groupBy(F.col("doc_id").alias("id"))
        .agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("spans")).checkpoint()
    )

    @F.arrow_udf("struct<n_bytes: long, n_removed: long, n_spans: long, kept: binary>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, spans):
            data = b"" if not text.is_valid else text.as_buffer().to_pybytes()
            kept, at, count = [], 0, 0
            if own.is_valid:
                low, high = (own.values.field(i).to_numpy() for i in (0, 1))
                reach = np.maximum.accumulate(high)
                new = np.flatnonzero(np.r_[True, low[1:] > reach[:-1]])
                for a, b in zip(low[new].tolist(), reach[np.r_[new[1:], len(low)] - 1].tolist()):
                    kept.append(data[at:a])
                    at, count = b, count + 1
            rest = b"".join([*kept, data[at:]])
            out.append((len(data), len(data) - len(rest), count, rest))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        columns = [pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds)]
        return pa.StructArray.from_arrays(columns, ["n_bytes", "n_removed", "n_spans", "kept"])

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    joined = slim.join(spans, F.col("doc_id") == F.col("id"), "left")
    return joined.select("doc_id", cut("text", "spans").alias("cut")).select("doc_id", "cut.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document of the folder, and a digest of the rest."""
    cut = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
