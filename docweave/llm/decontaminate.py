"""Find benchmark passages in training documents by spaced seeds and word-by-word verification."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm.textbytes import IS_WORD, flat, folded, mixed, pieces, span_hashes, word_spans
from docweave.session import checkpoint_root

#: Positions that a seed reads (1) and ignores (0); a changed word spares the masks that ignore it.
MASKS = ("1111011", "110110101", "1010011011")
#: An overlap counts when this many aligned words agree to this share; of shorter items, all words are aligned.
OVERLAP_WORDS = 13
OVERLAP_SHARE = 0.8
#: Size of the filter that tasks test seeds against, whatever the size of the benchmark.
FILTER_BITS = 1 << 24


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, starts = flat(texts)
    data = folded(data)
    begin, end, first = word_spans(IS_WORD[data], starts)
    return span_hashes(data, begin, end), first


def short_masks(n: int) -> list[str]:
    """Masks over a whole item of ``n`` words, one of which spares any words that may be exchanged in it.

    The item is cut into five blocks, and each mask ignores as many of them as words may differ.
    """
    spare = n - ceil(OVERLAP_SHARE * n)
    if not spare:
        return ["1" * n]
    return ["".join("0" if i * 5 // n in left_out else "1" for i in range(n)) for left_out in combinations(range(5), spare)]


def _seeds(words: np.ndarray, first: np.ndarray, masks: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per mask: the word positions where it fits into the text, and its hash there."""
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(words))
    for mask in masks:
        fits = np.flatnonzero(left >= len(mask))
        value = np.full(len(fits), int("1" + mask, 2), np.uint64)
        for at in (i for i, bit in enumerate(mask) if bit == "1"):
            value = value * np.uint64(0x9E3779B97F4A7C15) + words[fits + at]
        yield fits, mixed(value)


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, first = _word_hashes(batch.column(1))
        size = np.diff(first)
        found = []
        for n in range(1, OVERLAP_WORDS + 1):
            # Items of other lengths count as empty here, so that each is read by its own masks only.
            own = size >= n if n == OVERLAP_WORDS else size == n
            kept = np.repeat(own, size)
            at = np.flatnonzero(kept)
            edges = np.r_[0, np.cumsum(np.where(own, size, 0))]
            found += [(at[where], seeds) for where, seeds in _seeds(words[kept], edges, MASKS if n == OVERLAP_WORDS else short_masks(n))]
        where, seeds = map(np.concatenate, zip(*found))
        item = np.searchsorted(first, where, "right") - 1
        order = np.argsort(item, kind="stable")
        where, seeds, item = where[order], seeds[order], item[order]
        edges = pa.array(np.searchsorted(item, np.arange(len(first))), pa.int32())
        columns = [
            batch.column(0),
            pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(words.view(np.int64))),
            pa.ListArray.from_arrays(edges, pa.array(seeds.view(np.int64))),
            pa.ListArray.from_arrays(edges, pa.array((where - first[item]).astype(np.int32))),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["item_id", "item_words", "seeds", "places"])


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """A Bloom filter of the benchmark's seeds with two bits each, built by the executors."""
    bit = F.explode(F.array(*(F.expr(f"shiftrightunsigned(seed, {shift}) & {FILTER_BITS - 1}") for shift in (0, 32))))
    words = seeds.select(bit.alias("bit")).groupBy(F.expr("bit >> 3").alias("byte")).agg(F.expr("bit_or(cast(1 << (bit & 7) as int))").alias("value"))
    found = words.toPandas()
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    out[found["byte"].to_numpy(np.int64)] = found["value"].to_numpy(np.int64)
    return out


def _stretches(known: np.ndarray, masks: list[str]):
    """Parts of documents around seeds that the filter knows, as word hashes with their seeds."""
    reach = OVERLAP_WORDS
    names = ["doc_id", "first_word", "words", "seeds", "places"]

    def has(seed: np.ndarray, shift: int) -> np.ndarray:
        bit = (seed >> np.uint64(shift)) & np.uint64(FILTER_BITS - 1)
        return (known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in pieces(batch.column(1), 4 << 20):
                words, first = _word_hashes(texts)
                where, seeds = [], []
                for fits, seed in _seeds(words, first, masks):
                    some = np.flatnonzero(has(seed, 0))
                    some = some[has(seed[some], 32)]
                    where.append(fits[some])
                    seeds.append(seed[some])
                where, seeds = np.concatenate(where), np.concatenate(seeds)
                if not len(where):
                    continue
                order = np.argsort(where, kind="stable")
                where, seeds = where[order], seeds[order]
                doc = np.searchsorted(first, where, "right") - 1
                low = np.maximum(where - reach, first[doc])
                high = np.minimum(where + max(map(len, masks)) + reach, first[doc + 1])
                new = np.r_[True, (doc[1:] != doc[:-1]) | (low[1:] > high[:-1])]
                begin = np.flatnonzero(new)
                last = np.r_[begin[1:], len(where)]
                low, high, owner = low[begin], high[last - 1], doc[begin]
                size = high - low
                source = np.arange(size.sum()) + np.repeat(low - (np.cumsum(size) - size), size)
                inside = (where - np.repeat(low, last - begin)).astype(np.int32)
                edges = pa.array(np.r_[begin, len(where)], pa.int32())
                columns = [
                    batch.column(0).slice(at, len(texts)).take(pa.array(owner)),
                    pa.array(low - first[owner]),
                    pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(size)], pa.int32()), pa.array(words[source].view(np.int64))),
                    pa.ListArray.from_arrays(edges, pa.array(seeds.view(np.int64))),
                    pa.ListArray.from_arrays(edges, pa.array(inside)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)

    return run


def overlap(doc: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """First word, length and number of equal words of the overlap when ``item`` lies ``shift`` words into ``doc``."""
    low, high = max(0, shift), min(len(doc), shift + len(item))
    need = min(OVERLAP_WORDS, len(item))
    if high - low < need:
        return None
    same = np.r_[0, np.cumsum(doc[low:high] == item[low - shift : high - shift])]
    good = np.flatnonzero(same[need:] - same[:-need] >= OVERLAP_SHARE * need)
    if not len(good):
        return None
    first, last = int(good[0]), int(good[-1]) + need
    return low + first, last - first, int(same[last] - same[first])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, start, words, item_id, item, shift in zip(*batch.columns):
            found = overlap(words.values.to_numpy(), item.values.to_numpy(), shift.as_py())
            if found:
                rows.append((doc_id.as_py(), item_id.as_py(), start.as_py() + found[0], found[1], found[2]))
        columns = [pa.array(x, pa.int64()) for x in zip(*rows)] or [pa.array([], pa.int64())] * 5
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "first_word", "n_words", "n_equal"])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a passage of a benchmark item, also with some words exchanged.

    Returns ``doc_id``, ``item_id`` and the longest overlap of the two: ``first_word`` in the document,
    ``n_words`` and ``n_equal``. Documents without such a passage do not appear. Words are runs of letters
    and digits in lower case. Items of fewer than ``OVERLAP_WORDS`` words are found whole, with up to a fifth
    of their words exchanged; each length among them adds to the seeds that are hashed. Rows with a null id
    take no part; null and empty texts match nothing; repeated rows are reported once; other columns are
    ignored.

    Seeds of all texts are hashed in the scan and tested against a filter of fixed size. Only stretches
    around the seeds that pass are kept, joined with the benchmark's seeds, and compared word by word.
    """
    checkpoint_root(docs.sparkSession)
    items = (
        benchmark.where("item_id IS NOT NULL AND text IS NOT NULL")
        .select(F.col("item_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(_item_words, "item_id long, item_words array<bigint>, seeds array<bigint>, places array<int>")
        .checkpoint()
    )
    pairs = F.explode(F.arrays_zip("seeds", "places")).alias("hit")
    seeds = items.select("item_id", pairs).selectExpr("item_id", "hit.seeds AS seed", "hit.places AS item_place")
    short = items.selectExpr("size(item_words) AS n").where(F.col("n").between(1, OVERLAP_WORDS - 1)).distinct().collect()
    masks = [*MASKS, *(mask for r in short for mask in short_masks(r.n))]
    near = (
        docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
        .select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(
            _stretches(_seed_filter(seeds), masks),
            "doc_id long, first_word long, words array<bigint>, seeds array<bigint>, places array<int>",
        )
        .checkpoint()
    )
    hits = near.select("doc_id", "first_word", pairs).selectExpr("doc_id", "first_word", "hit.seeds AS seed", "hit.places AS place")
    lined_up = hits.join(seeds, "seed").selectExpr("doc_id", "first_word", "item_id", "place - item_place AS shift").distinct()
    compared = (
        lined_up.join(near.select("doc_id", "first_word", "words"), ["doc_id", "first_word"])
        .join(items.select("item_id", "item_words"), "item_id")
        .select("doc_id", "first_word", "words", "item_id", "item_words", "shift")
        .mapInArrow(_verify, "doc_id long, item_id long, first_word long, n_words long, n_equal long")
    )
    best = F.max(F.struct("n_equal", "n_words", -F.col("first_word"))).alias("best")
    return compared.groupBy("doc_id", "item_id").agg(best).selectExpr(
        "doc_id", "item_id", "-best.col3 AS first_word", "best.n_words", "best.n_equal"
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder that holds a benchmark passage, with the passage."""
    return benchmark_overlaps(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
