"""Ranked word search over an index whose documents are grouped by length.

Documents with the same length normaliser form a stratum. There a word's share in the score depends only on how
often a document holds it, and its highest count bounds what any document of the stratum can gain from it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docweave.session import new_work_dir

TOP = 10
# Percent of the normaliser that grows with a document's length.
LENGTH_PERCENT = 90
# Entries of one segment, which a task holds in memory, and about as many words of queries that it answers together.
SEGMENT_POSTINGS = 1 << 19
BLOCK_TERMS = 1 << 18
# Words of the documents of one index file, about 50 MB, so tasks stay small however large the corpus.
FILE_WORDS = 1 << 23
# Documents whose words are unpacked at once.
SLICE_DOCS = 256
# In UTF-8: digits, letters and all bytes of other characters stay, A-Z become lower case, the rest separates words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
NO_ID = np.iinfo(np.int64).max


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), SLICE_DOCS):
            yield batch.slice(start, SLICE_DOCS)


def counted_terms(texts: DataFrame, key: str) -> DataFrame:
    """``key``, the distinct ``terms`` of ``text`` with spaces between them, their ``counts`` and ``length``, the number of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            found = [Counter((text or b"").translate(WORD_BYTES).split()) for text in part["text"].cast(pa.binary()).to_pylist()]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            counts = pa.ListArray.from_arrays(ends, pa.array(chain.from_iterable(c.values() for c in found), pa.int32()))
            terms = pa.array([b" ".join(c) for c in found], pa.binary()).cast(pa.string())
            lengths = pa.array([c.total() for c in found], pa.int64())
            yield pa.record_batch([part["id"], terms, counts, lengths], ["id", "terms", "counts", "length"])

    rows = texts.select(F.col(key).cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(count, "id long, terms string, counts array<int>, length long").withColumnRenamed("id", key)


def stratified_index(docs: DataFrame) -> DataFrame:
    """Write an index of all ``docs`` that hold a word and return it: ``doc_id``, ``terms``, ``counts``, ``normaliser``.

    Its files cover successive ranges of normalisers, in order. A stratum of any size may stretch over several.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "ranked-search")
    counted_terms(docs, "doc_id").where("length > 0").write.parquet(f"{work}/terms")
    counted = spark.read.parquet(f"{work}/terms")
    number, length = counted.agg(F.count(F.lit(1)), F.sum("length")).first()
    share = F.expr(f"({LENGTH_PERCENT} * length * {number}L) div {length or 1}L")
    indexed = counted.select("doc_id", "terms", "counts", (100 - LENGTH_PERCENT + share).alias("normaliser"))
    files = -(-(length or 1) // FILE_WORDS)
    indexed.repartitionByRange(files, "normaliser", "doc_id").sortWithinPartitions("normaliser").write.parquet(f"{work}/index")
    return spark.read.parquet(f"{work}/index")


class Segment:
    """Entries of successive documents for the words of some queries, by word, stratum and count."""

    def __init__(self, ids: np.ndarray, normalisers: np.ndarray, docs: np.ndarray, terms: np.ndarray, counts: np.ndarray, n_terms: int):
        strata, of_doc = np.unique(normalisers, return_inverse=True)
        stratum = of_doc[docs]
        order = np.lexsort((counts, stratum, terms))
        terms, counts = terms[order], counts[order]
        self.ids, self.docs, self.stratum, self.n_strata = ids, docs[order], stratum[order], len(strata)
        self.first = np.searchsorted(terms, np.arange(n_terms + 1))
        # All documents of a stratum with the same count gain the same, so that is computed once.
        new = np.ones(len(terms), bool)
        new[1:] = (terms[1:] != terms[:-1]) | (self.stratum[1:] != self.stratum[:-1])
        self.highest = np.append(new[1:], True)
        new[1:] |= counts[1:] != counts[:-1]
        once = counts[new]
        impact = 1_000_000_000 * once // (1000 * once + 8 * strata[self.stratum[new]])
        self.impact = impact[np.cumsum(new) - 1]

    def search(self, terms: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge the best documents of the segment for one query into ``best`` (scores and ids, best first).

        Strata are visited by falling bound, until none left can reach the worst of the best.
        """
        sizes = self.first[terms + 1] - self.first[terms]
        at = np.repeat(self.first[terms] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        gain, stratum = self.impact[at] * np.repeat(weights, sizes), self.stratum[at]
        bound = np.zeros(self.n_strata, np.int64)
        highest = self.highest[at]
        np.add.at(bound, stratum[highest], gain[highest])
        order, done, step = np.argsort(-bound), 0, 1
        while done < len(order):
            least = best[0][-1] if len(best[0]) == k else 1
            visited = order[done : done + step]
            visited = visited[bound[visited] >= least]
            if not len(visited):
                break
            chosen = np.isin(stratum, visited)
            scores = np.zeros(len(self.ids), np.int64)
            np.add.at(scores, self.docs[at[chosen]], gain[chosen])
            good = np.flatnonzero(scores >= least)
            scores, ids = np.append(best[0], scores[good]), np.append(best[1], self.ids[good])
            top = np.lexsort((ids, -scores))[:k]
            best = scores[top], ids[top]
            done, step = done + step, step * 4
        return best


def _segments(batches: Iterator[pa.RecordBatch], asked: pa.Array) -> Iterator[Segment]:
    """The asked words' entries of a task's documents, cut into segments of bounded size."""
    parts, held, n_docs = [], 0, 0

    def segment() -> Segment:
        return Segment(*(np.concatenate(column) for column in zip(*parts)), len(asked))

    for batch in _slices(batches):
        words = pc.split_pattern(batch["terms"], " ")
        term = pc.index_in(words.flatten(), value_set=asked)
        known = term.is_valid().to_numpy(zero_copy_only=False)
        doc = np.repeat(np.arange(len(batch)), words.value_lengths().to_numpy())[known]
        ids = batch["doc_id"].fill_null(NO_ID).to_numpy()
        counts = batch["counts"].flatten().to_numpy()[known].astype(int)
        parts.append((ids, batch["normaliser"].to_numpy(), doc + n_docs, term.drop_null().to_numpy().astype(int), counts))
        held, n_docs = held + len(doc), n_docs + len(batch)
        if held >= SEGMENT_POSTINGS:
            yield segment()
            parts, held, n_docs = [], 0, 0
    if parts:
        yield segment()


def _best_for_block(index: DataFrame, number: int, asked: DataFrame, k: int) -> DataFrame:
    """The best documents of every task for each query of a block: ``item``, ``doc_id``, ``score``."""
    by_item: dict[int | None, list[str]] = {item: terms for item, terms in asked.collect()}
    terms = pa.array(sorted(set(chain.from_iterable(by_item.values()))), pa.string())
    place = {term: i for i, term in enumerate(terms.to_pylist())}

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for part in _slices(batches):
            found = pc.index_in(pc.split_pattern(part["terms"], " ").flatten(), value_set=terms).drop_null()
            total += np.bincount(found.to_numpy(), minlength=len(terms))
        held = np.flatnonzero(total)
        yield pa.record_batch([held, total[held]], ["term", "holders"])

    counts = index.select("terms").mapInArrow(holders, "term long, holders long").groupBy("term").agg(F.sum("holders"))
    weight = np.zeros(len(terms), np.int64)
    for term, held in counts.collect():
        weight[term] = math.floor(1000 * math.log((2 * number + 2) / (2 * held + 1)))
    queries = [(item, np.array([place[t] for t in own], int)) for item, own in by_item.items()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(queries)
        for segment in _segments(batches, terms):
            best = [segment.search(own, weight[own], so_far, k) for (_, own), so_far in zip(queries, best)]
        items = pa.array([item for (item, _), (scores, _) in zip(queries, best) for _ in scores], pa.int64())
        scores, ids = (np.concatenate([none, *(found[i] for found in best)]) for i in (0, 1))
        yield pa.record_batch([items, pa.array(ids, mask=ids == NO_ID), scores], ["item", "doc_id", "score"])

    return index.mapInArrow(search, "item long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are ignored. A
    document scores for every distinct word that it shares with the item: more for rare words, for several
    occurrences and in short documents. Equal scores go to the smaller id, null ids come last, and rows that repeat
    an id are ranked one by one. Items that repeat an id count as one with all their words. Texts that are null or
    without words match nothing, so an empty table gives an empty result.

    Every task searches its part of the index for a block of items and passes on its best documents only.
    """
    spark = docs.sparkSession
    index = stratified_index(docs)
    number = index.count()
    folder = new_work_dir(spark, "items")
    words = counted_terms(items, "item_id").select("item_id", F.explode(F.split("terms", " ")).alias("term"))
    words.where("term != ''").groupBy("item_id").agg(F.collect_set("term").alias("terms")).write.parquet(folder)
    asked = spark.read.parquet(folder)
    blocks = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 1) // BLOCK_TERMS)
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = reduce(DataFrame.unionByName, (_best_for_block(index, number, asked.where(block == b), k) for b in range(blocks)))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias("item_id"), "rank", "doc_id", "score")


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents of the folder that match each benchmark item best."""
    return ranked_documents(*(spark.read.parquet(f"{folder}/{table}.parquet") for table in ("documents", "benchmark")))
