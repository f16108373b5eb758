"""The stored search index: written once, kept current by small segments, read by every search.

A segment is a folder with four Parquet tables about the documents of one write:

* ``index_entries``: which terms each document holds in which field, how often, and how long that field is. Terms
  are dealt to folders by hash and sorted within, so a search opens the folders of its own terms only.
* ``index_terms`` and ``index_fields``: how much the write adds to the counts of each term and field, or takes away.
* ``index_replaced``: ids whose entries in older segments no longer count. A whole index has no such table.

The first segment covers every document. Counts are summed over segments, so they always describe each current
document once. After ``MAX_SEGMENTS`` the next write merges all of them into one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docweave.operators import analysis as A
from docweave.session import new_work_dir, written
from docweave.sinks.target import DocumentTarget, write_parts

ENTRIES, TERMS, FIELDS, REPLACED = "index_entries", "index_terms", "index_fields", "index_replaced"
ENTRY = (
    "field string, term string, id string, unit int, tf long, held array<struct<element: int, tf: int>>, length long, "
    "first boolean, folder int"
)
FOLDERS = 32
MAX_SEGMENTS = 8


def folder_of(term: Column) -> Column:
    """Folder of a term's entries, whatever the field."""
    return F.pmod(F.xxhash64(term), F.lit(FOLDERS)).cast("int")


def index_entries(docs: DataFrame) -> DataFrame:
    """One row per field, term, document and unit: ``tf``, the unit's ``length``, ``held`` (tf per list element), and
    ``first``, which is true for one entry of each unit."""
    unit = F.when(A.is_element_unit(F.col("field")), F.col("element")).otherwise(F.lit(-1))
    # Postings come partitioned by document, and all further groups lie within one, so nothing is shuffled here.
    entries = A.build_postings(docs).withColumn("unit", unit).groupBy("field", "term", "id", "unit").agg(
        F.sum("tf").alias("tf"), F.collect_list(F.struct("element", "tf")).alias("held")
    )
    whole = Window.partitionBy("field", "id", "unit")
    return entries.withColumns({"length": F.sum("tf").over(whole), "first": F.col("term") == F.min("term").over(whole)})


def _term_counts(entries: DataFrame, sign: int = 1) -> DataFrame:
    return entries.groupBy("field", "term").agg((F.count(F.lit(1)) * sign).alias("df"), (F.sum("tf") * sign).alias("ttf"))


def _field_counts(entries: DataFrame, sign: int = 1) -> DataFrame:
    return entries.groupBy("field").agg((F.count_if("first") * sign).alias("units"), (F.sum("tf") * sign).alias("length"))


def _summed(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in counts.columns if c not in keys))


def _laid_out(entries: DataFrame) -> DataFrame:
    """Entries by folder and term, in the tasks that hold them: each writes its own documents' part of every folder."""
    return entries.withColumn("folder", folder_of(F.col("term"))).sortWithinPartitions("folder", "field", "term")


def whole_index(docs: DataFrame) -> dict[str, DataFrame | Callable[[str], DataFrame]]:
    """The tables of an index of all ``docs``; the counts are taken from the entries once these are written."""
    def stored(folder: str) -> DataFrame:
        return docs.sparkSession.read.schema(ENTRY).parquet(f"{folder}/{ENTRIES}")

    return {
        ENTRIES: _laid_out(index_entries(docs)), TERMS: lambda folder: _term_counts(stored(folder)),
        FIELDS: lambda folder: _field_counts(stored(folder)),
    }


class SearchIndex:
    """An index over ``docs``, read from the folders of its segments, oldest first.

    ``stats`` holds for each field its number of units and their average length.
    """

    def __init__(self, docs: DataFrame, segments: list[str]):
        self.docs = docs
        self.spark: SparkSession = docs.sparkSession
        self.segments = segments
        fields = _summed(self._all(FIELDS), "field").where("units > 0").collect()
        self.stats: dict[str, tuple[int, float]] = {r["field"]: (r["units"], r["length"] / r["units"]) for r in fields}

    @classmethod
    def of(cls, docs: DataFrame) -> "SearchIndex":
        """A fresh index of all ``docs``."""
        folder = new_work_dir(docs.sparkSession, "search-index")
        write_parts(folder, whole_index(docs))
        return cls(docs, [folder])

    def _all(self, name: str) -> DataFrame:
        return self.spark.read.parquet(*(f"{s}/{name}" for s in self.segments))

    @property
    def terms(self) -> DataFrame:
        """``field``, ``term``, ``df`` (units that hold it) and ``ttf`` (all occurrences) of terms still in use."""
        return self._all(TERMS) if len(self.segments) == 1 else _summed(self._all(TERMS), "field", "term").where("df > 0")

    @property
    def entries(self) -> DataFrame:
        """The entries of all current documents."""
        parts = []
        for i, segment in enumerate(self.segments):
            part, newer = self.spark.read.schema(ENTRY).parquet(f"{segment}/{ENTRIES}"), self.segments[i + 1 :]
            if newer:
                part = part.join(self.spark.read.parquet(*(f"{s}/{REPLACED}" for s in newer)).distinct(), "id", "left_anti")
            parts.append(part)
        return reduce(DataFrame.unionByName, parts)

    def entries_of(self, terms: DataFrame) -> DataFrame:
        """The entries in the folders of the given terms, at most ``FOLDERS``; all others stay unread."""
        folders = [r[0] for r in terms.select(folder_of(F.col("term"))).distinct().collect()]
        return self.entries.where(F.col("folder").isin(folders))

    def vocabulary(self, *fields: str) -> DataFrame:
        """``field``, ``term`` and ``df`` of some fields."""
        return self.terms.where(F.col("field").isin(*fields)).select("field", "term", "df")

    def postings(self) -> DataFrame:
        """The postings that the index was made of, one row per list element."""
        return self.entries.select("field", "term", "id", F.inline("held")).select(*A.POSTINGS_COLUMNS)


def index_segments(target: DocumentTarget) -> list[str]:
    """Folders of the segments that describe the target's newest version; none if any write left the index behind."""
    found = []
    for version in reversed(target.versions()):
        if not target.has_part(ENTRIES, version):
            return []
        found.append(target.folder(version))
        if not target.has_part(REPLACED, version):
            return found[::-1]
    return []


def next_segment(target: DocumentTarget, docs: DataFrame, removed: DataFrame | None = None) -> dict[str, DataFrame]:
    """The index tables to commit with an upsert of ``docs`` or a removal of the ids ``removed``.

    Only these documents are analyzed: as they will be, and as the target holds them now, to take their old counts
    away. ``docs`` must be written already, as it is read several times.
    """
    segments = index_segments(target)
    ids = docs.select("id") if removed is None else docs.select("id").union(removed.select("id"))
    if not segments:
        return whole_index(target.read().join(ids, "id", "left_anti").unionByName(docs))
    new = written(index_entries(docs), "entries")
    if len(segments) >= MAX_SEGMENTS:
        kept = SearchIndex(target.read(), segments).entries.drop("folder").join(ids, "id", "left_anti")
        entries = written(kept.unionByName(new), "entries")
        return {ENTRIES: _laid_out(entries), TERMS: _term_counts(entries), FIELDS: _field_counts(entries)}
    old = written(index_entries(target.holding(ids).join(ids, "id", "left_semi")), "entries")
    return {
        ENTRIES: _laid_out(new),
        TERMS: _summed(_term_counts(new).unionByName(_term_counts(old, -1)), "field", "term"),
        FIELDS: _summed(_field_counts(new).unionByName(_field_counts(old, -1)), "field"),
        REPLACED: ids.distinct(),
    }
