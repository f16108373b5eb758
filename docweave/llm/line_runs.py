"""Drop lines that many documents share, counted in levelled sorted runs of line hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.session import new_work_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
LEAST_DOCUMENTS = 10
LEAST_LENGTH = 1
#: Batches that the documents are counted in, and runs of one level that are merged into one of the next.
BATCHES = 8
FAN_IN = 4


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_hash(line: Column) -> Column:
    """96 bits of the line without outer white space and letter case (A-Z); null for a line that is too short."""
    key = F.btrim(F.translate(line, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(WHITE_SPACE))
    return F.when(F.length(key) >= LEAST_LENGTH, F.struct(F.xxhash64(key).alias("h"), F.hash(key).alias("g")))


class LineRuns:
    """How many documents hold each line, in sorted runs that are merged level by level.

    ``common`` lines have reached ``least`` documents. A new batch drops them by an anti-join before it
    adds its own run, so the most frequent lines are soon counted no more. When a level holds ``FAN_IN``
    runs, they are merged into one run of the next level, and lines that have become common leave it.
    """

    def __init__(self, spark: SparkSession, least: int):
        self.spark, self.least = spark, least
        self.folder = new_work_dir(spark, "line-runs")
        self.levels: list[list[str]] = [[]]
        self.common: list[str] = []
        self.written = 0

    def _write(self, rows: DataFrame) -> str:
        path = f"{self.folder}/{self.written}"
        self.written += 1
        rows.sortWithinPartitions("h", "g").write.parquet(path)
        return path

    def common_lines(self) -> DataFrame:
        return self.spark.read.schema("h long, g int").parquet(*self.common)

    def add(self, lines: DataFrame) -> None:
        """Count a batch: one row (``h``, ``g``) per document and distinct line."""
        counts = lines.groupBy("h", "g").agg(F.count(F.lit(1)).alias("n"))
        if self.common:
            counts = counts.join(self.common_lines(), ["h", "g"], "left_anti")
        self.levels[0].append(self._write(counts))
        level = 0
        while len(self.levels[level]) >= FAN_IN:
            self._merge(self.levels[level], level + 1)
            self.levels[level] = []
            level += 1

    def _merge(self, runs: list[str], level: int) -> None:
        merged = self.spark.read.parquet(*runs).groupBy("h", "g").agg(F.sum("n").alias("n"))
        path = self._write(merged)
        self.common.append(self._write(self.spark.read.parquet(path).where(F.col("n") >= self.least).select("h", "g")))
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def finish(self) -> DataFrame:
        """All lines found in at least ``least`` documents, after a last merge of every run."""
        self._merge([run for level in self.levels for run in level], len(self.levels))
        return self.common_lines().distinct()


def drop_common_lines(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """Remove lines found in ``least`` or more documents: ``doc_id``, ``n_lines``, ``n_dropped``, ``kept``.

    Lines are compared without outer white space and without the case of A-Z; lines of white space alone
    always stay. All lines of a common key go, in every document. A null or empty text is one empty line.
    Repeated rows count as documents of their own, null ids are allowed, and other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.col("text").cast("string")
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    runs = LineRuns(spark, least)
    hashed = slim.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(BATCHES)).cast("int").alias("batch"),
        F.explode(F.array_distinct(F.transform(_lines(F.col("text")), _line_hash))).alias("line"),
    ).where("line IS NOT NULL")
    hashed.select("batch", "line.h", "line.g").write.partitionBy("batch").parquet(f"{runs.folder}/lines")
    lines = spark.read.schema("h long, g int, batch int").parquet(f"{runs.folder}/lines")
    for batch in range(BATCHES):
        runs.add(lines.where(F.col("batch") == batch))
    common = runs.finish()
    placed = slim.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.transform(_lines(F.col("text")), _line_hash)).alias("place", "line"))
    gone = (
        placed.where("line IS NOT NULL").select("doc_id", "version", "place", "line.h", "line.g")
        .join(common, ["h", "g"])
        .groupBy(F.col("doc_id").alias("id"), "version")
        .agg(F.sort_array(F.collect_set("place")).alias("gone"))
    )
    joined = slim.join(gone, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("version")), "left")
    # What stays lies between the dropped places, so each document is cut once per dropped line.
    between = F.expr(
        """flatten(transform(sequence(0, size(gone)), i -> slice(lines,
             if(i = 0, 0, get(gone, i - 1) + 1) + 1,
             if(i = size(gone), size(lines), get(gone, i)) - if(i = 0, 0, get(gone, i - 1) + 1))))"""
    )
    return joined.withColumn("lines", _lines(F.col("text"))).select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_dropped"),
        F.when(F.col("gone").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(between, "\n")).alias("kept"),
    )


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and a digest of what stays of every document of the folder."""
    kept = drop_common_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
