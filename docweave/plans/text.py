"""Text analysis and index jobs over the stored documents (``movies``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docweave.operators import analysis as A
from docweave.session import new_work_dir, use_utc
from docweave.sources.tables import read_table


def _docs(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "movies")


def tokenize_corpus(spark: SparkSession, base: str) -> DataFrame:
    return A.tokenize_corpus(_docs(spark, base))


def _vocab(spark: SparkSession, base: str) -> DataFrame:
    return A.vocabulary(A.tokenize_corpus(_docs(spark, base)))


def english_stop(spark: SparkSession, base: str) -> DataFrame:
    return A.english_stop(_vocab(spark, base))


def english_stem(spark: SparkSession, base: str) -> DataFrame:
    return A.english_stem(_vocab(spark, base))


def possessive_strip(spark: SparkSession, base: str) -> DataFrame:
    return A.possessive_strip(A.english_stem(_vocab(spark, base)))


def russian_stop(spark: SparkSession, base: str) -> DataFrame:
    return A.russian_stop(A.possessive_strip(A.english_stem(_vocab(spark, base))))


def russian_stem(spark: SparkSession, base: str) -> DataFrame:
    return A.russian_stem_terms(A.possessive_strip(A.english_stem(_vocab(spark, base))))


def analyze_fields(spark: SparkSession, base: str) -> DataFrame:
    return A.analyze_fields(_docs(spark, base))


def build_postings(spark: SparkSession, base: str) -> DataFrame:
    """Build the postings of the stored documents, store them sorted by field and term, and read them back."""
    path, docs = new_work_dir(spark, "postings"), _docs(spark, base)
    A.store_postings(A.build_postings(docs), path, A.tasks_for(docs))
    return spark.read.parquet(path)


def term_dictionary(spark: SparkSession, base: str) -> DataFrame:
    return A.term_dictionary(A.build_postings(_docs(spark, base)))


def field_stats(spark: SparkSession, base: str) -> DataFrame:
    return A.field_stats(A.build_postings(_docs(spark, base)))
