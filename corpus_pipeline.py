"""From raw documents to a training corpus of token files.

Language check, near-duplicate removal, benchmark decontamination, source mixing and token files, in this
order. Each stage takes (spark, docs, folder) and works on the rows that its predecessor kept; all but the
last return the columns of the documents. Rows are told apart by a key of their own, so null and repeated ids
do no harm. ``run`` writes every stage's result before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm import decontaminate, language, mixing, simhash, token_files
from docweave.llm.rowkeys import KEY, by_key, with_row_key
from docweave.session import new_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those in none of the languages that the labelled ones are in.

    Without any labels no language is foreign, so all documents with letters stay.
    """
    model = language.learn_languages(docs, F.lit(True))
    if not model.langs:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.language_of(F.col("text"), model)["familiar"])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and one without an id if none has any."""
    keyed = with_row_key(docs)
    groups = simhash.near_duplicate_groups(by_key(keyed)).select(F.col("doc_id").alias(KEY), "component_id")
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id").cast("long"), KEY)
    kept = groups.join(keyed.select(KEY, "doc_id"), KEY).groupBy("component_id").agg(F.min_by(KEY, order).alias(KEY))
    return keyed.join(kept, KEY, "left_semi").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    keyed = with_row_key(docs)
    found = decontaminate.benchmark_overlaps(by_key(keyed), spark.read.parquet(f"{folder}/benchmark.parquet"))
    leaks = found.select(F.col("doc_id").alias(KEY)).distinct()
    return keyed.join(leaks, KEY, "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents until its target is reached, some of them more than once."""
    return mixing.mixed_documents(docs)


def store_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the corpus as token files and return what a reader finds in them."""
    return token_files.stored_token_ids(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("token files", store_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of the folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
