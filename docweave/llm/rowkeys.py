"""A key for every row of a table, whether or not its ids are complete and unique."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.session import new_work_dir

KEY = "row_key"


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_key``, a long that no two rows share.

    It is the ``doc_id`` where no id is null or repeated. Otherwise rows are numbered, and written once with
    their numbers, so that every later read finds the same ones.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias(KEY))
    if ids.groupBy(KEY).count().where(f"{KEY} IS NULL OR count > 1").isEmpty():
        return docs.withColumn(KEY, F.col("doc_id").cast("long"))
    folder = new_work_dir(docs.sparkSession, "keyed")
    docs.withColumn(KEY, F.monotonically_increasing_id()).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def by_key(keyed: DataFrame) -> DataFrame:
    """The rows with their key in place of ``doc_id``."""
    return keyed.withColumn("doc_id", F.col(KEY)).drop(KEY)
