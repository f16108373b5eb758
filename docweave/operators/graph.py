"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.session import checkpoint_root


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
    return tuple(row)


def components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node it can reach: columns ``node``, ``root``.

    ``links`` has two columns ``u`` and ``v`` of one type that sorts, in either direction. Rounds of large-star and
    small-star steps hang every node below ever smaller neighbours until only stars are left, which
    takes few rounds even for long chains. The links are written to the checkpoint folder after each
    round, so a lost executor costs one round at most. Nodes without links do not appear.
    """
    checkpoint_root(links.sparkSession)
    links = (
        links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    )
    before = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = small.unionByName(lowest.withColumnRenamed("m", "v")).distinct().checkpoint()
        after = _state(links)
        if after == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = after
