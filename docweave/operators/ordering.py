"""Distributed global ranking.

A window over the whole table without ``partitionBy`` runs in one task. Here the
rows are range-partitioned and sorted on the order columns, numbered within
each partition, and shifted by the row count of all earlier partitions; the
offsets table has one row per partition, so its broadcast is bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, order_cols: list[str], name: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... in ascending order of ``order_cols`` (ties must not occur)."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parted = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("__part", F.spark_partition_id())
    )
    local = parted.withColumn(
        "__local", F.row_number().over(Window.partitionBy("__part").orderBy(*order_cols))
    )
    counts = parted.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("__n")).alias("__offset"),
    )
    ranked = local.join(F.broadcast(offsets), "__part")
    return ranked.withColumn(name, (F.col("__local") + F.col("__offset")).cast("bigint")).drop(
        "__part", "__local", "__offset"
    )
