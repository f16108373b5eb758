"""Whiten embeddings: rotate and scale them so that their components are uncorrelated and vary equally."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.session import new_work_dir

SCALE = 256
COMPONENTS = 4
# An eigenvalue below this share of the largest one is rounding noise of a direction in which nothing varies.
NO_VARIANCE = 1e-12
RESULT = (
    "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
    "identity_error double"
)


def _numbers(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def weighted_sums(vectors: DataFrame, width: int) -> tuple[int, np.ndarray]:
    """Total weight and weighted sum per dimension of ``x``; whole numbers are summed exactly."""
    kind = vectors.schema["x"].dataType.elementType.simpleString()

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = batch["weight"].to_numpy()
            total = (_numbers(batch, width) * weight[:, None]).sum(0)
            yield pa.record_batch([np.arange(width, dtype=np.int32), total], ["dimension", "total"])

    weight = vectors.agg(F.sum("weight")).first()[0]
    sums = vectors.select("x", "weight").mapInArrow(partial, f"dimension int, total {kind}").groupBy("dimension").agg(F.sum("total"))
    return weight, np.array([total for _, total in sorted(map(tuple, sums.collect()))])


def weighted_covariance(vectors: DataFrame, width: int, weight: int, sums: np.ndarray) -> np.ndarray:
    """Covariance of ``x`` with the total weight as divisor; tasks multiply centred blocks, Spark adds the products."""
    mean = sums / weight

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros((width, width))
        for batch in batches:
            centred = _numbers(batch, width) - mean
            product += (centred * batch["weight"].to_numpy()[:, None]).T @ centred
        row, column = np.triu_indices(width)
        yield pa.record_batch([row.astype(np.int32), column.astype(np.int32), product[row, column]], ["i", "j", "part"])

    parts = vectors.select("x", "weight").mapInArrow(partial, "i int, j int, part double")
    covariance = np.zeros((width, width))
    for i, j, total in parts.groupBy("i", "j").agg(F.sum("part")).collect():
        covariance[i, j] = covariance[j, i] = total / weight
    return covariance


def _joined_back(rows: DataFrame, distinct: DataFrame) -> DataFrame:
    """Each row with the columns of its distinct vector.

    Vectors that many rows share would fill single partitions. At most ten per shuffle partition can be that
    frequent, so those are broadcast.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = distinct.agg(F.sum("copies")).first()[0]
    frequent = F.col("copies") * (10 * partitions) > total
    hot, cold = F.broadcast(distinct.where(frequent)), distinct.where(~frequent)
    return rows.join(hot, "key").unionByName(rows.join(hot, "key", "left_anti").join(cold, "key"))


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS, weigh_copies: bool = False) -> DataFrame:
    """Project every vector on the directions in which the vectors vary most, each scaled to variance one.

    ``vectors`` has ``vec_id`` and ``x`` (array of longs); other columns are ignored. Equal vectors are grouped
    first. The covariance is fitted to the distinct ones, each weighing one or, with ``weigh_copies``, its number
    of rows; each is whitened once and joined back to its rows.

    Returns for every row and component, numbered from 1 by falling variance: ``n`` (total weight), ``deviation``
    (squared distance between n times the vector and the sum of all, exact), ``whitened``, ``explained`` (share of
    the whole variance) and ``identity_error`` (largest absolute difference between the covariance of the whitened
    vectors and the identity). Null and repeated ids are kept. Null vectors take no part; shorter vectors count as
    filled up with zeros. There are fewer components where fewer directions vary: none for an empty table or for
    vectors that are all equal.
    """
    spark = vectors.sparkSession
    vectors = vectors.where("x IS NOT NULL")
    width = vectors.agg(F.max(F.size("x"))).first()[0]
    if not width:
        return spark.createDataFrame([], RESULT)
    padded = F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x")))
    rows = vectors.select("vec_id", padded.alias("x")).withColumn("key", F.unhex(F.sha2(F.array_join("x", ","), 256)))
    work = new_work_dir(spark, "whitening")
    grouped = rows.groupBy("key", "x").agg(F.count(F.lit(1)).alias("copies"))
    grouped.withColumn("weight", F.col("copies") if weigh_copies else F.lit(1).cast("long")).write.parquet(f"{work}/distinct")
    distinct = spark.read.parquet(f"{work}/distinct")

    n, sums = weighted_sums(distinct, width)
    variances, directions = np.linalg.eigh(weighted_covariance(distinct, width, n, sums))
    kept = [i for i in np.argsort(-variances)[:components] if variances[i] > NO_VARIANCE * variances.max()]
    if not kept:
        return spark.createDataFrame([], RESULT)
    mean, scaled = sums / n, directions[:, kept] / np.sqrt(variances[kept])

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _numbers(batch, width)
            flat = ((x - mean) @ scaled).ravel()
            white = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, len(kept), dtype=np.int32), flat)
            columns = [batch["key"], batch["copies"], batch["weight"], (x * x).sum(1), x @ sums, white]
            yield pa.record_batch(columns, ["key", "copies", "weight", "square", "product", "x"])

    made = distinct.mapInArrow(whiten, "key binary, copies long, weight long, square long, product long, x array<double>")
    made.write.parquet(f"{work}/white")
    white = spark.read.parquet(f"{work}/white")
    spread = weighted_covariance(white, len(kept), *weighted_sums(white, len(kept)))
    error = float(np.abs(spread - np.eye(len(kept))).max())

    whole = lambda number: F.lit(Decimal(int(number))).cast("decimal(38,0)")
    square, product = (F.col(c).cast("decimal(38,0)") for c in ("square", "product"))
    # |n x - S|^2, multiplied out: the sums over dimensions stay small, and decimals hold the rest.
    deviation = whole(n * n) * square - whole(2 * n) * product + whole(sum(int(s) ** 2 for s in sums))
    shares = F.array(*(F.lit(float(variances[i] / variances.sum())) for i in kept))
    values = white.select("key", "copies", deviation.cast("decimal(38,0)").alias("deviation"), "x")
    back = _joined_back(rows.select("vec_id", "key"), values)
    return back.select("vec_id", "deviation", F.posexplode("x").alias("at", "whitened")).select(
        F.col("vec_id").cast("long").alias("vec_id"), (F.col("at") + 1).alias("component"), F.lit(int(n)).cast("long").alias("n"),
        "deviation", "whitened", shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"),
    )


def scaled_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``: entries times ``SCALE``, rounded down; vectors with null or non-finite entries are left out."""
    fine = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return rows.where(fine).select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE)).alias("x"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four strongest whitened components of every embedding of the folder.

    A ``deviation`` beyond 64 bits, which takes some hundred million distinct vectors, is null.
    """
    found = whitened_vectors(scaled_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
