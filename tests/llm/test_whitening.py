"""Whitening against numpy on rows with copies, gaps and unusual values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from docweave.llm.whitening import scaled_vectors, whitened_embeddings, whitened_vectors


def rows(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")


def expected(x, weights):
    """(mean, eigenvalues, eigenvectors) of weighted rows, strongest first."""
    mean = (x * weights[:, None]).sum(0) / weights.sum()
    covariance = ((x - mean) * weights[:, None]).T @ (x - mean) / weights.sum()
    values, vectors = np.linalg.eigh(covariance)
    return mean, values[::-1], vectors[:, ::-1]


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_equals_numpy(spark, weigh_copies):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 6)) * [5, 4, 3, 2, 1, 0.5]
    data = np.vstack([base, np.repeat(base[:1], 40, 0)])
    found = whitened_vectors(scaled_vectors(rows(spark, data.tolist())), weigh_copies=weigh_copies).toPandas()
    x, copies = np.unique(np.floor(data * 256).astype(int), axis=0, return_counts=True)
    weights = copies if weigh_copies else np.ones(len(x), int)
    mean, values, vectors = expected(x, weights)
    n, sums = int(weights.sum()), (x * weights[:, None]).sum(0)
    assert len(found) == 4 * len(data) and set(found.n) == {n}
    assert found.identity_error.max() < 1e-9
    for component, part in found.groupby("component"):
        own = np.floor(data[part.vec_id] * 256).astype(int)
        want = (own - mean) @ vectors[:, component - 1] / np.sqrt(values[component - 1])
        sign = np.sign(want[0] * part.whitened.iloc[0])
        np.testing.assert_allclose(part.whitened * sign, want, atol=1e-9)
        np.testing.assert_allclose(part.explained, values[component - 1] / values.sum())
        assert [int(d) for d in part.deviation] == ((n * own - sums) ** 2).sum(1).tolist()


def test_unusual_rows(spark):
    vectors = [[1.0, 0.0], [0.0, 2.0], [3.0], None, [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 0.0]]
    table = rows(spark, vectors).withColumn("x", F.lit("other")).withColumn("key", F.lit(1)).withColumn("copies", F.lit(1))
    table = table.withColumn("vec_id", F.when(F.col("vec_id") > 0, F.col("vec_id")))
    found = whitened_vectors(scaled_vectors(table)).collect()
    assert sorted((r.vec_id or 0, r.component) for r in found) == [(i, c) for i in (0, 1, 2, 7) for c in (1, 2)]
    assert {r.n for r in found} == {3}
    first, last = ({r.component: r.whitened for r in found if r.vec_id == i} for i in (None, 7))
    assert first == last


def test_nothing_varies(spark):
    assert whitened_vectors(scaled_vectors(rows(spark, [[1.0, 2.0]] * 3))).count() == 0
    assert whitened_vectors(scaled_vectors(rows(spark, [[1.0]]).limit(0))).count() == 0
    assert [r.component for r in whitened_vectors(scaled_vectors(rows(spark, [[1.0, 2.0], [2.0, 4.0]]))).collect()] == [1, 1]


def test_every_embedding_is_whitened(spark, odd):
    found = whitened_embeddings(spark, odd)
    usable = scaled_vectors(spark.read.parquet(f"{odd}/embeddings.parquet")).count()
    assert found.count() == 4 * usable
    assert found.where("deviation IS NULL OR whitened IS NULL OR identity_error > 1e-4").count() == 0
