import math
import random

from docweave.llm import metric_tree


def test_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(metric_tree, "TREE_ROWS", 150)
    monkeypatch.setattr(metric_tree, "PAGE_ROWS", 16)
    rng = random.Random(7)
    centers = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, 0.2) for c in rng.choice(centers)], 0) for i in range(500)]
    rows += [(500 + i, [0.5, -0.25, 0.125, 1.0, 0.0, -1.0], 0) for i in range(200)]
    rows += [(1000, None, 0), (1050, [1.0, None], 0), (1100, [math.nan], 0), (1150, [math.inf], 0), (1200, [], 0), (1250, [0.7], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, tree int")
    vectors = metric_tree.whole_vectors(table)
    got = {}
    for r in metric_tree.nearest_by_product(vectors, vectors.where("vec_id % 50 = 0")).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = {r.vec_id: r.vector for r in vectors.collect()}
    assert set(range(1000, 1151, 50)).isdisjoint(whole)
    want = {}
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-int(sum(a * b for a, b in zip(whole[q], v))), i) for i, v in whole.items() if i != q)[:5]
        want[q] = [(n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert {q: sorted(x) for q, x in got.items()} == want


def test_few_or_no_rows(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, vector array<double>")
    assert [tuple(r) for r in metric_tree.nearest_by_product(vectors, vectors.where("vec_id = 0")).collect()] == [(0, 1, 1, 2)]
    assert metric_tree.nearest_by_product(vectors.limit(0), vectors).collect() == []


def test_null_and_repeated_ids(spark):
    """Rows that share the query's id are its own; other repeated ids are ranked one by one."""
    rows = [(0, [1.0])] * 9 + [(1, [2.0]), (1, [2.0]), (2, [1.0]), (None, [9.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = metric_tree.nearest_by_product(vectors, vectors.where("vec_id = 0").limit(1)).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in found] == [(1, 1, 2), (2, 1, 2), (3, 2, 1)]
