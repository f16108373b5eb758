"""Ranked search against a plain scoring of every document for every item."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from docweave.llm import ranked_search
from docweave.llm.ranked_search import Segment, documents_like_benchmark, ranked_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def expected(docs, items, k=10):
    counts = [(i, Counter(words(text))) for i, text in docs]
    counts = [(i, c) for i, c in counts if c]
    total = sum(c.total() for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    terms = {}
    for item, text in items:
        terms.setdefault(item, set()).update(words(text))
    found = set()
    for item, asked in terms.items():
        scores = []
        for doc, c in counts:
            m = 10 + 90 * c.total() * len(counts) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in asked if t in c
            )
            if score:
                scores.append((-score, math.inf if doc is None else doc))
        found |= {(item, rank, doc if doc < math.inf else None, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return found


def found_rows(df):
    rows = [(r.item_id, r.rank, r.doc_id, r.score) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_equals_plain_scoring(spark, request, folder):
    base = request.getfixturevalue(folder)
    docs = [tuple(r) for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{base}/benchmark.parquet").select("item_id", "text").collect()]
    assert found_rows(documents_like_benchmark(spark, base)) == expected(docs, items)


def test_unusual_rows_in_small_segments_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 2)
    docs = [(i, "Ab cd" + " x" * (i % 7)) for i in range(600)]
    docs += [(None, "rare ÀB"), (None, "rare Àb"), (700, None), (701, ""), (702, "-- \n"), (703, "rare " * 100_000), (3, "rare a1b2"), (3, "rare a1b2 z")]
    items = [(1, "ab AB, x"), (2, "RARE àb"), (2, "a1b2"), (3, None), (None, "cd"), (4, "unseen"), (5, "...")]
    tables = [spark.createDataFrame(rows, f"{key} long, text string").withColumn("terms", F.lit(1)).withColumn("score", F.lit("x")) for rows, key in ((docs, "doc_id"), (items, "item_id"))]
    assert found_rows(ranked_documents(*tables)) == expected(docs, items)
    assert ranked_documents(tables[0].limit(0), tables[1]).count() == 0
    assert ranked_documents(tables[0], tables[1].limit(0)).count() == 0


def test_segments_answer_as_one():
    rng = np.random.default_rng(3)
    n = 300
    normalisers = np.sort(rng.integers(10, 40, n))
    doc, term = np.nonzero(rng.random((n, 12)) < 0.3)
    counts = rng.integers(1, 6, len(doc))
    weights = rng.integers(1, 5000, 5)
    asked = np.array([0, 3, 4, 7, 11])
    scores = np.zeros(n, np.int64)
    for d, t, c in zip(doc, term, counts):
        if t in asked:
            scores[d] += weights[list(asked).index(t)] * (10**9 * c // (1000 * c + 8 * normalisers[d]))
    want = sorted((-s, i) for i, s in enumerate(scores.tolist()))[:10]
    best = (np.zeros(0, np.int64),) * 2
    for start in range(0, n, 100):
        own = (doc >= start) & (doc < start + 100)
        part = Segment(np.arange(start, start + 100), normalisers[start : start + 100], doc[own] - start, term[own], counts[own], 12)
        best = part.search(asked, weights, best, 10)
    assert [(-s, i) for s, i in zip(*map(np.ndarray.tolist, best))] == want
