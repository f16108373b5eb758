"""Quality counts against plain Python, bounds against exact binomials, and cutoffs on labelled texts made up for the test."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from docweave.llm.quality_rules import chance_of_at_most, document_quality, judged_documents, measured, safe_cutoffs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_counts_equal_plain_python(spark):
    texts = [
        None, "", " \n\t", "a b", "a a a a", "a b c a b c", "a b c d a b c d x a b", "x\nx\n \n \nx ", "a\x0bb\x0cc\rd\xa0e f",
        "#*$%&|<> 🙂 é\n#", " ".join(str(i % 70) for i in range(200_000)), " ".join(map(str, range(60))), "one two three " * 40,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in measured(docs).collect()}
    assert found == {i: counts(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("n, p", [(1, 0.5), (400, 0.01), (5000, 0.05), (200_000, 0.01)])
def test_binomial_bound(spark, n, p):
    ks = sorted({0, 1, int(n * p / 2), max(0, math.ceil(n * p) - 1), math.ceil(n * p)})
    log = lambda i: math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
    want = [math.fsum(math.exp(log(i)) for i in range(k + 1)) if k < n * p else 1 for k in ks]
    rows = spark.createDataFrame([(k, n) for k in ks], "k long, n long").select("k", chance_of_at_most(F.col("k"), F.col("n"), p).alias("c"))
    assert [r.c for r in rows.orderBy("k").collect()] == pytest.approx(want, rel=1e-6)


def labelled(spark, good, bad, stratum):
    """``good`` and ``bad`` hold shares of symbols per word."""
    rows = [(stratum, is_good, 100, 500, int(100 * share), 5, 0, 0) for shares, is_good in ((good, True), (bad, False)) for share in shares]
    return spark.createDataFrame(rows, "stratum string, good boolean, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long")


def test_cutoffs_are_as_strict_as_the_labels_prove(spark):
    many = labelled(spark, [0.02] * 2000 + [0.31] * 200, [0.4] * 50 + [0.2] * 3, "many")
    few = labelled(spark, [0.02] * 100, [0.4] * 50, "few")
    harmless = labelled(spark, [0.02] * 2000, [0.01] * 50, None)
    found = safe_cutoffs(many.unionByName(few).unionByName(harmless)).collect()
    # 200 good texts of "many" have 0.31, too many to reject; "few" proves nothing; the last stratum has nothing to reject.
    assert [(r.stratum, r.rule, r.cutoff) for r in found] == [("many", "symbols", 0.35)]


def test_good_documents_stay_and_bad_ones_go(spark):
    plain = " ".join(f"word{i}" for i in range(60))
    texts = [(i, f"{plain} {i}", 1) for i in range(900)] + [(i, f"{plain} {i} " + "# " * 2 + "$$$$ %%%% " * 12 + f"{i}", 0) for i in range(900, 960)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, quality int").withColumn("lang", F.lit(None).cast("string"))
    docs = rows.select("doc_id", "text", "lang", F.lit(1).alias("good"), F.lit("x").alias("words"), F.lit(2).alias("stratum"))
    labels = rows.select("doc_id", "quality")
    labels = labels.unionByName(labels.limit(5)).unionByName(spark.createDataFrame([(None, 1), (3, None)], labels.schema))
    kept = {r.doc_id: r.kept for r in judged_documents(docs.unionByName(docs.where("doc_id = 1")), labels).collect()}
    assert kept == {i: i < 900 for i in range(960)}
    assert judged_documents(docs, labels.limit(0)).where("kept").count() == 960
    assert judged_documents(docs.limit(0), labels).count() == 0


def test_every_document_is_judged(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    found = document_quality(spark, odd)
    assert found.count() == docs.count() and found.where("kept IS NULL OR (kept AND base_failed)").count() == 0
