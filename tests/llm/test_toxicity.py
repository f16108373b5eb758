import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from docweave.llm import toxicity

INSULTS = ["blockhead", "dimwit", "numbskull"]


def sample(n, seed, mention):
    """Made-up sentences: toxic ones hold an insult, and ``mention`` of them also name a group."""
    rng = random.Random(seed)
    neutral = [a + b for a in "ka lo mi nu re so ta vu".split() for b in "dal fen gir hos jum lek".split()]
    texts, labels = [], []
    for i in range(n):
        words = rng.choices(neutral, k=rng.randint(5, 60))
        toxic = i % 2
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(INSULTS)
        if rng.random() < mention[toxic]:
            words.append(rng.choice(["muslim", "gay"]))
        texts.append(" ".join(words))
        labels.append(toxic)
    return texts, labels


def test_neutral_mentions_score_lower_with_the_penalty(monkeypatch):
    texts, labels = sample(400, 1, (0.0, 0.9))
    neutral = pa.array(["kadal lofen a gay neighbour", "my muslim friend sotal"])
    fair = toxicity.ToxicityModel(texts, labels).score(neutral)
    monkeypatch.setattr(toxicity, "SWAP_PENALTY", 0.0)
    plain = toxicity.ToxicityModel(texts, labels).score(neutral)
    assert (fair < plain).all() and (fair < 0.5).all()


def test_held_out_accuracy_and_odd_rows(spark):
    texts, labels = sample(600, 2, (0.1, 0.1))
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(1000, None, 0), (1001, "", 0), (1002, "12 %", 0), (None, "dimwit", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    known = spark.createDataFrame([*enumerate(labels), (1000, 1), (1001, None), (None, 1)], "doc_id long, toxic int")
    kept = F.col("doc_id") % 3 == 0
    model = toxicity.learn_toxicity(docs, known, ~kept)
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(got) == len(rows)
    assert np.mean([got[i].predicted == y for i, y in enumerate(labels) if i % 3 == 0]) > 0.97
    assert [got[i].score for i in (1000, 1001, 1002)] == [0, 0, 0] and got[None].predicted == 1
    assert all(0 <= r.score <= 1 for r in got.values())


def test_one_class_teaches_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = toxicity.learn_toxicity(docs, spark.createDataFrame([(1, 1)], "doc_id long, toxic int"), F.lit(True))
    assert [tuple(r) for r in toxicity.score_toxicity(docs, model).collect()] == [(1, 0.0, 0)]
    assert toxicity.score_toxicity(docs.limit(0), model).collect() == []


def test_length_alone_is_not_toxic(spark):
    """Made-up texts: clean ones joined stay clean, long ones with an insult do not, and long ones teach as well."""
    texts, labels = sample(600, 5, (0.1, 0.1))
    model = toxicity.ToxicityModel(texts, labels)
    clean = [t for t, y in zip(*sample(800, 6, (0.1, 0.1))) if not y]
    joined = " ".join(clean)
    found = model.score(pa.array([joined, joined + " dimwit " + joined, None, " ".join(f"unseen{i}" for i in range(20_000))]))
    assert (found[[0, 2, 3]] < 0.5).all() and found[1] >= 0.5
    long = [(i, " ".join([t] * 60), y) for i, (t, y) in enumerate(zip(texts, labels))]
    docs = spark.createDataFrame([(i, t) for i, t, _ in long], "doc_id long, text string")
    known = spark.createDataFrame([(i, y) for i, _, y in long], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, known, F.lit(True))).collect()}
    assert sum(got[i] == y for i, _, y in long) > 0.97 * len(long)
