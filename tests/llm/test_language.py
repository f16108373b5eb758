import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from docweave.llm import language

SYLLABLES = {"en": "the ing tion and th er".split(), "de": "sch ung über ein cht kei".split(), "fr": "eau ment que ê oi tre".split()}


def text(rng, lang, n=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_chain_matches_enumeration():
    """Probabilities of words and label changes over two short sequences, against all labellings."""
    rng = np.random.default_rng(1)
    scores, moves = rng.normal(size=(6, 2)), rng.normal(size=(2, 2))
    fresh = np.array([True, False, False, False, True, False])
    chance, changes = language.chain(scores, fresh, moves, pairs=True)
    want, want_changes, total = np.zeros((6, 2)), np.zeros((2, 2)), 0
    for code in range(64):
        y = [code >> i & 1 for i in range(6)]
        steps = [(y[i - 1], y[i]) for i in range(1, 6) if not fresh[i]]
        weight = np.exp(sum(scores[i, y[i]] for i in range(6)) + sum(moves[s] for s in steps))
        total += weight
        want[range(6), y] += weight
        for s in steps:
            want_changes[s] += weight
    assert np.allclose(chance, want / total) and np.allclose(changes, want_changes / total)


def test_long_sequences_equal_short_ones():
    rng = np.random.default_rng(2)
    scores, moves = rng.normal(size=(3000, 3)), rng.normal(size=(3, 3))
    fresh = np.zeros(3000, bool)
    fresh[[0, 1100]] = True
    both = language.chain(scores, fresh, moves)
    assert np.allclose(both[1100:], language.chain(scores[1100:], fresh[1100:], moves))


def test_predicts_held_out_documents_and_odd_texts(spark):
    rng = random.Random(4)
    rows = [(i, text(rng, lang), lang, "x") for i in range(300) for lang in [rng.choice(list(SYLLABLES))]]
    rows += [(900, None, "en", "x"), (901, "", None, "x"), (902, "12 !? … 🙂", "de", "x"), (None, text(rng, "de"), None, "x")]
    rows += [(903, text(rng, "en", 30) + " " + text(rng, "fr", 90), "en", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = language.learn_languages(docs, ~language.held_out())
    got = {r.doc_id: r for r in language.predict_languages(docs, model).collect()}
    assert len(got) == len(rows)
    right = [got[i].lang_pred == lang for i, _, lang, _ in rows[:300]]
    assert np.mean(right) > 0.97
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert got[None].lang_pred == "de"
    assert got[903].lang_pred == "fr" and 0.6 < got[903].score < 0.9


def test_rare_languages_are_learned_from_a_bounded_sample(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_ROWS", 60)
    rng = random.Random(9)
    rows = [(i, text(rng, ("en", "de")[i % 2]), ("en", "de")[i % 2]) for i in range(3000)]
    rows += [(i, text(rng, "fr", 4000 if i % 2 else 40), "fr") for i in range(3000, 3006)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = []
    monkeypatch.setattr(language, "LanguageModel", lambda texts, langs, fit=language.LanguageModel: learned.extend(langs) or fit(texts, langs))
    model = language.learn_languages(docs, F.lit(True))
    assert learned.count("fr") == 6 and all(60 < learned.count(lang) < 140 for lang in ("en", "de"))
    fresh = [(i, text(rng, lang), lang) for i, lang in enumerate(["fr", "en", "de"] * 10)]
    got = language.predict_languages(spark.createDataFrame(fresh, docs.schema), model).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {i: lang for i, _, lang in fresh}


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    model = language.learn_languages(docs, F.lit(True))
    assert [tuple(r) for r in language.predict_languages(docs, model).collect()] == [(1, "und", 0.0)]
    assert language.predict_languages(docs.limit(0), model).collect() == []


def test_empty_column():
    assert language.LanguageModel(["a b", "c d"], ["x", "y"]).label(pa.array([], pa.string())).shape == (0, 2)
