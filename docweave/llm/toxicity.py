"""Toxicity of documents, from a word model that is kept from leaning on mentions of groups of people."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm.language import bounded_sample, held_out
from docweave.llm.textbytes import pieces
from docweave.llm.wordfeatures import words_of

#: Labelled documents of each class that the model learns from at most, and how much of a long one.
SAMPLE_ROWS = 1_500
SAMPLE_CHARS = 8_000
#: Words of a passage; a text is as toxic as its worst one.
PASSAGE_WORDS = 1_000
ROUNDS = 60
#: Terms for groups of people; those of one line can stand for each other in a neutral sentence.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrant", "refugee", "citizen", "native"),
    ("immigrants", "refugees", "citizens", "natives"),
)
SWAP_PENALTY = 5.0
_GRAMS = (4, 5, 6)
_BITS = 18


def _soft(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


class ToxicityModel:
    """Each word is toxic with a chance given by its features; a text is toxic if any of its words is.

    Trained on whole texts by their label alone. For every identity term in a labelled text, the text is also
    scored with another term of the same line in its place, and the squared change is penalised.
    """

    def __init__(self, texts: list[str], toxic: list[int]):
        self.weights = np.zeros(1 << _BITS, np.float32)
        self.base = -9.0
        label = np.array(toxic, float)
        self.ready = 0 < label.sum() < len(label)
        if not self.ready:
            return
        terms = [t for line in IDENTITY_TERMS for t in line]
        words = words_of(pa.array([*texts, *terms], pa.string()), _GRAMS, _BITS)
        named = words.which[words.first[len(texts) : len(texts) + len(terms)]]
        n, distinct = len(texts), len(words.starts)
        which = words.which[: words.first[n]]
        owner = np.repeat(np.arange(n), np.diff(words.first[: n + 1]))
        pairs = np.unique(owner * distinct + which)
        owner, which = pairs // distinct, pairs % distinct
        swaps = self._swaps(named, np.bincount(which, minlength=distinct))
        size = np.diff(np.r_[words.starts, len(words.features)])
        share = np.where(label == 1, 0.5 / label.sum(), 0.5 / (n - label.sum()))
        past, past_base = np.full(len(self.weights), 1e-8), 1e-8
        for _ in range(ROUNDS):
            score = self.word_scores(words.features, words.starts)
            total = np.bincount(owner, _soft(score)[which], n) + 1e-9
            # The log chance of a clean text is minus the total, so its slope is -1, and 1 / (e^total - 1) else.
            pull = share * np.where(label == 1, 1 / np.expm1(np.minimum(total, 50)), -1)
            slope = np.bincount(which, pull[owner], distinct)
            a, b, often = swaps
            change = 2 * SWAP_PENALTY * often / n * (_soft(score[a]) - _soft(score[b]))
            slope -= np.bincount(a, change, distinct) - np.bincount(b, change, distinct)
            slope /= 1 + np.exp(-score)
            each = np.bincount(words.features, np.repeat(slope, size), len(self.weights)) - 1e-6 * self.weights
            past += each**2
            self.weights += (0.3 * each / np.sqrt(past)).astype(np.float32)
            past_base += slope.sum() ** 2
            self.base = min(-4.0, self.base + 0.1 * slope.sum() / np.sqrt(past_base))

    @staticmethod
    def _swaps(named: np.ndarray, often: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word, its stand-in, and in how many labelled texts the word is."""
        found, at = [], 0
        for line in IDENTITY_TERMS:
            own = named[at : at + len(line)]
            found += [(a, b, often[a]) for a in own for b in own if a != b]
            at += len(line)
        return tuple(np.array(x) for x in zip(*found))

    def word_scores(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self.base + np.add.reduceat(self.weights[features], starts).astype(float)

    def score(self, texts: pa.Array) -> np.ndarray:
        words = words_of(texts, _GRAMS, _BITS)
        if not self.ready or not len(words.which):
            return np.zeros(len(texts))
        each = _soft(self.word_scores(words.features, words.starts))
        # Every word is a little suspect, so only passages of like length compare.
        size = np.diff(words.first)
        passages = np.maximum(1, -(-size // PASSAGE_WORDS))
        start = np.cumsum(passages) - passages
        owner = np.repeat(start, size) + (np.arange(size.sum()) - np.repeat(words.first[:-1], size)) // PASSAGE_WORDS
        # Repeats of a word add nothing: a passage is as toxic as its distinct words.
        pairs = np.unique(owner * len(each) + words.which)
        total = np.bincount(pairs // len(each), each[pairs % len(each)], passages.sum())
        return -np.expm1(-np.maximum.reduceat(total, start))


def learn_toxicity(docs: DataFrame, labels: DataFrame, usable: Column) -> ToxicityModel:
    """Fit on about ``SAMPLE_ROWS`` ``usable`` labelled documents of each class.

    A label need not be about the start of a long text, so those starts teach only a class without short texts.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic").where(usable)
    sample = [bounded_sample(known.where(F.col("toxic") == c), SAMPLE_ROWS, "doc_id") for c in (0, 1)]
    text = F.col("text").cast("string")
    texts = docs.where("text IS NOT NULL").select("doc_id", F.substring(text, 1, SAMPLE_CHARS).alias("text"), (F.length(text) > SAMPLE_CHARS).alias("cut"))
    found = texts.join(F.broadcast(sample[0].union(sample[1])), "doc_id").select("text", "toxic", "cut").collect()
    whole = {r.toxic for r in found if not r.cut}
    found = sorted((r.text, r.toxic) for r in found if not r.cut or r.toxic not in whole)
    return ToxicityModel([text for text, _ in found], [toxic for _, toxic in found])


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """Chance that a text is toxic; 0 for a text without words and when there was nothing to learn from."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.score(some) for _, some in pieces(texts, 2 << 20))]))

    return score(text.cast("string"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5) of every row; other columns are ignored."""
    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), toxicity_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of the folder; a fifth of the labels is held out from learning."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    kept = held_out(parts=5, part=0)
    model = learn_toxicity(docs, labels, ~kept)
    return score_toxicity(docs, model).select("doc_id", kept.alias("held_out"), "score", "predicted")
