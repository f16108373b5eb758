"""Language of documents from word labels of a linear-chain conditional random field."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docweave.llm.textbytes import pieces
from docweave.llm.wordfeatures import Words, words_of

#: The model learns from about this many labelled documents drawn from all of them, and from the start of each.
SAMPLE_ROWS = 1_500
SAMPLE_CHARS = 10_000
#: A language with fewer documents in that draw gets about this many, or all that it has.
LANGUAGE_ROWS = 100
ROUNDS = 25
UNKNOWN = "und"
#: A text is familiar when this share of its features is known, compared with what is usual for its language.
#: A few features count as known from the start, so that single new words do not decide about short texts.
FAMILIAR_SHARE = 0.75
SPARE_FEATURES = 20
_GRAMS = (3, 4)
#: Features are told apart by more bits where only their presence counts than where they have weights.
_SEEN_BITS = 22
_BITS = 17
_STEPS = 256


def chain(scores: np.ndarray, fresh: np.ndarray, moves: np.ndarray, pairs: bool = False):
    """Forward-backward over many sequences laid end to end: the label probabilities of every word.

    ``scores`` (words x labels) are log scores, ``fresh`` marks the first word of each sequence and
    ``moves`` holds the log scores of label changes. The words are cut into runs of equal length that
    advance together: their transfer matrices give the messages at the cuts, and those the messages
    inside, so results are exact for sequences of any length. With ``pairs``, also returns the expected
    number of each label change.
    """
    n, k = scores.shape
    runs = max(1, -(-n // _STEPS))
    local = np.ones((runs * _STEPS, k))
    local[:n] = np.exp(scores - scores.max(1, keepdims=True))
    local = np.ascontiguousarray(local.reshape(runs, _STEPS, k).transpose(1, 0, 2))
    new = np.ones(runs * _STEPS, bool)
    new[:n] = fresh
    new = np.ascontiguousarray(new.reshape(runs, _STEPS).T)
    move = np.exp(moves)

    def ahead(state: np.ndarray, step: int) -> np.ndarray:
        after = state @ move
        some = new[step]
        if some.any():
            after[some] = state[some].sum(-1, keepdims=True)
        return after

    through = np.tile(np.eye(k), (runs, 1, 1))
    for step in range(_STEPS):
        through = ahead(through, step) * local[step][:, None, :]
        through /= through.max((1, 2), keepdims=True)
    left, right = np.ones((runs + 1, k)), np.ones((runs + 1, k))
    for run in range(runs):
        left[run + 1] = left[run] @ through[run]
        left[run + 1] /= left[run + 1].sum()
    for run in range(runs - 1, -1, -1):
        right[run] = through[run] @ right[run + 1]
        right[run] /= right[run].sum()
    before = np.empty((_STEPS + 1, runs, k))
    before[0] = left[:-1]
    for step in range(_STEPS):
        state = ahead(before[step], step) * local[step]
        before[step + 1] = state / state.sum(1, keepdims=True)
    changes = np.zeros((k, k))
    chance = np.empty((_STEPS, runs, k))
    after = right[1:]
    for step in range(_STEPS - 1, -1, -1):
        both = before[step + 1] * after
        chance[step] = both / both.sum(1, keepdims=True)
        inner = local[step] * after
        if pairs:
            old = ~new[step]
            total = ((before[step][old] @ move) * inner[old]).sum(1, keepdims=True)
            changes += move * ((before[step][old] / total).T @ inner[old])
        after = inner @ move.T
        after[new[step]] = 1
        after = after / after.sum(1, keepdims=True)
    chance = chance.transpose(1, 0, 2).reshape(-1, k)[:n]
    return (chance, changes) if pairs else chance


class LanguageModel:
    """Weights of word features and of label changes, per language, and which features were seen."""

    def __init__(self, texts: list[str], langs: list[str]):
        """Learn from documents of one language each.

        Every word carries its document's label, and the documents are strung together, so the model
        learns changes of language at the seams. Steps are scaled per weight by past gradients.
        """
        self.langs = sorted(set(langs))
        k = len(self.langs)
        self.weights, self.moves = np.zeros((1 << _BITS, k), np.float32), np.zeros((k, k))
        self.seen, self.usual = np.zeros(1 << _SEEN_BITS, bool), np.zeros(k)
        words = words_of(pa.array(texts, pa.string()), _GRAMS, _SEEN_BITS)
        n = len(words.which)
        if not n:
            return
        self._learn_features(words, np.searchsorted(self.langs, langs))
        if k < 2:
            return
        words = words._replace(features=words.features >> (_SEEN_BITS - _BITS))
        label = np.repeat(np.searchsorted(self.langs, langs), np.diff(words.first))
        truth = np.eye(k)[label]
        seen = np.zeros((k, k))
        np.add.at(seen, (label[:-1], label[1:]), 1)
        fresh = np.zeros(n, bool)
        fresh[0] = True
        distinct = len(words.starts)
        size = np.diff(np.r_[words.starts, len(words.features)])
        past, past_moves = np.full(self.weights.shape, 1e-6), np.full((k, k), 1e-6)
        for _ in range(ROUNDS):
            chance, changes = chain(self.scores(words)[words.which], fresh, self.moves, pairs=True)
            error = np.stack([np.bincount(words.which, truth[:, j] - chance[:, j], distinct) for j in range(k)], 1) / n
            slope = np.stack([np.bincount(words.features, np.repeat(error[:, j], size), 1 << _BITS) for j in range(k)], 1)
            slope -= 1e-7 * self.weights
            past += slope**2
            self.weights += (0.1 * slope / np.sqrt(past)).astype(np.float32)
            slope = (seen - changes) / n - 1e-6 * self.moves
            past_moves += slope**2
            self.moves += 0.5 * slope / np.sqrt(past_moves)

    def _learn_features(self, words: Words, label: np.ndarray) -> None:
        """Note all features, and per language how many of a new text's are known: half of the texts tell on the other."""
        half = np.arange(len(label)) % 2 == 0
        inside = np.zeros(len(words.starts), bool)
        inside[words.which[np.repeat(half, np.diff(words.first))]] = True
        size = np.diff(np.r_[words.starts, len(words.features)])
        self.seen[words.features[np.repeat(inside, size)]] = True
        known, total = self._known(words)
        new = ~half & (total > 0)
        share = np.bincount(label[new], known[new] / total[new], len(self.langs))
        self.usual = share / np.maximum(np.bincount(label[new], minlength=len(self.langs)), 1)
        self.seen[words.features] = True

    def _known(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Known features and all features of every text."""
        size = np.diff(np.r_[words.starts, len(words.features)])
        known = np.add.reduceat(self.seen[words.features], words.starts, dtype=np.int64)
        return tuple(np.diff(np.r_[0, np.cumsum(x[words.which])][words.first]) for x in (known, size))

    def scores(self, words: Words) -> np.ndarray:
        return np.add.reduceat(self.weights[words.features], words.starts, axis=0).astype(np.float64)

    def label(self, texts: pa.Array) -> np.ndarray:
        """Share of each language in the words of every text; zeros for a text without words."""
        return self.judge(texts)[0]

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Share of each language in the words of every text, and whether the text is familiar at all."""
        words = words_of(texts, _GRAMS, _SEEN_BITS)
        out, familiar = np.zeros((len(texts), len(self.langs))), np.zeros(len(texts), bool)
        if self.langs and len(words.which):
            known, total = self._known(words)
            words = words._replace(features=words.features >> (_SEEN_BITS - _BITS))
            fresh = np.zeros(len(words.which) + 1, bool)
            fresh[words.first] = True
            chance = chain(self.scores(words)[words.which], fresh[:-1], self.moves)
            sums = np.vstack([np.zeros(len(self.langs)), np.cumsum(chance, axis=0)])
            out = sums[words.first[1:]] - sums[words.first[:-1]]
            out /= np.maximum(out.sum(1, keepdims=True), 1e-9)
            least = FAMILIAR_SHARE * self.usual[out.argmax(1)]
            familiar = (total > 0) & (known + SPARE_FEATURES >= least * (total + SPARE_FEATURES))
        return out, familiar


def drawn(share: Column, *keys: str) -> Column:
    """Whether a row is in a sample of this share, by hashing ``keys``, so reruns draw the same rows."""
    return F.pmod(F.xxhash64(*keys, F.lit("sample")), F.lit(1 << 30)) < F.floor(share * (1 << 30))


def bounded_sample(rows: DataFrame, most: int, *keys: str) -> DataFrame:
    """About ``most`` rows, drawn by hashing ``keys``; all rows if there are fewer."""
    return rows.where(drawn(F.lit(min(1.0, most / max(1, rows.count()))), *keys))


def learn_languages(docs: DataFrame, usable: Column) -> LanguageModel:
    """Fit on a sample of the ``usable`` documents that have a language and letters.

    The sample has about ``SAMPLE_ROWS`` documents, and at least about ``LANGUAGE_ROWS`` of each language,
    so every language is learned however small its part of the documents.
    """
    start = F.substring(F.col("text").cast("string"), 1, SAMPLE_CHARS)
    labelled = docs.where(usable & F.col("lang").isNotNull()).select("doc_id", start.alias("text"), F.col("lang").cast("string").alias("lang"))
    labelled = labelled.where(F.col("text").rlike(r"\p{L}"))
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    share = F.greatest(SAMPLE_ROWS / F.sum("n").over(Window.partitionBy()), LANGUAGE_ROWS / F.col("n"))
    shares = sizes.select("lang", F.least(share, F.lit(1.0)).alias("share"))
    sample = labelled.join(F.broadcast(shares), "lang").where(drawn(F.col("share"), "doc_id", "text"))
    found = sorted((r.text, r.lang) for r in sample.select("text", "lang").collect())
    return LanguageModel([text for text, _ in found], [lang for _, lang in found])


def held_out(doc_id: str = "doc_id", parts: int = 4, part: int = 2) -> Column:
    """Whether a document is kept from learning; one without an id always is."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(True))


def language_of(text: Column, model: LanguageModel) -> Column:
    """``lang``, ``score`` and ``familiar`` of a text, as a struct.

    The whole text is labelled word by word; the language of most words wins, and ``score`` is its share.
    A text that is null or has no letter is ``und`` with score 0, as is every text when there was nothing
    to learn from. ``familiar`` tells whether its words are made like those of the learned languages; it is
    false for a text in any other language, which still gets the most similar ``lang``.
    """
    names = pa.array([*model.langs, UNKNOWN])

    @F.arrow_udf("struct<lang: string, score: double, familiar: boolean>")
    def label(texts: pa.Array, lettered: pa.Array) -> pa.Array:
        none = np.zeros((0, len(model.langs))), np.zeros(0, bool)
        share, familiar = map(np.concatenate, zip(none, *(model.judge(some) for _, some in pieces(texts, 2 << 20))))
        share = np.hstack([share, np.zeros((len(texts), 1))])
        lettered = lettered.to_numpy(zero_copy_only=False)
        share[~lettered] = 0
        best = np.where(share.any(1), share.argmax(1), len(model.langs))
        columns = [names.take(pa.array(best)), pa.array(np.clip(share.max(1), 0, 1)), pa.array(familiar & lettered)]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "familiar"])

    text = text.cast("string")
    return label(text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row; other columns are ignored."""
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", F.col("found.lang").alias("lang_pred"), "found.score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = predict_languages(docs, learn_languages(docs, ~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
