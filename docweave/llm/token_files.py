"""Documents as files of token ids: tokenize, compress in checksummed blocks, and read back."""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docweave.llm import idcoder
from docweave.llm.textbytes import WHITE_SPACE, flat, pieces, span_hashes, word_spans
from docweave.session import new_work_dir

END_ID = 1
#: Ids per stored row; each row holds whole documents, so one long document may exceed it.
ROW_IDS = 1 << 21
#: Distinct words whose ids a task remembers before it starts afresh.
KNOWN_WORDS = 2_000_000
_ROW = "part int, ids_before long, n_ids long, doc_ids array<bigint>, n_tokens array<bigint>, blocks binary"
_IN_WORD = np.ones(256, bool)
_IN_WORD[list(WHITE_SPACE)] = False


def _keeps_length(word: str) -> bool:
    """Whether composing accents and lower-casing leave the word as many bytes as it has."""
    return word.isascii() or len(unicodedata.normalize("NFC", word).lower().encode()) == len(word.encode())


class WordTokenizer:
    """Tokenize texts word by word, each distinct word once.

    This gives the ids of whole texts for tokenizers that never join characters across white space, such
    as those that drop it.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None) or ""
        #: Bytes that each id stands for, if the vocabulary spells bytes.
        self.length = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.length[list(vocabulary.values())] = [len(token.removesuffix(suffix)) for token in vocabulary]
        self.forget()

    def forget(self) -> None:
        """Known words by hash, in ascending order, and where each one's ids lie."""
        self.known = np.zeros(0, np.uint64)
        self.at = self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(1 << 20, np.int32)
        self.used = 0

    def code(self, words: list[str], steady: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words, and how many each word has.

        ``steady`` words are tokenized as one text, in about half the time. Their ids must then stand for as
        many bytes as the words have, which shows where each word ends. If they do not, or for other words,
        the tokenizer itself tracks which word each id belongs to.
        """
        if steady:
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.int32)
            reached, ends = np.cumsum(self.length[ids]), np.cumsum([len(word.encode()) for word in words])
            if len(ids) and reached[-1] == ends[-1]:
                last = np.searchsorted(reached, ends)
                if (reached[last] == ends).all():
                    return ids, np.diff(last, prepend=-1)
        coded = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        return np.array(coded.ids, np.int32), np.bincount(np.array(coded.word_ids, np.int64), minlength=len(words))

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        steady = np.array([_keeps_length(word) for word in words])
        at, size = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        for group in (np.flatnonzero(steady), np.flatnonzero(~steady)):
            for low in range(0, len(group), 1 << 12):
                some = group[low : low + (1 << 12)]
                ids, sizes = self.code([words[i] for i in some], bool(steady[some[0]]))
                at[some], size[some] = self.used + np.cumsum(sizes) - sizes, sizes
                while self.used + len(ids) > len(self.ids):
                    self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
                self.ids[self.used : self.used + len(ids)] = ids
                self.used += len(ids)
        place = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, place, hashes)
        self.at = np.insert(self.at, place, at)
        self.size = np.insert(self.size, place, size)

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each hash is or would be among the known ones, and whether it is."""
        place = np.searchsorted(self.known, hashes)
        return place, np.append(self.known, np.uint64(0))[place] == hashes if len(self.known) else np.zeros(len(hashes), bool)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text closed by ``end_id``, and the number of ids of each text."""
        data, starts = flat(texts)
        begin, end, first_word = word_spans(_IN_WORD[data], starts)
        distinct, example, which = np.unique(span_hashes(data, begin, end), return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > KNOWN_WORDS:
            self.forget()
        new = np.flatnonzero(~self.places(distinct)[1])
        if len(new):
            raw = data.tobytes()
            spans = zip(begin[example[new]].tolist(), end[example[new]].tolist())
            self.learn(distinct[new], [raw[a:b].decode("utf-8", "replace") for a, b in spans])
        place = self.places(distinct)[0]
        at, size = self.at[place][which], self.size[place][which]
        before = np.concatenate([[0], np.cumsum(size)])
        per_text = np.diff(before[first_word])
        source = np.arange(before[-1]) + np.repeat(at - before[:-1], size)
        out = np.full(before[-1] + len(texts), end_id, np.int32)
        kept = np.ones(len(out), bool)
        kept[np.cumsum(per_text + 1) - 1] = False
        out[kept] = self.ids[source]
        return out, per_text + 1


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Tokenize every whole text and store the ids under ``path`` in ascending ``doc_id`` order.

    ``tokenizer`` is the path of a ``tokenizers`` definition that drops white space; by default
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names. The driver reads it once and sends it
    to the tasks. Rows are range-sorted by ``doc_id``; each task writes rows of about ``ROW_IDS`` ids. A
    null text is empty and gives the end id alone; null ids sort first; repeated rows are stored as often
    as they are given. Other columns are ignored.
    """
    definition = Path(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        coder = _tokenizer(definition)
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def row() -> pa.RecordBatch:
            nonlocal before
            doc_ids = pa.concat_arrays([x for x, _, _ in held])
            ids, sizes = np.concatenate([x for _, x, _ in held]), np.concatenate([x for _, _, x in held])
            lists = [pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), x) for x in (doc_ids, pa.array(sizes))]
            numbers = [pa.array([part], pa.int32()), pa.array([before]), pa.array([len(ids)])]
            before += len(ids)
            held.clear()
            blocks = pa.array([b"".join(idcoder.encode(ids))], pa.binary())
            return pa.RecordBatch.from_arrays([*numbers, *lists, blocks], [f.split()[0] for f in _ROW.split(", ")])

        for batch in batches:
            for at, texts in pieces(batch.column(1), 4 << 20):
                held.append((batch.column(0).slice(at, len(texts)), *coder.encode(texts, end_id)))
                if sum(len(ids) for _, ids, _ in held) >= ROW_IDS:
                    yield row()
        if held:
            yield row()

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = slim.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(run, _ROW).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Decode stored documents: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, if asked, ``ids``.

    ``start`` counts the ids of all documents before this one. A damaged block fails the read.
    """
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, sizes, blocks in zip(*batch.columns):
                ids, sizes = idcoder.decode(blocks.as_py()).astype("<u4"), sizes.values.to_numpy()
                ends = np.cumsum(sizes)
                each = [ids[a:b] for a, b in zip(ends - sizes, ends)]
                columns = [doc_ids.values, pa.array(start.as_py() + ends - sizes), pa.array(sizes)]
                columns.append(pa.array([zlib.crc32(x.tobytes()) for x in each], pa.int64()))
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in schema.split(", ")])

    rows = spark.read.parquet(path)
    # One row per written part, so this running total stays small whatever the number of documents.
    totals = [(r.part, r.n) for r in rows.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()]
    starts, total = [], 0
    for part, n in totals:
        starts.append((part, total))
        total += n
    offsets = F.broadcast(spark.createDataFrame(starts, "part int, part_start long"))
    placed = rows.join(offsets, "part").select((F.col("part_start") + F.col("ids_before")).alias("start"), "doc_ids", "n_tokens", "blocks")
    return placed.mapInArrow(run, schema)


def stored_token_ids(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the documents to a new folder of token files and return what a reader finds there."""
    path = new_work_dir(docs.sparkSession, "token-ids")
    write_token_files(docs, path, tokenizer)
    return read_token_files(docs.sparkSession, path)


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents of the folder, read back."""
    return stored_token_ids(spark.read.parquet(f"{folder}/documents.parquet"))
