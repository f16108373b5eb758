"""The analysis chain against a plain-Python version of the same rules."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F

from docweave.functions.porter import porter_stem
from docweave.functions.russian import russian_stem
from docweave.functions.text import ENGLISH_STOP_WORDS, RUSSIAN_STOP_WORDS, TOKEN_PATTERN
from docweave.operators import analysis as A
from docweave.operators.search_index import index_entries
from docweave.sources.tables import read_table
from docweave.plans import text
from tests.util import stored_folders

WORD = regex.compile(TOKEN_PATTERN)


def py_lower(s):
    return "".join("i" if c == "İ" else c.lower() for c in s)


def py_tokens(text):
    out = []
    for m in WORD.finditer(py_lower(text)):
        t = m.group(0)
        out += [t[i : i + 255] for i in range(0, len(t), 255)]
    return out


def py_term(token):
    if token in ENGLISH_STOP_WORDS:
        return None
    t = regex.sub("['’]s$", "", porter_stem(token))
    if t in RUSSIAN_STOP_WORDS:
        return None
    return russian_stem(t)


def py_values(row, fields):
    for f in fields:
        if f in ("title", "description"):
            if row[f] is not None:
                yield f, 0, row[f]
        elif "." in f:
            lst, attr = f.split(".")
            for i, p in enumerate(row[lst] or []):
                if p[attr] is not None:
                    yield f, i, p[attr]
        else:
            for i, v in enumerate(row[f] or []):
                if v is not None:
                    yield f, i, v


def movies(base):
    return pq.read_table(os.path.join(base, "movies.parquet")).to_pylist()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_tokenize_corpus(spark, request, folder):
    base = request.getfixturevalue(folder)
    want = []
    for row in movies(base):
        for f, e, v in py_values(row, A.TOKENIZED_FIELDS):
            want += [(row["id"], f, e, i, t) for i, t in enumerate(py_tokens(v))]
    docs = spark.read.parquet(os.path.join(base, "movies.parquet"))
    got = [tuple(r) for r in A.tokenize_corpus(docs).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_postings(spark, request, folder):
    base = request.getfixturevalue(folder)
    want = Counter()
    for row in movies(base):
        for f, e, v in py_values(row, A.ANALYZED_FIELDS):
            for t in py_tokens(v):
                term = py_term(t)
                if term is not None:
                    want[(f, term, row["id"], e)] += 1
        for f, e, v in py_values(row, ("genres", "directors.id", "actors.id", "writers.id")):
            want[(f, v, row["id"], e)] += 1
        want[("id", row["id"], row["id"], 0)] += 1
        if row["title"] is not None:
            want[("title.raw", row["title"], row["id"], 0)] += 1
    docs = spark.read.parquet(os.path.join(base, "movies.parquet"))
    got = {(r.field, r.term, r.id, r.element): r.tf for r in A.build_postings(docs).collect()}
    assert got == dict(want)


def test_each_step_of_the_chain(spark, odd):
    tokens = {t for row in movies(odd) for _, _, v in py_values(row, A.TOKENIZED_FIELDS) for t in py_tokens(v)}
    stems = {t: porter_stem(t) for t in tokens - set(ENGLISH_STOP_WORDS)}
    stripped = {s: regex.sub("['’]s$", "", s) for s in stems.values()}
    want = {
        text.english_stop: {t: t in ENGLISH_STOP_WORDS for t in tokens},
        text.english_stem: stems,
        text.possessive_strip: stripped,
        text.russian_stop: {t: t in RUSSIAN_STOP_WORDS for t in stripped.values()},
        text.russian_stem: {t: russian_stem(t) for t in set(stripped.values()) - set(RUSSIAN_STOP_WORDS)},
    }
    for job, pairs in want.items():
        assert sorted(map(tuple, job(spark, odd).collect())) == sorted(pairs.items()), job.__name__


def test_analyzed_fields_and_statistics(spark, odd):
    terms = [
        (row["id"], f, e, i, py_term(t))
        for row in movies(odd) for f, e, v in py_values(row, A.ANALYZED_FIELDS) for i, t in enumerate(py_tokens(v))
    ]
    terms = [t for t in terms if t[4] is not None]
    assert sorted(map(tuple, text.analyze_fields(spark, odd).collect())) == sorted(terms)
    units = [(f, t, (i, e if "." in f else -1)) for i, f, e, _, t in terms]
    held, total = Counter((f, t) for f, t, _ in set(units)), Counter((f, t) for f, t, _ in units)
    got = {(r.field, r.term): (r.df, r.ttf) for r in text.term_dictionary(spark, odd).collect() if r.field in A.ANALYZED_FIELDS}
    assert got == {key: (held[key], total[key]) for key in total}
    stats = {r.field: (r.doc_count, r.sum_length, r.avg_length) for r in text.field_stats(spark, odd).collect()}
    for field in {f for f, _, _ in units}:
        count, length = len({u for f, _, u in units if f == field}), sum(f == field for f, _, _ in units)
        assert stats[field] == (count, length, pytest.approx(length / count))


def test_tokenizer_edge_cases(spark):
    # Made-up text exercising placeholders, possessives, dots, NFD accents and long words.
    value = "N/A Captain's U.S.A  3.5 Café İstanbul ΣΟΦΙΑΣ " + "x" * 600
    df = spark.createDataFrame([("d", value)], "id string, title string")
    vals = A.field_values(df, ["title"])
    got = [r.token for r in A.tokenize(vals).orderBy("position").collect()]
    assert got == py_tokens(value)
    assert got[:4] == ["n", "a", "captain's", "u.s.a"]
    assert [len(t) for t in got[-3:]] == [255, 255, 90]


@pytest.mark.parametrize(
    "word,stem",
    [("caresses", "caress"), ("ponies", "poni"), ("generously", "gener"), ("relational", "relat"),
     ("captain's", "captain'"), ("hopping", "hop"), ("filing", "file"), ("happy", "happi"),
     ("triplicate", "triplic"), ("adjustment", "adjust"), ("controll", "control"),
     ("drama", "drama"), ("драма", "драма")],
)
def test_porter_examples(word, stem):
    assert porter_stem(word) == stem


@pytest.mark.parametrize(
    "word,stem",
    [("война", "войн"), ("войны", "войн"), ("войной", "войн"), ("корабли", "корабл"),
     ("люди", "люд"), ("красивая", "красив"), ("прекраснейший", "прекрасн"), ("радость", "радост"),
     ("camp", "camp")],
)
def test_russian_examples(word, stem):
    assert russian_stem(word) == stem


def test_chain_order_keeps_possessive_apostrophe():
    assert py_term("captain's") == "captain'"
    assert py_term("the") is None and py_term("и") is None


def test_only_whole_documents_are_shuffled(spark, sf0001):
    """Analysis stays in the task that read a document; indexing deals documents by id once and no single posting."""
    docs = read_table(spark, sf0001, "movies")
    exchanges = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange")
    assert exchanges(A.analyze_fields(docs)) == 0
    assert exchanges(index_entries(docs)) == 1


def test_a_common_term_is_stored_in_several_ranges(spark, tmp_path):
    rows = spark.range(2_000).selectExpr(
        "'genres' AS field", "'Drama' AS term", "cast(id AS string) AS id", "0 AS element", "1 AS tf")
    A.store_postings(rows, str(tmp_path / "postings"), 4)
    stored = spark.read.parquet(str(tmp_path / "postings"))
    assert stored.count() == 2_000
    assert stored.select(F.input_file_name()).distinct().count() > 1


def test_postings_leave_no_copy_of_the_terms(spark, sf0001):
    before = stored_folders(spark)
    A.build_postings(spark.read.parquet(f"{sf0001}/movies.parquet")).count()
    assert stored_folders(spark) == before
