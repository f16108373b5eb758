"""Search jobs against plain-Python scoring over the same postings.

The postings come from the analysis chain (tested on its own); everything
after them, including fuzzy expansion over all term pairs, is recomputed here
without Spark.
"""

import math
from collections import defaultdict

import pytest

from docweave.operators import analysis as A
from docweave.operators import search as S
from docweave.plans import search
from tests.test_analysis import py_term, py_tokens

K1, B = 1.2, 0.75
NESTED = ("directors.name", "actors.name", "writers.name", "directors.id", "actors.id", "writers.id")
KEYWORD = ("id", "genres", "title.raw", "directors.id", "actors.id", "writers.id")


def osa(a: str, b: str) -> int:
    d = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) + 1):
        d[i][0] = i
    for j in range(len(b) + 1):
        d[0][j] = j
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            cost = 0 if a[i - 1] == b[j - 1] else 1
            d[i][j] = min(d[i - 1][j] + 1, d[i][j - 1] + 1, d[i - 1][j - 1] + cost)
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                d[i][j] = min(d[i][j], d[i - 2][j - 2] + 1)
    return d[len(a)][len(b)]


def allowed(n: int) -> int:
    return 0 if n <= 2 else (1 if n <= 5 else 2)


class PyIndex:
    def __init__(self, rows):
        self.tf = defaultdict(lambda: defaultdict(int))  # field -> (term, id, unit) -> tf
        self.length = defaultdict(lambda: defaultdict(int))  # field -> (id, unit) -> len
        for r in rows:
            unit = r["element"] if r["field"] in NESTED else -1
            self.tf[r["field"]][(r["term"], r["id"], unit)] += r["tf"]
            self.length[r["field"]][(r["id"], unit)] += r["tf"]
        self.df = {f: defaultdict(int) for f in self.tf}
        for f, m in self.tf.items():
            for (t, _, _) in m:
                self.df[f][t] += 1

    def stats(self, f):
        lens = self.length[f]
        return len(lens), sum(lens.values()) / len(lens)

    def vocab(self, f):
        return set(self.df[f])

    def expansions(self, f, q, cap=50):
        out = []
        for t in self.vocab(f):
            e = osa(q, t)
            if e <= allowed(len(q)):
                out.append((t, 1 - e / min(len(q), len(t))))
        out.sort(key=lambda x: (-x[1], x[0]))
        return out if cap is None else out[:cap]

    def scores(self, f, qterms, fuzzy=False, keyword=False, blend=True, cap=50):
        """{(id, unit): score} for a list of query-term occurrences."""
        if f not in self.tf:
            return {}
        n, avg = self.stats(f)
        b = 0.0 if keyword else B
        by_unit = defaultdict(dict)
        for (t, i, u), tf in self.tf[f].items():
            by_unit[t][(i, u)] = tf
        out = defaultdict(float)
        for q in qterms:
            exp = self.expansions(f, q, cap) if fuzzy else [(q, 1.0)]
            exp = [(t, w) for t, w in exp if t in self.df[f]]
            if not exp:
                continue
            shared = max(self.df[f][t] for t, _ in exp)
            for t, w in exp:
                df = shared if (fuzzy and blend) else self.df[f][t]
                idf = math.log(1 + (n - df + 0.5) / (df + 0.5))
                for key, tf in by_unit[t].items():
                    norm = 1 - b + b * self.length[f][key] / avg
                    out[key] += w * idf * tf * (K1 + 1) / (tf + K1 * norm)
        return dict(out)


@pytest.fixture(scope="module")
def setup(spark, odd):
    docs = spark.read.parquet(f"{odd}/movies.parquet")
    rows = A.build_postings(docs).collect()
    return odd, PyIndex(rows)


def qterms(spark, text):
    rows = S.analyze_queries(S.single_query(spark, text), "qkey", "text").collect()
    return [r["query_term"] for r in sorted(rows, key=lambda r: r["qpos"])]


def close(got: dict, want: dict):
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-9, abs=1e-12), k


def doc_level(scores):
    return {i: s for (i, _), s in scores.items()}


@pytest.mark.parametrize("field,text", [("title", "camp"), ("description", "the dark war"), ("actors_names", "unknown extra")])
def test_bm25(spark, setup, field, text):
    base, py = setup
    got = {r["id"]: r["score"] for r in search.bm25_score(spark, base, field, text).collect()}
    close(got, doc_level(py.scores(field, qterms(spark, text))))


@pytest.mark.parametrize("field,text", [("title", "cmap"), ("description", "mountian river")])
def test_fuzzy_match(spark, setup, field, text):
    base, py = setup
    got = {r["id"]: r["score"] for r in search.fuzzy_match(spark, base, field, text).collect()}
    close(got, doc_level(py.scores(field, qterms(spark, text), fuzzy=True)))


def best_fields(py, q, text):
    """{id: score} of the five-field search for the analyzed terms ``q`` of ``text``."""
    best = defaultdict(float)
    for f in S.MULTI_MATCH_TEXT_FIELDS:
        for i, s in doc_level(py.scores(f, q, fuzzy=True)).items():
            best[i] = max(best[i], s)
    for i, s in doc_level(py.scores("genres", [text], fuzzy=True, keyword=True, blend=False, cap=None)).items():
        best[i] = max(best[i], s)
    return best


@pytest.mark.parametrize("text", ["camp", "Drama", "unknwon extra"])
def test_multi_match(spark, setup, text):
    base, py = setup
    best = best_fields(py, qterms(spark, text), text)
    got = {r["id"]: r["score"] for r in search.multi_match(spark, base, text).collect()}
    close(got, dict(best))
    top = sorted(search.top_hits(spark, base, text).collect(), key=lambda r: r["rank"])
    want = sorted(best.items(), key=lambda x: (-round(x[1], 6), x[0]))[:10]
    assert [r["id"] for r in top] == [i for i, _ in want]
    assert [r["rank"] for r in top] == list(range(1, len(want) + 1))


@pytest.mark.parametrize("all_terms", [False, True])
def test_nested(spark, setup, all_terms):
    base, py = setup
    text = "unknown extra"
    q = qterms(spark, text)
    units = py.scores("actors.name", q)
    if all_terms:
        held = defaultdict(set)
        for (t, i, u) in py.tf["actors.name"]:
            if t in q:
                held[(i, u)].add(t)
        units = {k: s for k, s in units.items() if held[k] == set(q)}
    per = defaultdict(list)
    for (i, _), s in units.items():
        per[i].append(s)
    job = search.nested_all_terms if all_terms else search.nested_match
    got = {r["id"]: (r["matched_elements"], r["score"]) for r in job(spark, base).collect()}
    assert set(got) == set(per)
    for i, ss in per.items():
        assert got[i][0] == len(ss)
        assert got[i][1] == pytest.approx(sum(ss) / len(ss), rel=1e-9)


def test_bool_must_is_sum_of_clauses(spark, setup):
    base, py = setup
    title = doc_level(py.scores("title", qterms(spark, "star")))
    per = defaultdict(list)
    for (i, _), s in py.scores("actors.name", qterms(spark, "unknown extra")).items():
        per[i].append(s)
    want = {i: title[i] + sum(per[i]) / len(per[i]) for i in title if i in per}
    got = {r["id"]: r["score"] for r in search.bool_must(spark, base).collect()}
    close(got, want)


def test_search_all_fields(spark, setup):
    base, py = setup
    best = defaultdict(float)
    for text in ["N//A", "Drama"]:
        best.clear()
        for f in S.ALL_FIELDS_ANALYZED:
            for i, s in doc_level(py.scores(f, qterms(spark, text))).items():
                best[i] = max(best[i], s)
        for f in S.ALL_FIELDS_KEYWORD:
            for i, s in doc_level(py.scores(f, [text], keyword=True)).items():
                best[i] = max(best[i], s)
        got = {r["id"]: r["score"] for r in search.search_all_fields(spark, base, text).collect()}
        close(got, dict(best))


def test_terms_facet_and_match_all(spark, setup):
    base, _ = setup
    docs = spark.read.parquet(f"{base}/movies.parquet").collect()
    counts = defaultdict(int)
    for d in docs:
        for g in set(d["genres"] or []):
            if g is not None:
                counts[g] += 1
    want = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:100]
    got = sorted(search.terms_facet(spark, base).collect(), key=lambda r: r["rank"])
    assert [(r["genre"], r["doc_count"]) for r in got] == want
    assert search.match_all(spark, base).count() == len(docs)


def test_logged_searches_and_those_without_hits(spark, setup):
    base, py = setup
    log = spark.read.parquet(f"{base}/search_log.parquet").collect()
    terms = {r["query_text"]: [t for t in map(py_term, py_tokens(r["query_text"] or "")) if t is not None] for r in log}
    best = {text: {} if text is None else best_fields(py, q, text) for text, q in terms.items()}
    top = {text: sorted(hits.items(), key=lambda x: (-round(x[1], 6), x[0]))[:10] for text, hits in best.items()}
    want = sorted((r["query_id"], rank, i) for r in log for rank, (i, _) in enumerate(top[r["query_text"]], 1))
    assert sorted((r["query_id"], r["rank"], r["id"]) for r in search.batch_search(spark, base).collect()) == want
    want = set()
    for text in (text for text, hits in best.items() if not hits):
        times = [r["issued_at"] for r in log if r["query_text"] == text]
        known = [t for t in times if t is not None]
        want.add((text, len(times), min(known, default=None), max(known, default=None), bool(terms[text])))
    got = [tuple(r) for r in search.unanswered_searches(spark, base).collect()]
    assert len(got) == len(want) and set(got) == want


def test_hits_are_counted_and_faceted_whole(spark, setup):
    base, py = setup
    ids = set(best_fields(py, qterms(spark, "camp"), "camp"))
    assert [tuple(r) for r in search.hit_count(spark, base, "camp").collect()] == [("camp", len(ids))]
    counts = defaultdict(int)
    for d in spark.read.parquet(f"{base}/movies.parquet").collect():
        for g in set(d["genres"] or []) - {None} if d["id"] in ids else ():
            counts[g] += 1
    want = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:100]
    got = sorted(search.facet_search_hits(spark, base, "camp").collect(), key=lambda r: r["rank"])
    assert [(r["genre"], r["doc_count"]) for r in got] == want


def test_match_text_counts_distinct_terms(spark, setup):
    base, py = setup
    want = defaultdict(int)
    for term in set(qterms(spark, "the dark war war")):
        for i in {i for (t, i, _) in py.tf["description"] if t == term}:
            want[i] += 1
    got = search.match_text(spark, base, "description", "the dark war war").collect()
    assert {r["id"]: r["matched_terms"] for r in got} == dict(want)


def test_term_lookup_compares_exactly(spark, setup):
    base, _ = setup
    docs = spark.read.parquet(f"{base}/movies.parquet").collect()
    title = next(d["title"] for d in docs if d["title"])
    actor = next(p["id"] for d in docs for p in d["actors"] or [] if p["id"])
    held = {
        ("id", docs[0]["id"]): lambda d: d["id"] == docs[0]["id"],
        ("title.raw", title): lambda d: d["title"] == title,
        ("title.raw", title.swapcase() + " "): lambda d: False,
        ("genres", "Drama"): lambda d: "Drama" in (d["genres"] or []),
        ("actors.id", actor): lambda d: any(p["id"] == actor for p in d["actors"] or []),
    }
    for (field, value), holds in held.items():
        got = search.term_lookup(spark, base, field, value).collect()
        assert sorted(map(str, got)) == sorted(str(d) for d in docs if holds(d)), field


def test_fuzzy_expand_against_all_pairs(spark, setup):
    base, py = setup
    got = defaultdict(list)
    for r in search.fuzzy_expand(spark, base, "title").collect():
        got[r["query_term"]].append((r["term"], r["weight"]))
    assert got
    for q, rows in got.items():
        want = py.expansions("title", q)
        assert [t for t, _ in sorted(rows, key=lambda x: (-x[1], x[0]))] == [t for t, _ in want], q


def test_fuzzy_expand_random_strings_against_all_pairs(spark):
    import random

    from docweave.operators.fuzzy import fuzzy_expand

    rng = random.Random(7)
    alpha = "abcд"

    def word(n):
        return "".join(rng.choice(alpha) for _ in range(n))

    # Random strings made up for the test, lengths around the variant/length-join boundary.
    vocab = {word(rng.choice([1, 2, 3, 4, 5, 6, 8, 12, 23, 24, 25, 26, 30])) for _ in range(300)}
    queries = set()
    for w in sorted(vocab)[:120]:
        chars = list(w)
        if len(chars) > 1 and rng.random() < 0.5:
            i = rng.randrange(len(chars) - 1)
            chars[i], chars[i + 1] = chars[i + 1], chars[i]
        if rng.random() < 0.5:
            chars.insert(rng.randrange(len(chars) + 1), rng.choice(alpha))
        queries.add("".join(chars))
    q = spark.createDataFrame([(x,) for x in queries], "query_term string")
    v = spark.createDataFrame([(x,) for x in vocab], "term string")
    got = {(r.query_term, r.term, r.edits) for r in fuzzy_expand(q, v, None).collect()}
    want = {(a, b, osa(a, b)) for a in queries for b in vocab if osa(a, b) <= allowed(len(a))}
    assert got == want


def test_a_lone_ending_does_not_break_fuzzy_search(spark):
    """Titles made up for the test; a lone "s" stems to an empty term."""
    from docweave.operators.fuzzy import fuzzy_expand

    terms = spark.createDataFrame([("",), ("camp",)], "term string")
    got = fuzzy_expand(terms.withColumnRenamed("term", "query_term"), terms).collect()
    assert sorted((r.query_term, r.term, r.edits, r.weight) for r in got) == [("", "", 0, 1.0), ("camp", "camp", 0, 1.0)]


def test_a_long_dotted_token_is_one_match(spark):
    from docweave.functions.text import TOKEN_PATTERN

    text = spark.createDataFrame([("a." * 20_000 + "b c",)], "text string")
    found = text.selectExpr(f"size(regexp_extract_all(text, r\"{TOKEN_PATTERN}\", 0)) AS n").first()
    assert found.n == 2
