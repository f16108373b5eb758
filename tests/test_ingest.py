"""Raw document validation and ingestion against a plain-Python reading of the rules."""

import json
import re

import pytest

from docweave.operators import validation as V
from docweave.plans import ingest
from docweave.plans.load import Deployment
from docweave.schemas import DOCUMENT_COLUMNS
from tests.util import norm, spark_rows

STRINGS = ("id", "title", "description")
LISTS = ("genres", "directors", "actors", "writers", "directors_names", "actors_names", "writers_names")
PEOPLE = ("directors", "actors", "writers")


def _is_decimal_text(s: str) -> bool:
    return re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", s.strip(" ")) is not None


def py_problems(body):
    try:
        v = json.loads(body.strip(" \t\r\n"))
    except (ValueError, AttributeError):
        return {("$", "not_json")}, None
    if not isinstance(v, dict):
        return {("$", "not_json")}, None
    out = set()
    for f in STRINGS:
        if f in v and v[f] is not None and not isinstance(v[f], str):
            out.add((f, "not_string"))
    r = v.get("imdb_rating")
    number = isinstance(r, (int, float)) and not isinstance(r, bool)
    if r is not None and not number and not (isinstance(r, str) and _is_decimal_text(r)):
        out.add(("imdb_rating", "not_float"))
    for f in LISTS:
        if f in v and v[f] is not None and not isinstance(v[f], list):
            out.add((f, "not_list"))
    for k in v:
        if k not in DOCUMENT_COLUMNS:
            out.add((k, "unknown_field"))
    for lst in PEOPLE:
        if isinstance(v.get(lst), list):
            for e in v[lst]:
                if isinstance(e, dict):
                    out.update((f"{lst}.{k}", "unknown_field") for k in e if k not in ("id", "name"))
    doc_id = v["id"] if isinstance(v.get("id"), str) else None
    return out, doc_id


def _batches(spark, base):
    return spark.read.parquet(f"{base}/doc_batches.parquet")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_line_problems_match_plain_python(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = _batches(spark, base).collect()
    want = set()
    for r in rows:
        problems, doc_id = py_problems(r["body"])
        want.update((r["line_id"], r["batch_id"], doc_id, f, p) for f, p in problems)
    got = {tuple(x) for x in V.line_problems(_batches(spark, base)).collect()}
    assert got == want


def test_made_up_bodies(spark):
    # Bodies made up for the test: one per rule, valid ones included.
    bodies = [
        '{"id": "a", "imdb_rating": "7.5", "genres": ["x", "x"]}',
        '  {"id": "b", "title": null}  ',
        '{"id": "c", "imdb_rating": "N/A"}',
        '{"id": "d", "imdb_rating": [1]}',
        '{"id": "e", "title": 5}',
        '{"id": "f", "genres": "Drama"}',
        '{"id": "g", "description": {"x": 1}}',
        '{"id": "h", "year": 1999}',
        '{"id": "i", "actors": [{"id": "p", "name": "n", "age": 3}]}',
        '{"id": "j", "title": "cut',
        '[1, 2]',
        '{"id": 7}',
        '{"Title": "case counts"}',
        '{"id": "k", "imdb_rating": true}',
    ]
    df = spark.createDataFrame([(i, i // 5, b) for i, b in enumerate(bodies)], "line_id bigint, batch_id bigint, body string")
    got = {tuple(x) for x in V.line_problems(df).collect()}
    want = set()
    for i, b in enumerate(bodies):
        problems, doc_id = py_problems(b)
        want.update((i, i // 5, doc_id, f, p) for f, p in problems)
    assert got == want
    assert {(r["line_id"], r["path"]) for r in V.strict_schema(df).collect()} == {
        (7, "year"), (8, "actors.age"), (12, "Title")}


def _typed(v: dict) -> dict:
    def names(xs):
        return None if xs is None else [x if isinstance(x, str) or x is None else json.dumps(x) for x in xs]

    def people(xs):
        if xs is None:
            return None
        return [{"id": e.get("id"), "name": e.get("name")} if isinstance(e, dict) else None for e in xs]

    r = v.get("imdb_rating")
    doc = {
        "id": v.get("id"), "title": v.get("title"), "description": v.get("description"),
        "imdb_rating": None if r is None else float(r),
        "genres": names(v.get("genres")),
    }
    for lst in PEOPLE:
        doc[lst] = people(v.get(lst))
    for n in ("directors_names", "actors_names", "writers_names"):
        doc[n] = names(v.get(n))
    return doc


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ingest_matches_plain_python(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = sorted(_batches(spark, base).collect(), key=lambda r: (r["batch_id"], r["line_id"]))
    bad_batches = {r["batch_id"] for r in rows if py_problems(r["body"])[0]}
    target = {r["id"]: r.asDict(recursive=True) for r in spark.read.parquet(f"{base}/movies.parquet").collect()}
    for r in rows:
        if r["batch_id"] in bad_batches:
            continue
        v = json.loads(r["body"].strip(" \t\r\n"))
        if v.get("id") is None:
            continue
        target[v["id"]] = _typed(v)
    want = sorted((tuple(norm(d[c]) for c in DOCUMENT_COLUMNS) for d in target.values()), key=repr)
    got = spark_rows(ingest.ingest_raw_documents(spark, base))
    assert len(got) == len(want)
    assert got == want


def test_gate_and_quarantine_agree(spark, sf001):
    gate = {r["batch_id"]: r for r in ingest.validation_gate(spark, sf001).collect()}
    q = ingest.quarantine_batches(spark, sf001).collect()
    rejected = {b for b, r in gate.items() if not r["accepted"]}
    assert {r["batch_id"] for r in q} == rejected
    assert len(q) == sum(gate[b]["lines"] for b in rejected)
    assert all(r["reasons"] == sorted(r["reasons"]) for r in q)


def test_text_after_the_object_and_loose_numbers_are_refused(spark):
    # Bodies made up for the test.
    bad = ['{"id": "a"} trailing', '{"id": "a"}{"id": "b"}', '{"id": "a"}, {"id": "b"}', '{"id": "a"}]', '{"id": "a"}, 1] x', ""]
    loose = ['{"imdb_rating": "%s"}' % r for r in ("7.5f", "7.5d", "NaN", "Infinity", "0x1p3")]
    fine = ['\n {"id": "a"}\t', '{"imdb_rating": " 7.5 "}', '{"imdb_rating": "-1e1"}']
    rows = [(i, i, b) for i, b in enumerate(bad + loose + fine)]
    found = V.line_problems(spark.createDataFrame(rows, "line_id bigint, batch_id bigint, body string")).collect()
    want = [(i, "not_json") for i in range(len(bad))] + [(len(bad) + i, "not_float") for i in range(len(loose))]
    assert sorted((r["line_id"], r["problem"]) for r in found) == want


def test_quarantine_takes_each_batch_once(spark, tmp_path):
    """Lines made up for the test; the first batch comes again with the second."""
    path = str(tmp_path / "quarantine")
    first = spark.createDataFrame([(1, 7, "{", ["body:json"]), (2, 7, "{}", [])], ingest.QUARANTINE_SCHEMA)
    second = spark.createDataFrame([(3, 8, None, ["body:json"])], ingest.QUARANTINE_SCHEMA)
    for lines in (first, first.unionByName(second), second):
        ingest.append_quarantine(spark, path, lines)
    assert sorted(r["line_id"] for r in ingest.read_quarantine(spark, path).collect()) == [1, 2, 3]


def test_strict_ingest_refuses_everything(spark, sf0001):
    """One broken line, made up for the test, joins batches that may all be valid."""
    lines = spark.read.parquet(f"{sf0001}/doc_batches.parquet")
    broken = lines.limit(1).selectExpr("-1L AS line_id", "-1L AS batch_id", "received_at", "'{' AS body")
    dep = Deployment.seeded(spark, sf0001, "strict-ingest", with_cursors=False)
    before = dep.target.latest()
    with pytest.raises(ingest.BatchRejected):
        ingest.ingest(spark, lines.unionByName(broken), dep, strict=True)
    assert dep.target.latest() == before
