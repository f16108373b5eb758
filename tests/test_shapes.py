"""Shapes of raw documents against Python's own JSON reader."""

import json
from collections import defaultdict

import pytest

from docweave.operators.shapes import document_shapes
from docweave.operators.validation import line_problems
from docweave.plans import ingest
from docweave.sources.tables import read_table

TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}


def _shapes(value, path=""):
    if isinstance(value, dict):
        parts = [(f"{path}.{key}" if path else key, part) for key, part in value.items()]
    else:
        parts = [(path + "[]", part) for part in value] if isinstance(value, list) else []
    return {(p, TYPES[type(part)]) for p, part in parts}.union(*(_shapes(part, p) for p, part in parts))


def _expected(lines, not_json):
    counts = defaultdict(int)
    for line, batch, body in lines:
        for shape in {("$", "not_json")} if line in not_json else _shapes(json.loads(body)):
            counts[batch, *shape] += 1
    return {(*key, n, not any(k[0] < key[0] and k[1:] == key[1:] for k in counts)) for key, n in counts.items()}


def test_every_level_counts_once_per_line(spark):
    # Bodies made up for the test.
    bodies = [
        (1, 2, '{"id": "a", "actors": [{"name": "x"}, {"name": null, "Name": 1}], "n": [[1, "1"], []]}'),
        (2, 1, '{"id": 7, "id": "b", "a.b": 1, "a": {"b": 2, "c": {"d": {"e": [true]}}}, "x y\'": 1e400}'),
        (3, 1, "[1]"), (4, 2, "{}"), (5, 2, "{"), (6, 3, '{"id": "a"}'), (7, 3, '{"id": "a"}'), (8, 3, '{"": {"": 0}}'),
    ]
    got = document_shapes(spark.createDataFrame(bodies, "line_id long, batch_id long, body string"))
    want = _expected(bodies, {3, 5})
    assert {tuple(r) for r in got.collect()} == want
    assert document_shapes(spark.createDataFrame([], "line_id long, batch_id long, body string")).isEmpty()


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_incoming_documents(spark, request, folder):
    base = request.getfixturevalue(folder)
    batches = read_table(spark, base, "doc_batches")
    not_json = {r["line_id"] for r in line_problems(batches).where("problem = 'not_json'").collect()}
    lines = batches.select("line_id", "batch_id", "body").collect()
    assert {tuple(r) for r in ingest.document_shapes(spark, base).collect()} == _expected(lines, not_json)
