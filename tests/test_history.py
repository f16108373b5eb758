"""The change log of documents against a plain replay of the writes."""

import math

import pytest

from docweave.operators.history import START, document_changes as changes_of, periods
from docweave.plans.sync import document_changes
from docweave.schemas import DOCUMENT_COLUMNS, SOURCE_SCHEMAS, SOURCE_WRITES

ROLES = {"director": "directors", "actor": "actors", "writer": "writers"}


class Catalogue:
    """The source rows in plain Python, changed write by write."""

    def __init__(self, tables):
        self.films = {r["id"]: (r["title"], r["description"], r["rating"]) for r in tables["film_work"]}
        self.names = {t: {r["id"]: r[c] for r in tables[t]} for t, c in (("genre", "name"), ("person", "full_name"))}
        self.links = {t: {} for t in ("genre_film_work", "person_film_work")}
        for r in tables["genre_film_work"]:
            self.links["genre_film_work"].setdefault(r["film_work_id"], set()).add((r["genre_id"], None))
        for r in tables["person_film_work"]:
            self.links["person_film_work"].setdefault(r["film_work_id"], set()).add((r["person_id"], r["role"]))

    def apply(self, w):
        table, alive = w["table_name"], w["op"] == "upsert"
        if table in self.links:
            own = self.links[table].setdefault(w["id"], set())
            (own.add if alive else own.discard)((w["ref_id"], w["role"]))
            return {w["id"]}
        rows = self.films if table == "film_work" else self.names[table]
        rows.pop(w["id"], None)
        if alive:
            rows[w["id"]] = (w["title"], w["description"], w["rating"]) if table == "film_work" else w["name"]
        if table == "film_work":
            return {w["id"]}
        return {film for film, own in self.links[f"{table}_film_work"].items() if any(ref == w["id"] for ref, _ in own)}

    def document(self, film):
        if film not in self.films:
            return None
        title, description, rating = self.films[film]
        last = lambda v: (v is None, v or "")
        linked = self.links["genre_film_work"].get(film, set())
        doc = {"id": film, "title": title, "description": description, "imdb_rating": rating}
        doc["genres"] = sorted({self.names["genre"].get(ref) for ref, _ in linked}, key=last) or [None]
        known = self.names["person"]
        for role, people in ROLES.items():
            own = {(ref, known[ref]) if ref in known else (None, None) for ref, r in self.links["person_film_work"].get(film, set()) if r == role}
            own = sorted(own, key=lambda p: last(p[0]))
            doc[people], doc[f"{people}_names"] = own or None, [name for _, name in own]
        return doc


def replay(tables, writes):
    catalogue, docs, found = Catalogue(tables), {}, {}
    same = lambda a, b: a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))
    for w in sorted(writes, key=lambda w: w["write_seq"]):
        touched = {w["id"]} if w["table_name"] not in catalogue.names else {
            film for film, own in catalogue.links[f"{w['table_name']}_film_work"].items() if any(ref == w["id"] for ref, _ in own)}
        before = {film: catalogue.document(film) for film in touched}
        catalogue.apply(w)
        for film, old in before.items():
            new = catalogue.document(film)
            if old is None or new is None:
                if old is not new:
                    found[film, w["write_seq"]] = ("created" if old is None else "deleted", [], w["committed_at"])
            elif fields := [c for c in DOCUMENT_COLUMNS if not same(old[c], new[c])]:
                found[film, w["write_seq"]] = ("changed", fields, w["committed_at"])
    return found


def by_key(df):
    rows = df.collect()
    found = {(r["id"], r["write_seq"]): (r["change"], r["fields"], r["committed_at"]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_equals_plain_replay(spark, request, folder):
    base = request.getfixturevalue(folder)
    read = lambda t: [r.asDict() for r in spark.read.parquet(f"{base}/{t}.parquet").collect()]
    want = replay({t: read(t) for t in SOURCE_SCHEMAS}, read("source_writes"))
    assert {change for change, _, _ in want.values()} == {"created", "deleted", "changed"}
    assert by_key(document_changes(spark, base)) == want


def test_film_and_person_come_back(spark):
    """Writes made up for the test: a film is deleted and created again, and so is a person linked to it."""
    tables = {t: [] for t in SOURCE_SCHEMAS}
    tables["film_work"] = [{"id": "f", "title": "t", "description": None, "rating": None, "modified": None}]
    tables["person_film_work"] = [{"film_work_id": "f", "person_id": "p", "role": "actor"}] * 2
    steps = [
        ("person", "upsert", "p", "Ann"), ("film_work", "delete", "f", None), ("person", "upsert", "p", "Bea"), ("film_work", "upsert", "f", None),
        ("person", "delete", "p", None), ("person", "upsert", "p", "Bea"), ("person", "upsert", "p", "Bea"), ("film_work", "delete", "g", None),
    ]
    writes = [dict.fromkeys(SOURCE_WRITES.names) | {"write_seq": i, "table_name": t, "op": op, "id": key, "name": name, "title": "t"} for i, (t, op, key, name) in enumerate(steps)]
    made = {t: spark.createDataFrame([tuple(r.get(c) for c in s.names) for r in tables[t]], s) for t, s in SOURCE_SCHEMAS.items()}
    found = by_key(changes_of(made, spark.createDataFrame([tuple(w[c] for c in SOURCE_WRITES.names) for w in writes], SOURCE_WRITES)))
    assert found == replay(tables, writes)
    assert [found["f", i][0] for i in (0, 1, 3, 4, 5)] == ["changed", "deleted", "created", "changed", "changed"] and len(found) == 5
    assert changes_of(made, spark.createDataFrame([], SOURCE_WRITES)).count() == 0


def test_periods_take_one_shuffle(spark):
    rows = spark.createDataFrame([("f", "g"), ("f", "g")], "film_work_id string, genre_id string")
    writes = spark.createDataFrame([("delete", 1, None, "f", "g")], "op string, write_seq long, committed_at timestamp, film_work_id string, genre_id string")
    states = periods(rows, writes, ["film_work_id", "genre_id"])
    assert states._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert sorted((r.since, r.alive) for r in states.collect()) == [(START, True), (1, False)]
