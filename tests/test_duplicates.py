"""People entered twice: small made-up credits, and a comparison of all pairs of a film in plain Python."""

import unicodedata
from collections import defaultdict
from itertools import combinations

import pytest

from docweave.functions.edits import osa_distance
from docweave.operators.duplicates import duplicate_people
from docweave.plans import catalogue
from docweave.sources.tables import read_sources
from tests.util import stored_folders


def _words(name):
    return sorted(unicodedata.normalize("NFC", name or "").lower().split())


def _alike(a, b):
    if not a or len(a) != len(b):
        return False
    if a == b:
        return True
    return any(
        a[:i] + a[i + 1 :] == b[:j] + b[j + 1 :] and min(len(x), len(y)) > 2 and osa_distance(x, y) == 1
        for i, x in enumerate(a) for j, y in enumerate(b)
    )


def _expected(people, links, films):
    names, root, cast = {p: _words(name) for p, name in people}, {p: p for p, _ in people}, defaultdict(set)
    for film, person in links:
        if film in films and person in names:
            cast[film].add(person)

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for members in cast.values():
        by_name = defaultdict(list)
        for p in members:
            by_name[tuple(names[p])].append(p)
        for same in by_name.values():
            for p in same[1:] if names[same[0]] else ():
                low, high = sorted((find(same[0]), find(p)))
                root[high] = low
        for a, b in combinations(by_name, 2):
            if _alike(list(a), list(b)):
                low, high = sorted((find(by_name[a][0]), find(by_name[b][0])))
                root[high] = low
    groups = defaultdict(list)
    for p, name in people:
        groups[find(p)].append((p, name, find(p)))
    return {row for group in groups.values() if len(group) > 1 for row in group}


def test_groups_follow_shared_films(spark):
    people = [
        ("p1", "Ann  Lee Fox"), ("p2", "fox ann lee"), ("p3", "Ann Lee Fxo"), ("p4", "Ann Lee Fox"), ("p5", None), ("p6", " "),
        ("p7", "Bo Rémy"), ("p8", "BO Rémy"), ("p9", "Bob Rémy"), ("q1", " "), ("q2", "Ann Leo Fxo"), ("q3", "Ann Lee"),
    ]
    links = [("f1", p) for p in ("p1", "p2", "p2", "p5", "p6", "q1", "q3")] + [("f2", p) for p in ("p2", "p3", "p7", "p8", "p9")]
    links += [("f3", "p3"), ("f3", "q2"), ("gone", "p4"), ("gone", "p1"), ("f4", "p4"), ("f4", "nobody")]
    films = ["f1", "f2", "f3", "f4"]
    got = duplicate_people(
        spark.createDataFrame(people, "id string, full_name string"),
        spark.createDataFrame(links, "film_work_id string, person_id string"),
        spark.createDataFrame([(f,) for f in films], "id string"),
    )
    want = _expected(people, links, films)
    assert {r[0] for r in want} == {"p1", "p2", "p3", "q2", "p7", "p8"}
    assert sorted(map(tuple, got.collect())) == sorted(want)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_source_people(spark, request, folder):
    base = request.getfixturevalue(folder)
    s = read_sources(spark, base)
    people = [tuple(r) for r in s["person"].select("id", "full_name").collect()]
    links = [tuple(r) for r in s["person_film_work"].select("film_work_id", "person_id").collect()]
    films = {r[0] for r in s["film_work"].select("id").collect()}
    assert sorted(map(tuple, catalogue.duplicate_people(spark, base).collect()), key=str) == sorted(_expected(people, links, films), key=str)


def test_every_credit_is_stored_once(spark):
    before = stored_folders(spark)
    duplicate_people(
        spark.createDataFrame([("p1", "Ann Fox"), ("p2", "Fox Ann"), ("p3", "Bo Lee")], "id string, full_name string"),
        spark.createDataFrame([("f1", p) for p in ("p1", "p1", "p2", "p3")], "film_work_id string, person_id string"),
        spark.createDataFrame([("f1",)], "id string"),
    )
    tables = [spark.read.parquet(str(f)) for f in stored_folders(spark) - before if not f.name.startswith("rdd-")]
    assert sum(t.count() for t in tables if "film_work_id" in t.columns) == 3
