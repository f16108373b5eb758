"""Phrase search against plain Python over analyzed positions."""

from collections import defaultdict

import pytest

from docweave.operators import analysis as A
from docweave.operators.search import analyze_queries
from docweave.plans import search
from docweave.sources.tables import read_table

MOVIE = "id string, title string, description string, directors_names array<string>, actors_names array<string>, writers_names array<string>"


def _movies(spark, *rows):
    return spark.createDataFrame([(i, title, None, [], names, None) for i, title, names in rows], MOVIE)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_logged_phrases_match_plain_python(spark, request, folder):
    base = request.getfixturevalue(folder)
    log = read_table(spark, base, "search_log").select("query_text").distinct()
    phrases = defaultdict(list)
    for text, at, term in analyze_queries(log, "query_text", "query_text").collect():
        phrases[text].append((at, term))
    values = defaultdict(dict)
    for r in A.analyze_fields(read_table(spark, base, "movies"), A.TOKENIZED_FIELDS).collect():
        values[r["id"], r["field"], r["element"]][r["position"]] = r["term"]
    want = defaultdict(int)
    for text, terms in phrases.items():
        base_at = min(terms)[0]
        for (doc, field, _), held in values.items():
            if len(terms) > 1:
                want[text, doc, field] += sum(all(held.get(p + at - base_at) == t for at, t in terms) for p in held)
    got = {(r["query_text"], r["id"], r["field"]): r["occurrences"] for r in search.search_phrases(spark, base).collect()}
    assert got == {key: n for key, n in want.items() if n}
