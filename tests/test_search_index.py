"""The stored index: always equal to one built from scratch, whatever writes came before."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from docweave.operators import search_index
from docweave.operators.search import (
    EXPANSIONS, batch_search, best_candidates, facet_logged_searches, multi_match, multi_match_scores, ranked, search_explain,
)
from docweave.operators.search_index import ENTRIES, SearchIndex, folder_of, index_segments, next_segment
from docweave.plans import load
from docweave.plans.load import Deployment
from docweave.sources.tables import read_table
from tests.util import spark_rows


def assert_like_fresh(dep):
    fresh, stored = SearchIndex.of(dep.target.read()), dep.index()
    assert spark_rows(stored.postings()) == spark_rows(fresh.postings())
    assert spark_rows(stored.terms.select("field", "term", "df", "ttf")) == spark_rows(fresh.terms.select("field", "term", "df", "ttf"))
    assert stored.stats == fresh.stats


@pytest.mark.parametrize("most_segments", [8, 2])
def test_index_follows_cycles_edits_and_removals(spark, odd, monkeypatch, most_segments):
    """Titles and a new film are made up for the test."""
    monkeypatch.setattr(search_index, "MAX_SEGMENTS", most_segments)
    dep = Deployment.seeded(spark, odd, "index-law", with_index=True)
    assert load.run_cycle(spark, odd, dep)
    assert_like_fresh(dep)
    some = dep.target.read().orderBy("id").limit(20)
    edited = some.withColumn("title", F.lit("Zzyzx camp")).withColumn("actors", F.lit(None).cast(some.schema["actors"].dataType))
    docs = edited.unionByName(edited.limit(1).withColumn("id", F.lit("new"))).checkpoint()
    dep.target.upsert(docs, next_segment(dep.target, docs))
    dep.remove(docs.where("id != 'new'").select("id").limit(5))
    assert len(index_segments(dep.target)) == {8: 4, 2: 2}[most_segments]
    assert_like_fresh(dep)


def test_logged_searches_from_the_stored_index(spark, odd):
    log = read_table(spark, odd, "search_log")
    fresh = SearchIndex.of(load.sync_cycle(spark, odd))
    assert spark_rows(load.search_stored_index(spark, odd), 6) == spark_rows(batch_search(fresh, log, max_expansions=EXPANSIONS), 6)


def test_a_search_opens_only_the_folders_of_its_terms(spark, sf0001):
    index = SearchIndex.of(read_table(spark, sf0001, "movies"))
    terms = spark.createDataFrame([("camp",), ("star",)], "term string")
    wanted = {r[0] for r in terms.select(folder_of(F.col("term"))).collect()}
    found = index.entries_of(terms).select(F.regexp_extract(F.col("_metadata.file_path"), "folder=([0-9]+)", 1).cast("int")).distinct()
    assert {r[0] for r in found.collect()} <= wanted
    assert index.entries_of(terms).where("term = 'camp'").count() == index.entries.where("term = 'camp'").count() > 0


def test_a_write_without_index_ends_it(spark, sf0001):
    dep = Deployment.seeded(spark, sf0001, "index-gap", with_index=True, with_cursors=False)
    assert index_segments(dep.target) and dep.target.has_part(ENTRIES)
    docs = dep.target.read().limit(3).checkpoint()
    dep.target.upsert(docs)
    assert index_segments(dep.target) == []
    dep.target.upsert(docs, next_segment(dep.target, docs))
    assert_like_fresh(dep)


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_pruned_batch_search_equals_scoring_everything(spark, request, folder):
    base = request.getfixturevalue(folder)
    log = read_table(spark, base, "search_log")
    index = SearchIndex.of(read_table(spark, base, "movies"))
    texts = log.select(F.col("query_text").alias("text")).distinct().withColumn("qkey", F.col("text"))
    every = multi_match_scores(index, texts, max_expansions=EXPANSIONS)
    want = log.join(ranked(every, 10, part="qkey"), F.col("query_text") == F.col("qkey")).select("query_id", "rank", "id", "score")
    assert spark_rows(batch_search(index, log, max_expansions=EXPANSIONS), 6) == spark_rows(want, 6)


def test_only_documents_that_can_win_are_scored(spark):
    """Scores made up for the test: one good document for each of many that hold only the common term."""
    rows = [("title", "rare", f"r{i:02}", 9.0 + i / 100) for i in range(12)] + [("title", "common", f"c{i:04}", 1.0 + i % 7 / 10) for i in range(5000)]
    rows += [("title", "common", "r11", 1.0)]
    lists = spark.createDataFrame(rows, "field string, query_term string, id string, score double").withColumn("block", F.floor(4 * F.log2("score")).cast("int"))
    asked = spark.createDataFrame([("both", "title", t, 1) for t in ("rare", "common")] + [("one", "title", "common", 2)], "qkey string, field string, query_term string, mult int")
    found, _ = best_candidates(lists, asked, 10)
    assert {r.id for r in found.where("qkey = 'both'").collect()} == {f"r{i:02}" for i in range(12)}
    assert {int(r.id[1:]) % 7 for r in found.where("qkey = 'one'").collect()} <= {5, 6}


def test_explained_scores_add_up(spark, odd):
    index = SearchIndex.of(read_table(spark, odd, "movies"))
    rows = search_explain(index, "drama camp camp", EXPANSIONS).collect()
    assert len({(r.id, r.field, r.query_term, r.term) for r in rows}) == len(rows)
    sums = {}
    for r in rows:
        assert r.score == pytest.approx(r.weight * r.idf * r.tf * 2.2 / (r.tf + r.norm) * (2 if r.query_term == "camp" else 1))
        sums[r.id, r.field] = sums.get((r.id, r.field), 0) + r.score
    assert all(r.field_score == pytest.approx(sums[r.id, r.field]) for r in rows)
    best = {r.id: r.field_score for r in rows if r.best}
    assert best == pytest.approx({r.id: r.score for r in multi_match(index, "drama camp camp", EXPANSIONS).collect()})


def test_genres_of_every_logged_search(spark, odd):
    log = read_table(spark, odd, "search_log")
    index = SearchIndex.of(read_table(spark, odd, "movies"))
    texts = log.select(F.col("query_text").alias("text")).distinct().withColumn("qkey", F.col("text"))
    genres = {r.id: {g for g in r.genres if g is not None} for r in index.docs.select("id", "genres").collect()}
    counts = {}
    for r in multi_match_scores(index, texts, max_expansions=EXPANSIONS).select("qkey", "id").collect():
        for genre in genres[r.id]:
            counts.setdefault(r.qkey, Counter())[genre] += 1
    want = {(text, genre, n, rank) for text, own in counts.items()
            for rank, (genre, n) in enumerate(sorted(own.items(), key=lambda x: (-x[1], x[0])), 1) if rank <= 100}
    found = facet_logged_searches(index, log, max_expansions=EXPANSIONS).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want
