"""Changes of result pages between two indexes, against the pages themselves."""

from pyspark.sql import functions as F

from docweave.operators import search as S
from docweave.operators.search_index import SearchIndex
from docweave.sources.tables import read_table


def _pages(index, log):
    texts = dict(log.select("query_id", "query_text").collect())
    return {(texts[r["query_id"]], r["id"]): r["rank"] for r in S.batch_search(index, log).collect()}


def test_only_moved_documents_are_reported(spark, odd):
    log = read_table(spark, odd, "search_log")
    docs = read_table(spark, odd, "movies")
    # A catalogue that lost some films and renamed others.
    renamed = F.when(F.crc32("id") % 5 == 0, "Star Camp").otherwise(F.col("title"))
    old, new = SearchIndex.of(docs), SearchIndex.of(docs.where(F.crc32("id") % 7 > 0).withColumn("title", renamed))
    before, after = _pages(old, log), _pages(new, log)
    asked = {r["query_text"]: r["count"] for r in log.groupBy("query_text").count().collect()}
    want = {(*key, before.get(key), after.get(key), asked[key[0]]) for key in before | after if before.get(key) != after.get(key)}
    got = S.search_changes(old, new, log)
    assert got.columns == ["query_text", "id", "old_rank", "new_rank", "searches"]
    assert want and {tuple(r) for r in got.collect()} == want
    assert S.search_changes(old, old, log).isEmpty()
