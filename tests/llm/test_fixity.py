"""Audits of made-up archives against a plain comparison of all records."""

from pyspark.sql import functions as F

from docweave.llm import fixity


def by_place(hashes):
    found = {}
    for r in hashes.collect():
        found.setdefault((r.file, r.offset), []).append((r.hash, r.page_id))
    return found


def test_finds_exactly_the_damaged_records(spark, monkeypatch):
    """The damage is made up: altered bodies, lost records, and records that only the copy has."""
    monkeypatch.setattr(fixity, "RANGE_BYTES", 300)
    monkeypatch.setattr(fixity, "FAN_OUT", 4)
    pages = [(i, f"http://a/{i}", "b" * (i % 70), i) for i in range(0, 2500, 7)]
    pages += [(2501, None, None, 1), (2502, "long", "x" * 100_000, 1), (7, "again", "b", 1)] + [(None, "u", f"no id {i}", 1) for i in range(20)]
    records = fixity.warc_records(spark.createDataFrame(pages, "page_id long, url string, html string, offset int").withColumn("hash", F.lit(1)))
    altered = records.withColumn("record", F.when(F.col("page_id").isin(21, 2502), F.upper("record")).otherwise(F.col("record")))
    original, copy = fixity.placed_hashes(records), fixity.placed_hashes(altered)
    extra = copy.where("page_id % 5 = 0").withColumn("offset", F.col("offset") + 10_000_000)
    twice = copy.where("page_id = 28")
    copy = copy.where("page_id IS NULL OR page_id <> 1400").unionByName(extra).unionByName(twice)
    found = fixity.audit_copies(original, copy)
    left, right = by_place(original), by_place(copy)
    want = {place for place in left | right if sorted(left.get(place, [])) != sorted(right.get(place, []))}
    assert {(r.file, r.offset) for r in found.collect()} == want
    states = {r.page_id: r.state for r in found.where("offset < 10000000").collect()}
    assert states == {21: "changed", 2502: "changed", 1400: "missing", 28: "changed"}
    assert found.where("offset >= 10000000 AND state = 'extra'").count() == extra.count()
    assert fixity.audit_copies(original, original.repartition(3)).collect() == []
    assert fixity.audit_copies(original, original.limit(0)).count() == len(pages)


def test_records_follow_each_other(spark):
    pages = spark.createDataFrame([(2, "u", "é"), (1, "v", None)], "page_id long, url string, html string")
    records = {r.page_id: r.record for r in fixity.warc_records(pages).collect()}
    assert "Content-Length: 2\r\n\r\né\r\n" in records[2]
    offsets = {r.page_id: r.offset for r in fixity.placed_hashes(fixity.warc_records(pages)).collect()}
    assert offsets == {1: 0, 2: len(records[1].encode())}
    assert fixity.placed_hashes(fixity.warc_records(pages.limit(0))).count() == 0
