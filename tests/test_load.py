"""Target jobs against reference SQL, and the laws they promise."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from docweave.operators import analysis as A
from docweave.plans import load
from docweave.plans.load import Deployment
from docweave.schemas import DOCUMENT, DOCUMENT_COLUMNS
from docweave.sinks.target import DocumentTarget
from tests.util import assert_same, duck, norm, spark_rows, stored_folders

CASES = {
    "ensure_target": (load.ensure_target, load.ENSURE_TARGET_SQL),
    "upsert_documents": (load.upsert_documents, load.UPSERT_DOCUMENTS_SQL),
    "purge_deleted": (load.purge_deleted, load.PURGE_DELETED_SQL),
    "full_load": (load.full_load, load.FULL_LOAD_SQL),
    "sync_cycle": (load.sync_cycle, load.SYNC_CYCLE_SQL),
    "late_commit_sync": (load.late_commit_sync, load.LATE_COMMIT_SYNC_SQL),
    "placeholder_scan": (load.placeholder_scan, load.PLACEHOLDER_SCAN_SQL),
    "index_reconcile": (load.index_reconcile, load.INDEX_RECONCILE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same(job(spark, base), duck(base), sql)


def test_cycle_twice_changes_nothing_more(spark, sf001):
    dep = Deployment.seeded(spark, sf001, "law-cycle")
    assert load.run_cycle(spark, sf001, dep)
    once = spark_rows(dep.target.read())
    cursors = spark_rows(dep.cursors.read())
    load.run_cycle(spark, sf001, dep)
    assert spark_rows(dep.target.read()) == once
    assert spark_rows(dep.cursors.read()) == cursors


def test_full_load_saves_newest_change_per_table(spark, sf001):
    dep = Deployment(spark, f"{load.new_work_dir(spark, 'law-full')}")
    load.full_load(spark, sf001, dep)
    con = duck(sf001)
    got = {r["source"]: r["modified"] for r in dep.cursors.read().collect()}
    for t in ("film_work", "genre", "person"):
        want = con.execute(f"SELECT max(modified) FROM {t}").fetchone()[0]
        assert norm(got[t]) == norm(want)
    first = spark_rows(dep.target.read())
    load.full_load(spark, sf001, dep)
    assert spark_rows(dep.target.read()) == first


def test_refresh_postings_equals_reindex_from_scratch(spark, sf001):
    got = spark_rows(load.refresh_postings(spark, sf001))
    want = spark_rows(A.build_postings(load.sync_cycle(spark, sf001)))
    assert got == want


def test_bulk_actions_round_trip(spark, odd):
    stored = {r["id"]: r.asDict(recursive=True) for r in spark.read.parquet(f"{odd}/movies.parquet").collect()}
    rows = load.bulk_actions(spark, odd).collect()
    assert len(rows) == len(stored)
    for r in rows:
        assert json.loads(r["action"]) == {"index": {"_index": "movies", "_id": r["id"]}}
        body = json.loads(r["source"])
        assert list(body) == DOCUMENT_COLUMNS
        assert norm(body) == norm(stored[r["id"]])


def test_upsert_rewrites_only_touched_buckets(spark, sf001):
    from pyspark.sql import functions as F

    dep = Deployment.seeded(spark, sf001, "law-buckets", with_cursors=False)
    before = dep.target.manifest()
    stored = dep.target.read()
    one = stored.orderBy("id").limit(1).withColumn("title", F.lit("made up for the test"))
    v = dep.target.upsert(one)
    after = dep.target.manifest()
    changed = {b for b in after if after[b] != before.get(b)}
    assert len(changed) == 1 and after[changed.pop()] == v
    assert set(after) == set(before)
    rows = {r["id"]: r for r in dep.target.read().collect()}
    assert len(rows) == stored.count()
    assert rows[one.first()["id"]]["title"] == "made up for the test"
    gone = stored.orderBy("id").limit(3).select("id")
    dep.target.delete(gone)
    left = dep.target.read()
    assert left.count() == len(rows) - 3
    assert left.join(gone, "id", "left_semi").count() == 0


def test_another_bucket_count_keeps_ids_unique(spark, tmp_path):
    docs = spark.range(40).select(F.col("id").cast("string"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in DOCUMENT.fields[1:]])
    DocumentTarget(spark, str(tmp_path), 64).write(docs)
    again = DocumentTarget(spark, str(tmp_path), 8)
    again.upsert(docs.where("id < 9"))
    assert sorted(r.id for r in again.read().select("id").collect()) == sorted(str(i) for i in range(40))
    again.replace(again.read())
    assert again.stored_buckets() == 8 and again.read().count() == 40


def test_cursor_moves_past_a_change_that_no_film_uses(spark, sf0001, tmp_path):
    dep = Deployment.seeded(spark, sf0001, "moved", with_cursors=False)
    load.full_load(spark, sf0001, dep)
    version, before = dep.target.latest(), {r.source: r.modified for r in dep.cursors.read().collect()}
    base = str(tmp_path / "later")
    # A plain copy would keep the mode of a folder that is read-only.
    os.mkdir(base)
    for name in set(os.listdir(sf0001)) - {"genre.parquet"}:
        os.symlink(os.path.join(sf0001, name), os.path.join(base, name))
    unused = spark.createDataFrame([("00000000-0000-0000-0000-000000000000", "Unused")], "id string, name string")
    unused = unused.withColumn("modified", F.lit(before["genre"]) + F.expr("INTERVAL 1 DAY"))
    spark.read.parquet(f"{sf0001}/genre.parquet").unionByName(unused).write.parquet(f"{base}/genre.parquet")
    assert load.run_cycle(spark, base, dep) is False
    after = {r.source: r.modified for r in dep.cursors.read().collect()}
    assert dep.target.latest() == version
    assert after == before | {"genre": before["genre"] + dt.timedelta(days=1)}


def test_a_cycle_stores_its_documents_compressed(spark, sf0001):
    before = stored_folders(spark)
    load.sync_cycle(spark, sf0001)
    new = {f.name for f in stored_folders(spark) - before}
    assert new and not any(name.startswith("rdd-") for name in new)
