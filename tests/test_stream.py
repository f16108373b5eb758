"""Streaming jobs: final results against reference SQL, split inputs and restarts."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from docweave.plans import ingest
from docweave.plans.load import Deployment
from docweave.schemas import DOCUMENT
from docweave.streaming.documents import StreamIngest


def _split_copy(spark, base: str, table: str, parts: int, order: str | None = None) -> str:
    """A folder whose ``table`` is stored as ``parts`` files, written one after another.

    With ``order`` each file holds one range of that column, so the stream
    sees the rows in that order; without, rows are interleaved at random.
    """
    out = tempfile.mkdtemp(prefix="docweave-split-")
    for name in os.listdir(base):
        if name.endswith(".parquet") and name != f"{table}.parquet":
            shutil.copy(os.path.join(base, name), out)
    df = spark.read.parquet(os.path.join(base, f"{table}.parquet"))
    split = df.repartitionByRange(parts, order) if order else df.repartition(parts)
    tagged = split.withColumn("__part", spark_partition_id()).cache()
    for i in range(parts):
        rows = tagged.where(f"__part = {i}").drop("__part").coalesce(1)
        rows.write.mode("append").parquet(os.path.join(out, f"{table}.parquet"))
    tagged.unpersist()
    return out


def test_late_lines_reopen_their_batch(spark, tmp_path):
    """Made-up batches whose last lines come in a second run: one stays valid, one turns invalid."""
    line = lambda i, b, doc, title: (i, b, f'{{"id": "{doc}", "title": {title}}}')
    early = [line(1, 1, "n1", '"a"'), line(2, 1, "n2", '"b"'), line(3, 2, "old", '"new"'), line(4, 2, "n4", '"d"')]
    late = [line(5, 1, "n3", '"c"'), line(6, 2, "n5", "5")]
    base, columns = str(tmp_path), "line_id bigint, batch_id bigint, body string"

    def arrive(rows):
        lines = spark.createDataFrame(rows, columns).selectExpr("line_id", "batch_id", "timestamp_micros(line_id) AS received_at", "body")
        lines.coalesce(1).write.mode("append").parquet(f"{base}/doc_batches.parquet")

    seed = spark.createDataFrame([("old", "was here")], "id string, title string")
    seed = seed.select(*[F.col(f.name) if f.name in seed.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in DOCUMENT.fields])
    streamed, whole = (Deployment(spark, f"{base}/{name}") for name in ("streamed", "whole"))
    for dep in (streamed, whole):
        dep.target.write(seed)
    titles = lambda dep: {r.id: r.title for r in dep.target.read().collect()}
    arrive(early)
    StreamIngest(spark, f"{base}/stream", streamed.target).run(base)
    assert titles(streamed) == {"old": "new", "n1": "a", "n2": "b", "n4": "d"}
    arrive(late)
    runner = StreamIngest(spark, f"{base}/stream", streamed.target)
    runner.run(base)
    ingest.ingest(spark, spark.read.parquet(f"{base}/doc_batches.parquet"), whole)
    assert titles(streamed) == titles(whole) == {"old": "was here", "n1": "a", "n2": "b", "n3": "c"}
    assert sorted(r.line_id for r in runner.quarantine.read().collect()) == [3, 4, 6]


def test_rejected_batch_leaves_newer_documents_alone(spark, tmp_path):
    """Made-up batches: documents are edited elsewhere between two runs, then a bad batch and a good one name them."""
    base = str(tmp_path)

    def arrive(rows):
        lines = spark.createDataFrame(rows, "line_id long, batch_id long, body string")
        lines.selectExpr("line_id", "batch_id", "timestamp_micros(line_id) AS received_at", "body").coalesce(1).write.mode("append").parquet(f"{base}/doc_batches.parquet")

    def edit(titles):
        docs = spark.createDataFrame(titles, "id string, title string")
        target.upsert(docs.select(*[F.col(f.name) if f.name in docs.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in DOCUMENT.fields]))

    target = Deployment(spark, f"{base}/dep").target
    run = lambda: StreamIngest(spark, f"{base}/stream", target).run(base)
    titles = lambda: {r.id: r.title for r in target.read().collect()}
    target.ensure()
    edit([("a", "first"), ("b", "first"), ("c", "first")])
    arrive([(1, 1, '{"id": "a", "title": "streamed"}'), (2, 1, '{"id": "b", "title": "streamed"}')])
    run()
    edit([("a", "edited"), ("c", "edited")])
    # The second batch was never accepted; the last line turns the first one invalid.
    arrive([(3, 2, '{"id": "a", "title": 5}'), (4, 2, '{"id": "c", "title": "bad batch"}')])
    run()
    assert titles() == {"a": "edited", "b": "streamed", "c": "edited"}
    arrive([(5, 1, '{"id": "c", "title": 5}')])
    run()
    assert titles() == {"a": "edited", "b": "first", "c": "edited"}
    arrive([(6, 3, '{"id": "a", "title": "streamed again"}')])
    run()
    assert titles() == {"a": "streamed again", "b": "first", "c": "edited"}
