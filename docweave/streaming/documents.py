"""Streaming ingestion of raw JSON document batches.

Lines arrive in any order and a document batch may be split across
micro-batches, so lines are first staged, keyed by micro-batch id (a replay
overwrites its own stage). A document batch is judged whole from its lines so
far: when the stream has moved ``grace`` past its newest line, or when the
available input is exhausted. A line that comes later reopens its batch, which
is then judged again from all its lines.

After each judgement the documents named in batches that are or were accepted
are set to what all accepted batches together say: the latest accepted line of
an id, or else what the stream had replaced. So a batch that turns out to be
rejected gives back what it had replaced, and late lines, replays and restarts
end in the same target as ingesting all batches at once. Documents that others
have written since are only replaced by a newly accepted batch, and a batch that
was never accepted touches nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators import validation as V
from docweave.schemas import DOC_BATCHES, DOCUMENT, DOCUMENT_COLUMNS
from docweave.session import written
from docweave.sinks.target import VersionedTable
from docweave.streaming.feeds import read_batch_log, read_stream, run_available, write_batch_log

GRACE = "10 minutes"
LINES_SCHEMA = "line_id bigint, batch_id bigint, received_at timestamp, body string"
JUDGED_SCHEMA = "batch_id bigint, lines bigint, accepted boolean"
_DOC = DOCUMENT.simpleString()
# What the stream wrote last for an id, and what was there before; no document is NULL.
REPLACED_SCHEMA = f"id string, own {_DOC}, before {_DOC}"
QUARANTINE_SCHEMA = "line_id bigint, batch_id bigint, body string, reasons array<string>"


class StreamIngest:
    """Staged lines, judged batches and quarantine of one deployment."""

    def __init__(self, spark: SparkSession, root: str, target):
        self.spark = spark
        self.root = root.rstrip("/")
        self.target = target
        self.stage = f"{self.root}/stage"
        self.judged = self._table("judged", JUDGED_SCHEMA)
        self.replaced = self._table("replaced", REPLACED_SCHEMA)
        self.quarantine = self._table("quarantine", QUARANTINE_SCHEMA)

    def _table(self, name: str, schema: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}", self.spark.createDataFrame([], schema).schema)

    def _read(self, table: VersionedTable, schema: str) -> DataFrame:
        return table.read() if table.exists() else self.spark.createDataFrame([], schema)

    def staged(self) -> DataFrame:
        lines = read_batch_log(self.spark, self.stage, LINES_SCHEMA).select(*[f.name for f in DOC_BATCHES.fields])
        return lines.dropDuplicates(["line_id"])

    def pending(self, grace: str | None) -> DataFrame:
        """All lines of batches that have lines not judged yet and, with ``grace``, are quiet long enough."""
        lines = self.staged()
        state = lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("now"), F.max("received_at").alias("last"))
        open_ = state.join(self._read(self.judged, JUDGED_SCHEMA), "batch_id", "left")
        open_ = open_.where(F.col("lines").isNull() | (F.col("now") > F.col("lines")))
        if grace is not None:
            newest = lines.agg(F.max(F.unix_micros("received_at"))).first()[0]
            if newest is None:
                return lines.limit(0)
            open_ = open_.where(F.col("last") < F.timestamp_micros(F.lit(newest)) - F.expr(f"INTERVAL {grace}"))
        return lines.join(open_.select("batch_id"), "batch_id", "left_semi")

    def judge(self, grace: str | None) -> None:
        """Validate pending batches whole, then correct the quarantine and the target to match the verdicts."""
        lines = written(self.pending(grace), "lines")
        if lines.isEmpty():
            return
        problems = written(V.line_problems(lines), "problems")
        verdicts = written(V.batch_verdicts(lines, problems).select("batch_id", "lines", "accepted"), "verdicts")
        held = self._read(self.quarantine, QUARANTINE_SCHEMA).join(verdicts, "batch_id", "left_anti")
        self.quarantine.write(held.select(*self.quarantine.schema.names).unionByName(V.quarantine(lines, problems, verdicts)))
        judged = self._read(self.judged, JUDGED_SCHEMA)
        known = written(judged.join(verdicts, "batch_id", "left_anti").unionByName(verdicts), "known")
        applied = verdicts.where("accepted").select("batch_id")
        counting = judged.where("accepted").select("batch_id").union(applied)
        self._correct(lines.join(counting, "batch_id", "left_semi"), lines.join(applied, "batch_id", "left_semi"), known)
        # Saved last: a stop before this judges the same batches again, with the same outcome.
        self.judged.write(known)

    def _correct(self, lines: DataFrame, applied: DataFrame, verdicts: DataFrame) -> None:
        """Set the documents that ``lines`` name to the latest accepted line, or to what the stream had replaced.

        ``applied`` are the lines of batches accepted just now. Where the target holds another document than the
        stream wrote last, someone else has changed it, and only those lines may replace it.
        """
        def ids(of: DataFrame) -> DataFrame:
            return V.typed_documents(V.parse_bodies(of)).where("id IS NOT NULL").select("id").distinct()

        def whole(docs: DataFrame, name: str) -> DataFrame:
            return docs.select("id", F.struct(*DOCUMENT_COLUMNS).cast(_DOC).alias(name))

        named = written(ids(lines), "named")
        accepted = V.accepted_documents(self.staged(), verdicts).join(named, "id", "left_semi")
        latest = whole(V.last_applied(accepted), "latest")
        current = whole(self.target.read().join(named, "id", "left_semi"), "current")
        past = self._read(self.replaced, REPLACED_SCHEMA)
        state = named.join(latest, "id", "left").join(current, "id", "left").join(past, "id", "left")
        state = state.join(ids(applied).withColumn("new", F.lit(True)), "id", "left")
        ours = F.col("own").isNotNull() & F.col("own").eqNullSafe(F.col("current"))
        state = state.withColumn("ours", ours).where("ours OR new")
        state = state.withColumn("before", F.when(F.col("ours"), F.col("before")).otherwise(F.col("current")))
        state = written(state.withColumn("wanted", F.coalesce("latest", "before")), "states")
        # Saved before the target: whatever a stop leaves undone is then done again with the same outcome.
        own = state.where("latest IS NOT NULL").select("id", F.col("latest").alias("own"), "before")
        self.replaced.write(past.join(own, "id", "left_anti").unionByName(own))
        docs = written(state.where("wanted IS NOT NULL").select("wanted.*"), "documents")
        named = state.select("id")
        gone = self.target.read().select("id").join(named, "id", "left_semi").join(docs.select("id"), "id", "left_anti")
        gone = written(gone, "gone")
        if not gone.isEmpty():
            self.target.delete(gone)
        if not docs.isEmpty():
            self.target.upsert(docs)

    def run(self, base: str, grace: str = GRACE) -> None:
        """Stage every available line, judging quiet batches as they settle, then judge the rest."""
        self.target.ensure()

        def sink(batch: DataFrame, batch_id: int) -> None:
            write_batch_log(batch, self.stage, batch_id)
            self.judge(grace)

        lines = read_stream(self.spark, base, "doc_batches", DOC_BATCHES)
        run_available(lines.writeStream.foreachBatch(sink), f"{self.root}/checkpoint")
        self.judge(None)
