"""Jobs that validate raw JSON document batches and load the accepted ones.

A batch is all-or-nothing: one invalid line rejects the whole batch, whose
lines then go to the quarantine table with their reasons, and nothing of it
reaches the target. Accepted batches apply in ``batch_id`` order and lines in
``line_id`` order, so for an id the last applied line wins; applying the same
batches again gives the same target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docweave.operators import validation as V
from docweave.operators.shapes import document_shapes as _document_shapes
from docweave.plans.load import Deployment
from docweave.session import checkpoint_root, new_work_dir, use_utc
from docweave.sources.tables import read_table

QUARANTINE_SCHEMA = "line_id bigint, batch_id bigint, body string, reasons array<string>"


class BatchRejected(ValueError):
    """A write of document batches was refused because some lines are invalid."""


def _batches(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "doc_batches")


def validate_documents(spark: SparkSession, base: str) -> DataFrame:
    return V.line_problems(_batches(spark, base))


def strict_schema(spark: SparkSession, base: str) -> DataFrame:
    return V.strict_schema(_batches(spark, base))


def document_shapes(spark: SparkSession, base: str) -> DataFrame:
    """Fields and types of the incoming documents per batch, to notice when their sender changes them."""
    return _document_shapes(_batches(spark, base))


def validation_gate(spark: SparkSession, base: str) -> DataFrame:
    batches = _batches(spark, base)
    return V.batch_verdicts(batches, V.line_problems(batches))


def quarantine_batches(spark: SparkSession, base: str) -> DataFrame:
    """Write every line of each rejected batch, with its reasons, to a quarantine table."""
    batches = _batches(spark, base)
    problems = V.line_problems(batches)
    root = new_work_dir(spark, "quarantine")
    append_quarantine(spark, root, V.quarantine(batches, problems, V.batch_verdicts(batches, problems)))
    return read_quarantine(spark, root)


def require_accepted(problems: DataFrame, sample: int = 20) -> None:
    """Raise :class:`BatchRejected`, naming document ids and fields, if any line is invalid."""
    rows = problems.select("batch_id", "doc_id", "field", "problem").limit(sample).collect()
    if rows:
        named = ", ".join(f"batch {r['batch_id']} id {r['doc_id']} {r['field']}:{r['problem']}" for r in rows)
        raise BatchRejected(f"refusing to write rejected batches: {named}")


def append_quarantine(spark: SparkSession, path: str, lines: DataFrame) -> None:
    """Append quarantined lines once per batch: batches already held are not appended again."""
    spark.createDataFrame([], QUARANTINE_SCHEMA).write.mode("ignore").parquet(path)
    held = read_quarantine(spark, path).select("batch_id").distinct()
    lines.join(held, "batch_id", "left_anti").select("line_id", "batch_id", "body", "reasons").write.mode("append").parquet(path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)


def ingest(spark: SparkSession, batches: DataFrame, dep: Deployment, strict: bool = False) -> None:
    """Validate every line, quarantine rejected batches, upsert accepted documents.

    With ``strict`` a rejected batch fails the whole write instead.
    """
    checkpoint_root(spark)
    parsed = batches.checkpoint(eager=True)
    problems = V.line_problems(parsed).checkpoint(eager=True)
    if strict:
        require_accepted(problems)
    verdicts = V.batch_verdicts(parsed, problems)
    append_quarantine(spark, f"{dep.root}/quarantine", V.quarantine(parsed, problems, verdicts))
    docs = V.last_applied(V.accepted_documents(parsed, verdicts))
    dep.target.upsert(docs)


def ingest_raw_documents(spark: SparkSession, base: str) -> DataFrame:
    """The target (seeded with the stored index) after ingesting every batch."""
    dep = Deployment.seeded(spark, base, "ingest", with_cursors=False)
    ingest(spark, _batches(spark, base), dep)
    return dep.target.read()
