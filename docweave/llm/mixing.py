"""Mix the documents of several sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docweave.llm.rowkeys import KEY, by_key, with_row_key
from docweave.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
#: A document enters the mix this often at most.
MOST_COPIES = 3
#: Ranges into which each source's shuffled order is cut for running totals.
RANGES = 4096
#: A last document may exceed its source's target only where all others leave this share of it more open.
SPARE_SHARE = 0.01


def source_targets(sized: DataFrame) -> DataFrame:
    """Target size of each source: ``source``, ``source_size``, ``target``.

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, ... and share the size of the whole
    corpus. No target exceeds ``MOST_COPIES`` times its source; what is over goes to the others by weight.
    The shares then follow one common level per unit of weight, which is the highest that any split into
    capped and open sources gives.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sources.select("*", ((F.row_number().over(order) - 1) % 3 + 1).alias("weight"))
    cap = MOST_COPIES * F.col("source_size")
    by_cap = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    level = weighed.withColumn("level", left / F.sum("weight").over(rest))
    target = F.least(cap.cast("double"), F.max("level").over(everything) * F.col("weight"))
    return level.select("source", "source_size", target.alias("target"))


def mix_plan(docs: DataFrame) -> DataFrame:
    """How often each document enters the mix: ``doc_id``, ``size``, ``source_size``, ``target``, ``copies``, ``taken``.

    ``size`` is the number of words. Each source queues its documents in an order drawn by hashing, and again
    from the start while its target is not reached. A document's virtual finish time is the number of words
    its source has queued up to and including it, divided by the source's target. The queue ends at time 1: by
    then no source has given more than its target, and the targets add up to the size of the corpus. So each
    document's time alone tells whether it is taken, without sorting the queue. Where long documents leave a
    source short, others that fit follow, and one that comes nearest to the target. Reruns take the same documents.

    A null source is a source of its own, a null text has no words, and a source without words has target 0
    and gives nothing. Repeated rows are documents of their own; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), size.alias("size"))
    sized = sized.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    targets = source_targets(sized).withColumnRenamed("source", "name")
    queued = _queued(sized.withColumn("draw", F.xxhash64("doc_id", F.lit("mix")))).join(targets, F.col("source").eqNullSafe(F.col("name")))
    passes = F.floor((F.col("target") - F.col("upto")) / F.col("source_size")) + 1
    times = F.when(F.col("target") > 0, F.greatest(F.lit(0), F.least(F.lit(MOST_COPIES), passes))).otherwise(0).cast("int")
    queued = queued.select("row", "doc_id", "source", "draw", "size", "source_size", "target", times.alias("copies")).checkpoint()

    # Documents that passed the end are skipped, and the next ones that fit follow.
    rest = _queued(_spare(queued).where("size <= open")).where("upto <= open").select("row", F.lit(1).alias("more"))
    queued = _with_more(queued, rest).checkpoint()
    beyond = F.when(F.col("size") > F.col("open"), SPARE_SHARE * F.col("target")).otherwise(0)
    off = _spare(queued).withColumn("off", F.abs(F.col("open") - F.col("size")) + beyond).where("off < open")
    last = off.groupBy("source").agg(F.min_by("row", F.struct("off", "draw", "doc_id", "row")).alias("row")).select("row", F.lit(1).alias("more"))
    taken = _with_more(queued, last)
    return taken.select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def _queued(rows: DataFrame) -> DataFrame:
    """``rows`` with ``upto``: the words of their source up to and including each, in the order of ``draw``."""
    ranged = rows.withColumn("range", F.expr(f"pmod(draw, {RANGES})"))
    in_order = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = ranged.groupBy("source", "range").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("of"), F.col("range").alias("slot"), F.coalesce(F.sum("words").over(in_order), F.lit(0)).alias("earlier")
    )
    inside = Window.partitionBy("source", "range").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.withColumn("inside", F.sum("size").over(inside))
    placed = summed.join(earlier, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("slot")))
    return placed.select(*rows.columns, (F.col("earlier") + F.col("inside")).alias("upto"))


def _spare(queued: DataFrame) -> DataFrame:
    """Documents that may enter the mix once more, with the words that their source still lacks as ``open``."""
    lack = queued.groupBy(F.col("source").alias("of")).agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("open"))
    return queued.where((F.col("copies") < MOST_COPIES) & (F.col("size") > 0)).join(lack, F.col("source").eqNullSafe(F.col("of"))).drop("of")


def _with_more(queued: DataFrame, more: DataFrame) -> DataFrame:
    return queued.join(more, "row", "left").withColumn("copies", F.col("copies") + F.coalesce("more", F.lit(0))).drop("more")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it was taken."""
    keyed = with_row_key(docs)
    plan = mix_plan(by_key(keyed)).where("copies > 0 AND taken > 0").select(F.col("doc_id").alias(KEY), F.col("copies").alias("mix_copies"))
    taken = keyed.join(plan, KEY)
    return taken.withColumn("mix_copy", F.explode(F.expr("sequence(1, mix_copies)"))).select(*docs.columns)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The share of every document of the folder in a mix as large as the corpus."""
    return mix_plan(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "size", "source_size", "target", "taken")
