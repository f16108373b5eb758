"""Compare two copies of a web archive by hash trees over ordered ranges of record offsets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.session import checkpoint_root

PAGES_PER_FILE = 1000
FILES_WITHOUT_ID = 1024
RANGE_BYTES = 1 << 18
FAN_OUT = 16


def warc_records(pages: DataFrame) -> DataFrame:
    """Lay pages out as WARC response records: ``file``, ``page_id``, ``record``, its ``length`` and ``checksum``.

    Files take runs of ``PAGES_PER_FILE`` page ids; pages without an id are dealt to ``FILES_WITHOUT_ID`` more by
    their content, numbered below zero. A null url or body is empty.
    """
    body = F.coalesce(F.col("html").cast("string"), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce(F.col("url").cast("string"), F.lit("")),
        F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    number = F.col("page_id").cast("long")
    rows = pages.select(number.alias("page_id"), F.concat(head, body, F.lit("\r\n\r\n")).alias("record"))
    checksum = F.xxhash64("record")
    return rows.select(
        F.coalesce(F.floor(number / PAGES_PER_FILE), -1 - F.pmod(checksum, F.lit(FILES_WITHOUT_ID))).cast("long").alias("file"),
        "page_id", "record", F.octet_length("record").cast("long").alias("length"), checksum.alias("checksum"),
    )


def placed_hashes(records: DataFrame) -> DataFrame:
    """``file``, ``offset``, ``page_id`` and ``hash`` of records that follow each other in order of page id.

    Records are hashed where they are read; only their lengths and hashes move. ``length`` is the room that the
    archive gave a record, so a damaged one does not shift those behind it.
    """
    hashed = records.select("file", "page_id", "length", "checksum", F.sha2(F.coalesce("record", F.lit("")), 256).alias("hash"))
    before = Window.partitionBy("file").orderBy("page_id", "checksum").rowsBetween(Window.unboundedPreceding, -1)
    return hashed.select("file", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "page_id", "hash")


def _joined(place: str) -> Column:
    """Hash of the hashes of a group, in order."""
    ordered = F.array_sort(F.collect_list(F.struct(place, "hash")))
    return F.sha2(F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x[place].cast("string"), x["hash"])), ","), 256)


def hash_tree(hashes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The record hashes, written once, and the levels of each file's tree from ranges of offsets up to its root.

    A range covers ``RANGE_BYTES`` of a file, a node above it ``FAN_OUT`` nodes, so no hash joins more than
    a bounded part of the archive, and each level is one aggregation.
    """
    leaves = hashes.select("file", "offset", "page_id", "hash").checkpoint()
    node = F.floor(F.col("offset") / RANGE_BYTES)
    level = leaves.withColumn("node", node).groupBy("file", "node").agg(_joined("offset").alias("hash")).checkpoint()
    levels, widest = [level], leaves.agg(F.max(node)).first()[0] or 0
    while widest:
        widest //= FAN_OUT
        above = levels[-1].withColumn("up", F.floor(F.col("node") / FAN_OUT)).groupBy("file", "up").agg(_joined("node").alias("hash"))
        levels.append(above.withColumnRenamed("up", "node").checkpoint())
    return leaves, levels


def audit_copies(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two copies: ``file``, ``offset``, ``page_id``, ``state``.

    ``state`` is ``changed``, ``missing`` (from the replica) or ``extra`` (only there). Both copies have the
    columns ``file``, ``offset``, ``page_id`` and ``hash`` (see :func:`placed_hashes`); others are ignored, and a copy
    may be empty. The roots of the files are compared first, and only branches whose hashes differ
    are followed down to their records. Records repeated at one offset differ when their contents do.
    """
    checkpoint_root(original.sparkSession)
    (left, left_levels), (right, right_levels) = hash_tree(original), hash_tree(replica)
    # A copy whose longest file is shorter has fewer levels; its root then stands for the missing ones.
    while len(left_levels) != len(right_levels):
        short = min(left_levels, right_levels, key=len)
        above = short[-1].groupBy("file", F.floor(F.col("node") / FAN_OUT).alias("up")).agg(_joined("node").alias("hash"))
        short.append(above.withColumnRenamed("up", "node"))
    suspects = None
    for one, other in zip(reversed(left_levels), reversed(right_levels)):
        if suspects is not None:
            one, other = (x.join(suspects, (x["file"] == suspects["in_file"]) & (F.floor(x["node"] / FAN_OUT) == suspects["in_node"]), "left_semi") for x in (one, other))
        unlike = _unlike(one, other, ["file", "node"])
        suspects = unlike.select(F.col("file").alias("in_file"), F.col("node").alias("in_node")).checkpoint()
    node = F.floor(F.col("offset") / RANGE_BYTES)
    left, right = (x.join(suspects, (x["file"] == suspects["in_file"]) & (node == suspects["in_node"]), "left_semi") for x in (left, right))
    same_place = ["file", "offset"]
    left, right = (x.groupBy(*same_place).agg(F.min("page_id").alias("page_id"), F.array_join(F.array_sort(F.collect_list("hash")), ",").alias("hash")) for x in (left, right))
    return _unlike(left, right, same_place)


def _unlike(one: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that only one side has, or whose hashes differ."""
    a, b = one.alias("a"), other.alias("b")
    match = reduce(lambda x, y: x & y, (F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys))
    both = a.join(b, match, "full").where(~F.col("a.hash").eqNullSafe(F.col("b.hash")))
    state = F.when(F.col("b.hash").isNull(), "missing").when(F.col("a.hash").isNull(), "extra").otherwise("changed")
    names = keys + ["page_id"] * ("page_id" in one.columns)
    return both.select(*(F.coalesce(f"a.{k}", f"b.{k}").alias(k) for k in names), state.alias("state"))
