"""Near-duplicate documents by SimHash fingerprints and a self-join of their binary trie."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators.graph import components
from docweave.llm.textbytes import flat, pieces
from docweave.session import checkpoint_root

SHINGLE_WORDS = 3
MOST_BITS = 3
#: Fingerprints in one subtree that a task joins by itself; larger subtrees are dealt out as pairs of their branches.
SUBTREE_ROWS = 16_384
_LEAF_PAIRS = 64
_FRONTIER = 1 << 18
_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, words: int = SHINGLE_WORDS) -> Iterator[int]:
    """XXH64 (seed 42) of every run of ``words`` words, lower-cased and joined by spaces."""
    parts = text.lower().split()
    if len(parts) <= words:
        return map(xxhash.xxh64_intdigest, [b" ".join(parts)] if parts else [], repeat(42))
    ends = list(accumulate(len(p) + 1 for p in parts))
    joined = b" ".join(parts)
    spans = map(slice, [0, *ends], [e - 1 for e in ends[words - 1 :]])
    return map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(42))


def fingerprints(texts: pa.Array, words: int = SHINGLE_WORDS) -> np.ndarray:
    """One 64-bit SimHash per text: a bit is set where more than half of the shingle hashes set it."""
    data, starts = flat(texts)
    raw = data.tobytes()
    out = np.zeros(len(texts), np.uint64)
    each = [np.fromiter(shingle_hashes(raw[a:b], words), np.uint64) for a, b in zip(starts[:-1], starts[1:])]
    count = np.array([len(h) for h in each], np.int64)
    rows = np.flatnonzero(count)
    if not len(rows):
        return out
    hashes, count = np.concatenate(each), count[rows]
    # Eight counters of a byte each fit one 64-bit sum, as long as it adds up to 255 hashes.
    runs = -(-count // 255)
    first = np.cumsum(runs) - runs
    inside = np.arange(runs.sum()) - np.repeat(first, runs)
    at = np.repeat(np.cumsum(count) - count, runs) + 255 * inside
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, at)
        per_byte = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        for byte in range(8):
            out[rows] |= (2 * per_byte[:, byte] > count).astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


def fingerprint_table(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``print`` (the fingerprint as a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in pieces(batch.column(1), 4 << 20):
                prints = fingerprints(part, words).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(part)), pa.array(prints)], ["doc_id", "print"])

    slim = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return slim.mapInArrow(run, "doc_id long, print long")


class Forest:
    """Union-find over numbered rows that takes links in bulk."""

    def __init__(self, n: int):
        self.up = np.arange(n)

    def find(self, x: np.ndarray) -> np.ndarray:
        top = self.up[x]
        while not np.array_equal(top, higher := self.up[top]):
            top = higher
        return top

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.find(a), self.find(b)
            apart = a != b
            if not apart.any():
                return
            a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
            np.minimum.at(self.up, a, b)


def trie_join(keys: np.ndarray, nodes: np.ndarray, depth: int, most_bits: int) -> Forest:
    """Link all keys that differ in at most ``most_bits`` bits, by walking pairs of trie nodes.

    ``keys`` are sorted within each node. ``nodes`` lists starting pairs (from, to, from, to); a node
    paired with itself finds the pairs inside it. A pair of nodes splits on the next bit into pairs of
    their children; unequal branches cost one bit, and a pair over the budget is dropped. Pairs of few
    keys are compared outright. The walk goes depth first in bounded slices, so memory stays flat.
    """
    forest = Forest(len(keys))
    todo = [(depth, nodes, np.zeros(len(nodes), np.int8))]
    while todo:
        depth, nodes, cost = todo.pop()
        if len(nodes) > _FRONTIER:
            todo.append((depth, nodes[_FRONTIER:], cost[_FRONTIER:]))
            nodes, cost = nodes[:_FRONTIER], cost[:_FRONTIER]
        a, b, c, d = nodes.T
        few = ((b - a) * (d - c) <= _LEAF_PAIRS) | (depth == 64)
        _compare(keys, nodes[few], most_bits, forest)
        nodes, cost = nodes[~few], cost[~few]
        if not len(nodes):
            continue
        a, b, c, d = nodes.T
        shift = np.uint64(63 - depth)
        # Keys below a node are sorted, so the ones of its right branch begin where the bit turns to 1.
        cut_a, cut_c = _turn(keys, a, b, shift), _turn(keys, c, d, shift)
        same = a == c
        apart = ~same
        children = [
            (np.stack([a, cut_a, c, cut_c], 1), cost),
            (np.stack([cut_a, b, cut_c, d], 1), cost),
            (np.stack([a, cut_a, cut_c, d], 1), cost + 1),
            (np.stack([cut_a, b, c, cut_c], 1)[apart], cost[apart] + 1),
        ]
        nodes, cost = np.concatenate([x for x, _ in children]), np.concatenate([y for _, y in children])
        a, b, c, d = nodes.T
        alive = (b > a) & (d > c) & (cost <= most_bits) & ~((a == c) & (b - a < 2))
        if alive.any():
            todo.append((depth + 1, nodes[alive], cost[alive]))
    return forest


def _turn(keys: np.ndarray, low: np.ndarray, high: np.ndarray, shift: np.uint64) -> np.ndarray:
    """Per range, the first place whose key has the bit set, by binary search."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        one = (keys[np.minimum(middle, len(keys) - 1)] >> shift) & np.uint64(1) == 1
        high = np.where(open_ & one, middle, high)
        low = np.where(open_ & ~one, middle + 1, low)
    return low


def _compare(keys: np.ndarray, nodes: np.ndarray, most_bits: int, forest: Forest) -> None:
    a, b, c, d = nodes.T
    sizes = (b - a) * (d - c)
    bounds = np.searchsorted(np.cumsum(sizes), np.arange(0, sizes.sum() + 1, 1 << 21))
    for low, high in zip(bounds, [*bounds[1:], len(nodes)]):
        size = sizes[low:high]
        if not size.sum():
            continue
        which = np.repeat(np.arange(low, high), size)
        inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        width = (d - c)[which]
        left, right = a[which] + inside // width, c[which] + inside % width
        near = np.bitwise_count(keys[left] ^ keys[right]) <= most_bits
        forest.link(left[near], right[near])


def _join_subtrees(most_bits: int):
    """Join each subtree (rows of equal ``tree``, ``low``, ``high``) as its rows stream in."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        tree, low, high, own, keys, prints = (rows.column(i).to_numpy() for i in range(6))
        edge = np.flatnonzero(np.r_[True, (tree[1:] != tree[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])])
        side = np.r_[np.flatnonzero(np.r_[True, own[1:] != own[:-1]]), len(tree)]
        ends = np.r_[edge[1:], len(tree)]
        other = np.minimum(side[np.searchsorted(side, edge, "right")], ends)
        single = low[edge] == high[edge]
        nodes = np.where(
            single[:, None], np.stack([edge, ends, edge, ends], 1), np.stack([edge, other, other, ends], 1)
        )
        nodes = nodes[(nodes[:, 1] > nodes[:, 0]) & (nodes[:, 3] > nodes[:, 2])]
        top = trie_join(keys.view(np.uint64), nodes, 16, most_bits).find(np.arange(len(tree)))
        linked = np.flatnonzero(top != np.arange(len(tree)))
        return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[top[linked]])], ["u", "v"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            held.append(batch)
            names = [batch.column(i).to_numpy() for i in range(3)]
            last = np.all([x == x[-1] for x in names], axis=0)
            whole = len(batch) - int(np.argmin(last[::-1])) if not last.all() else 0
            if whole:
                rows = pa.Table.from_batches(held)
                cut = len(rows) - len(batch) + whole
                yield links(rows.slice(0, cut))
                held = rows.slice(cut).to_batches()
        if held:
            yield links(pa.Table.from_batches(held))

    return run


def near_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links ``u``, ``v`` that connect all fingerprints with at most ``most_bits`` (0 to 3) differing bits.

    ``prints`` holds distinct fingerprints. Two of them that differ in at most three bits agree in one of
    four 16-bit blocks, so each fingerprint enters four tries, turned so that another block comes first.
    Below depth 16 their subtrees are independent, and each is joined with itself in one task. A subtree
    of many fingerprints is cut further down, and pairs of its branches go to different tasks. Each task
    returns links that span its groups, never all pairs.
    """
    turned = prints.select("print", F.explode(F.expr("sequence(0, 3)")).alias("turn")).select(
        "print",
        "turn",
        F.expr("(print << (16 * turn)) | CASE WHEN turn = 0 THEN 0 ELSE shiftrightunsigned(print, 64 - 16 * turn) END").alias("key"),
    )
    turned = turned.withColumn("tree", F.expr("shiftrightunsigned(key, 48) * 4 + turn"))
    size = turned.groupBy("tree").agg(F.count(F.lit(1)).alias("n"))
    large = size.where(F.col("n") > SUBTREE_ROWS).select(
        "tree", F.expr(f"least(12, cast(ceil(log2(n / {SUBTREE_ROWS})) as int))").alias("cut")
    )
    branch = F.expr("cast(shiftrightunsigned(key, 48 - cut) & ((1 << cut) - 1) as int)")
    met = F.expr(f"filter(sequence(0, cast((1 << cut) - 1 as int)), x -> bit_count(x ^ own) <= {most_bits})")
    dealt = (
        turned.join(large, "tree", "left")
        .fillna(0, ["cut"])
        .withColumn("own", branch)
        .withColumn("other", F.explode(met))
        .select("tree", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "key", "print")
    )
    keys = ["tree", "low", "high"]
    return (
        dealt.repartition(*keys).sortWithinPartitions(*keys, "own", "key")
        .mapInArrow(_join_subtrees(most_bits), "u long, v long")
    )


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked: ``doc_id``, ``fingerprint``, ``component_id``.

    A document without words has fingerprint zero and is linked like any other; a null text has no
    words. ``component_id`` is the smallest ``doc_id`` reachable over links. A null ``doc_id`` takes part
    but never names a group. Repeated rows come back as often as they are given; other columns of
    ``docs`` are ignored, and an empty table gives an empty one.
    """
    checkpoint_root(docs.sparkSession)
    table = fingerprint_table(docs, words).checkpoint()
    own = table.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = components(near_links(own.select("print"), most_bits))
    named = own.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    lowest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (
        table.join(named.join(lowest, "root").select("print", "component_id"), "print")
        .select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents of the folder."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
