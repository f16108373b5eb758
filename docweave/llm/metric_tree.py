"""Exact nearest neighbours by inner product with M-trees."""

from __future__ import annotations

import heapq
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PAGE_ROWS = 4096
FAN_OUT = 16
TREE_ROWS = 1 << 16
BLOCK_QUERIES = 4096
SCALE = 256


class Page(NamedTuple):
    """A node: its routing row, covering radius and distance to the parent's routing row.

    An inner page has ``children``; a leaf has ``ids`` and ``vectors``, ordered by ``away``, their distance from the
    routing row, so that the rows within reach of a query lie side by side.
    """

    center: int
    radius: float
    to_parent: float
    least_id: int
    children: list
    away: np.ndarray | None = None
    ids: np.ndarray | None = None
    vectors: np.ndarray | None = None


class MetricTree:
    """An M-tree over integer vectors that finds the largest inner products with a query.

    Each vector gets one more coordinate that makes all of them equally long. Their Euclidean distance to a
    query, which has 0 there, then falls exactly as the inner product rises, so metric bounds apply.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        squares = (vectors**2).sum(1)
        self.longest = squares.max()
        self.points = np.hstack([vectors, np.sqrt(self.longest - squares)[:, None]])
        self.root = self._page(np.argsort(ids, kind="stable"), None)

    def _away(self, rows: np.ndarray, center: int) -> np.ndarray:
        return np.sqrt(((self.points[rows] - self.points[center]) ** 2).sum(1))

    def _page(self, rows: np.ndarray, parent: int | None) -> Page:
        middle = self.points[rows].mean(0)
        center = int(rows[((self.points[rows] - middle) ** 2).sum(1).argmin()])
        away = self._away(rows, center)
        to_parent = 0.0 if parent is None else float(self._away(rows[:0].tolist() + [center], parent)[0])
        head = (center, float(away.max()), to_parent, int(self.ids[rows].min()))
        if len(rows) <= PAGE_ROWS:
            order = np.argsort(away)
            return Page(*head, [], away[order], self.ids[rows[order]], self.vectors[rows[order]])
        # Seeds lie far from each other; every row joins the nearest one.
        nearest, owner = away, np.zeros(len(rows), int)
        for seed in range(1, min(FAN_OUT, -(-len(rows) // PAGE_ROWS))):
            to_seed = self._away(rows, int(rows[nearest.argmax()]))
            owner[to_seed < nearest] = seed
            nearest = np.minimum(nearest, to_seed)
        parts = [part for seed in range(FAN_OUT) if len(part := rows[owner == seed])]
        if len(parts) == 1:
            parts = np.array_split(rows, FAN_OUT)
        return Page(*head, [self._page(part, center) for part in parts])

    def search(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` best (score, id) of all rows but the query's own; ties go to smaller ids."""
        length = float(query @ query)
        point = np.append(query, 0.0)
        slack = 1e-9 * (length + self.longest) + 1e-6
        best: list[tuple[int, int]] = []  # a heap of (score, -id), the worst first

        def reach() -> float:
            """Distance beyond which nothing can match the worst of the best."""
            return math.sqrt(max(0.0, length + self.longest - 2 * best[0][0]) + slack) if len(best) == k else math.inf

        def hopeless(bound: float, least_id: int) -> bool:
            if len(best) < k:
                return False
            most = math.floor((length + self.longest - bound * bound) / 2 + slack)
            return most < best[0][0] or (most == best[0][0] and least_id > -best[0][1])

        start = float(np.linalg.norm(point - self.points[self.root.center]))
        queue = [(max(0.0, start - self.root.radius), 0, start, self.root)]
        number = 0
        while queue:
            bound, _, to_center, page = heapq.heappop(queue)
            if hopeless(bound, page.least_id):
                continue
            if page.children:
                limit = reach()
                near = [c for c in page.children if abs(to_center - c.to_parent) - c.radius <= limit]
                if near:
                    far = np.sqrt(((self.points[[c.center for c in near]] - point) ** 2).sum(1)).tolist()
                    for distance, child in zip(far, near):
                        lowest = max(0.0, distance - child.radius)
                        if not hopeless(lowest, child.least_id):
                            number += 1
                            heapq.heappush(queue, (lowest, number, distance, child))
                continue
            first, last = np.searchsorted(page.away, [to_center - reach(), to_center + reach()])
            last = min(last + 1, len(page.away))
            ids, scores = page.ids[first:last], page.vectors[first:last] @ query
            scores[ids == query_id] = -math.inf
            least = best[0][0] if len(best) == k else np.partition(scores, -k)[-k] if len(scores) > k else -math.inf
            good = np.flatnonzero((scores >= least) & (scores > -math.inf))
            ids, scores = ids[good], scores[good]
            order = np.lexsort((ids, -scores))
            for score, other in zip(scores[order].tolist(), ids[order].tolist()):
                entry = (int(score), -other)
                if len(best) < k:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)
        return [(score, -other) for score, other in sorted(best, reverse=True)]


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    out = np.zeros((len(vectors), width))
    size = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(int)
    row = np.repeat(np.arange(len(size)), size)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)] = vectors.flatten().to_numpy()
    return out


def nearest_by_product(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query, the query's own id excepted.

    Both tables have ``vec_id`` (long) and ``vector`` (array of whole numbers as double, whose products stay
    below 2 ** 53); shorter vectors count as filled up with zeros. Returns ``query_id``, ``rank``, ``vec_id``
    and ``score``; ties go to the smaller id. Null ids take no part, repeated ids are taken as they are, and
    empty tables give an empty result.

    Vectors are dealt out evenly to trees of about ``TREE_ROWS`` rows and queries to blocks. Each block meets
    each tree in one task, and the best of all trees are merged per query.
    """
    vectors, queries = (x.where("vec_id IS NOT NULL AND vector IS NOT NULL").select("vec_id", "vector") for x in (vectors, queries))
    count, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    asked, query_width = queries.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(1, width or 0, query_width or 0)
    trees, blocks = max(1, -(-count // TREE_ROWS)), max(1, -(-asked // BLOCK_QUERIES))
    columns = ["query_id", "vec_id", "score"]

    def search(own: pa.Table, asking: pa.Table) -> pa.Table:
        found = []
        if len(own) and len(asking):
            tree = MetricTree(own["vec_id"].to_numpy(), _matrix(own["vector"], width))
            for query_id, query in zip(asking["vec_id"].to_pylist(), _matrix(asking["vector"], width)):
                found += [(query_id, other, score) for score, other in tree.search(query_id, query, k)]
        return pa.table([pa.array([x[i] for x in found], pa.int64()) for i in range(3)], columns)

    spread = lambda n, other: (F.pmod(F.xxhash64("vec_id"), F.lit(n)), F.explode(F.expr(f"sequence(0L, {other - 1}L)")))
    tree, block = spread(trees, blocks)
    dealt = vectors.select("*", tree.alias("tree"), block.alias("block"))
    block, tree = spread(blocks, trees)
    asking = queries.select("*", block.alias("block"), tree.alias("tree"))
    found = dealt.groupBy("tree", "block").cogroup(asking.groupBy("tree", "block")).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(rows: DataFrame) -> DataFrame:
    """Components times ``SCALE``, rounded down; vectors with null or non-finite components are left out."""
    numbers = F.transform(F.col("embedding"), lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    fine = F.forall(F.col("embedding"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(fine).select(F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("vector"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Five neighbours of every fiftieth embedding of the folder among all others."""
    vectors = whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return nearest_by_product(vectors, vectors.where("vec_id % 50 = 0"))
