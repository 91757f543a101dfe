"""Exact top-k search by inner product with one KD-tree per shard of vectors.

Rows are dealt evenly over shards.  A shard builds a tree of median splits
with tight bounding boxes and visits it best box first, until no box can beat
the k-th score found.  A first shard gives every query a k-th score, which
the other shards start from.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkcast.llm.tables import stored

SHARD_ROWS = 16_384
QUERY_ROWS = 2_048  # queries that one task holds beside its shard
LEAF_ROWS = 256


def build_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[int, int, int]]]:
    """Row order, lowest and highest corner of each node's box, and (first row, end row, left child or 0) of each node.

    The right child follows the left one.  A node whose points are all equal is a leaf of any size.
    """
    order = np.arange(len(points))
    low, high, nodes = [points.min(axis=0)], [points.max(axis=0)], [(0, len(points), 0)]
    at = 0
    while at < len(nodes):
        first, end, _ = nodes[at]
        extent = high[at] - low[at]
        if end - first > LEAF_ROWS and extent.max() > 0:
            middle = (first + end) // 2
            part = order[first:end]
            order[first:end] = part[np.argpartition(points[part, int(np.argmax(extent))], middle - first)]
            nodes[at] = (first, end, len(nodes))
            for a, b in ((first, middle), (middle, end)):
                own = points[order[a:b]]
                low.append(own.min(axis=0))
                high.append(own.max(axis=0))
                nodes.append((a, b, 0))
        at += 1
    return order, np.array(low), np.array(high), nodes


def search_tree(points: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                least: np.ndarray, k: int) -> list[list[tuple[int, int]]]:
    """For each query its best (score, -id) of at least the score ``least``, best first, without its own id."""
    order, low, high, nodes = build_tree(points)
    points, ids = points[order], ids[order]
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    found = []
    for query, own, worst, bound in zip(queries, query_ids.tolist(), least.tolist(), bounds.tolist()):
        best: list[tuple[int, int]] = []  # a heap of the k best so far, the worst on top
        boxes = [(-bound[0], 0)]
        while boxes and -boxes[0][0] >= worst:
            first, end, child = nodes[heapq.heappop(boxes)[1]]
            if child:
                for node in (child, child + 1):
                    if bound[node] >= worst:
                        heapq.heappush(boxes, (-bound[node], node))
                continue
            scores = points[first:end] @ query
            good = np.flatnonzero(scores >= worst)
            if len(good) > k + 1:  # one more, as the query itself may be among them
                good = good[np.lexsort((ids[first:end][good], -scores[good]))[:k + 1]]
            for score, i in zip(scores[good].tolist(), ids[first:end][good].tolist()):
                if i != own:
                    (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (int(score), -i))
            if len(best) == k:
                worst = max(worst, best[0][0])
        found.append(sorted(best, reverse=True))
    return found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten() if column.num_chunks else pa.array([], pa.int64())
    return np.asarray(flat).reshape(len(column), -1)


def _search(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple[int, int, int]] = []
        if len(vectors) and len(queries):
            points, asked = _matrix(vectors["vector"]), _matrix(queries["vector"])
            peak = float(np.abs(points.astype(float)).max()) * float(np.abs(asked.astype(float)).max())
            exact = float if peak * points.shape[1] < 2 ** 52 else object  # doubles hold the sums, or whole numbers do
            ids = np.asarray(queries["vec_id"])
            least = np.asarray(queries["least"].fill_null(-(2 ** 63)), object if exact is object else float)
            for own, best in zip(ids.tolist(), search_tree(
                    points.astype(exact), np.asarray(vectors["vec_id"]), asked.astype(exact), ids, least, k)):
                out += [(own, -i, min(max(score, -(2 ** 63)), 2 ** 63 - 1)) for score, i in best]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*out) if out else ([], [], []))],
                        ["query_id", "vec_id", "score"])
    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products of each query, ties to the smaller vec_id.

    Both frames have (vec_id, vector), ``vector`` an array of whole numbers.
    A query's own vec_id is no candidate; where fewer than ``k`` are left, all
    are returned.  Rows without vec_id, and vectors that are NULL, empty or
    hold NULL, take no part.  Only vectors of equal length are compared.
    Rows that repeat vec_id and vector count once.
    """
    def usable(df: DataFrame) -> DataFrame:
        good = F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())
        return df.select("vec_id", "vector").where(good).distinct().withColumn("dims", F.size("vector"))

    vectors, queries = stored(usable(vectors)), stored(usable(queries))
    shards, blocks = -(-vectors.count() // SHARD_ROWS) or 1, -(-queries.count() // QUERY_ROWS) or 1
    vectors = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)))

    def search(points: DataFrame, asked: DataFrame) -> DataFrame:
        keys = ["dims", "shard", "block"]
        points = points.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        return (points.groupBy(*keys).cogroup(asked.groupBy(*keys))
                .applyInArrow(_search(k), "query_id long, vec_id long, score long"))

    first = stored(search(vectors.where("shard = 0"), queries.withColumn("shard", F.lit(0).cast("long"))
                          .withColumn("least", F.lit(None).cast("long"))))
    found = first
    if shards > 1:
        kth = (first.groupBy("query_id").agg(F.min("score").alias("least"), F.count(F.lit(1)).alias("n"))
               .where(F.col("n") == k).select(F.col("query_id").alias("vec_id"), "least"))
        others = F.sequence(F.lit(1).cast("long"), F.lit(shards - 1).cast("long"))
        found = first.unionByName(search(
            vectors.where("shard > 0"), queries.join(kth, "vec_id", "left").withColumn("shard", F.explode(others))))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
