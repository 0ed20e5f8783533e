"""Exact top-k search by integer inner product over sharded KD-trees.

Vectors are dealt over shards of bounded size. In a shard a KD-tree splits
them at medians, and every node keeps the tight box around its vectors. The
box gives an upper bound for a query's score, so a best-first traversal can
stop at the first node that cannot reach the query's kth score. Each query is
first searched in its own shard; the kth score found there is then the bound
with which it enters all other shards.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.session import work_dir
from tripflow.sinks.writers import materialize
from tripflow.sources.files import load_table

SHARD_ROWS = 16_384
LEAF_ROWS = 128
SCALE = 256
#: One row in so many is a query.
QUERY_STEP = 50

_HITS = "query_id bigint, vec_id bigint, score bigint"


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down.

    Rows whose embedding is null or has a null, NaN or infinite component are
    left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return vectors.filter(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


class KdTree:
    """Median splits of integer vectors, with the tight box and least id of each node."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.children: list[tuple[int, int] | None] = []
        self.rows: list[np.ndarray] = []
        self._split(np.arange(len(ids)))
        self.low = np.array([vectors[r].min(axis=0) for r in self.rows])
        self.high = np.array([vectors[r].max(axis=0) for r in self.rows])
        self.least = np.array([ids[r].min() for r in self.rows])

    def _split(self, rows: np.ndarray) -> int:
        node = len(self.rows)
        self.rows.append(rows)
        self.children.append(None)
        if len(rows) > LEAF_ROWS:
            part = self.vectors[rows]
            widest = int(np.argmax(part.max(axis=0) - part.min(axis=0)))
            order = np.argpartition(part[:, widest], len(rows) // 2)
            self.children[node] = (self._split(rows[order[:len(rows) // 2]]),
                                   self._split(rows[order[len(rows) // 2:]]))
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest score that any vector in each node's box could have, per query."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, own: int, bounds: np.ndarray, k: int,
               floor: tuple[int, int] | None) -> list[tuple[int, int]]:
        """The best ``(score, -id)`` pairs, best first; ``floor`` is a kth pair found elsewhere."""
        best: list[tuple[int, int]] = []
        open_nodes = [(-bounds[0], 0)]
        while open_nodes:
            bound, node = heapq.heappop(open_nodes)
            worst = max(best[0] if len(best) == k else (-math.inf, 0), floor or (-math.inf, 0))
            if -bound < worst[0]:
                break
            if (-bound, -self.least[node]) < worst:
                continue
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(open_nodes, (-bounds[child], child))
                continue
            rows = self.rows[node]
            scores = self.vectors[rows] @ query
            near = np.flatnonzero((scores >= worst[0]) & (self.ids[rows] != own))
            near = near[np.lexsort((self.ids[rows[near]], -scores[near]))[:k]]
            for pair in zip(scores[near].tolist(), (-self.ids[rows[near]]).tolist()):
                if floor and pair < floor:
                    continue
                if len(best) < k:
                    heapq.heappush(best, pair)
                elif pair > best[0]:
                    heapq.heapreplace(best, pair)
        return sorted(best, reverse=True)


def _matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Lists of numbers as matrices of one width; shorter lists are filled up with zeros.

    Whole numbers below 2**53 are exact as doubles, which multiply faster; beyond that
    the integers themselves are used.
    """
    lists = [c.combine_chunks() for c in columns]
    widths = [np.diff(x.offsets.to_numpy()) for x in lists]
    width = max(int(w.max(initial=0)) for w in widths)
    out = []
    for values, sizes in zip(lists, widths):
        matrix = np.zeros((len(values), width), dtype=np.int64)
        matrix[np.arange(width) < sizes[:, None]] = values.flatten().to_numpy(zero_copy_only=False)
        out.append(matrix)
    largest = math.prod(int(np.abs(m).max(initial=0)) for m in out) * width
    return [m.astype(np.float64) for m in out] if largest < 1 << 53 else out


def _search_shard(k: int) -> Callable[..., pa.Table]:
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found: tuple[list, list, list] = ([], [], [])
        if len(vectors) and len(queries):
            stored, asked = _matrices(vectors["vector"], queries["query"])
            tree = KdTree(vectors["vec_id"].to_numpy(), stored)
            floors = zip(queries["floor_score"].to_pylist(), queries["floor_id"].to_pylist())
            for own, query, bounds, (score, other) in zip(
                    queries["query_id"].to_pylist(), asked, tree.bounds(asked), floors):
                hits = tree.search(query, own, bounds, k, None if score is None else (score, -other))
                found[0].extend([own] * len(hits))
                found[1].extend(-i for _, i in hits)
                found[2].extend(int(s) for s, _ in hits)
        return pa.table([pa.array(x, pa.int64()) for x in found], ["query_id", "vec_id", "score"])

    return search


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``vector`` (whole numbers whose products
    fit a bigint). Rows with the query's own id are no candidates; ties go to
    the smaller id; with fewer than ``k`` candidates all are returned, and
    repeated rows are candidates each. Vectors of unequal length count as
    filled up with zeros.
    """
    spark = vectors.sparkSession
    shards = max(1, math.ceil(vectors.count() / SHARD_ROWS))
    blocks = max(1, math.ceil(queries.count() / SHARD_ROWS))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    dealt = vectors.select("vec_id", "vector", shard.alias("shard"),
                           F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), shard.alias("home"),
                           F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"))

    def search(entering: DataFrame) -> DataFrame:
        return dealt.groupBy("shard", "block").cogroup(entering.groupBy("shard", "block")).applyInArrow(
            _search_shard(k), _HITS)

    unknown = F.lit(None).cast("long")
    at_home = materialize(search(asked.select(
        "query_id", "query", "block", F.col("home").alias("shard"),
        unknown.alias("floor_score"), unknown.alias("floor_id"))), work_dir(spark, "neighbours"))
    floors = _best(at_home, k).filter(F.col("rank") == k).select(
        "query_id", F.col("score").alias("floor_score"), F.col("vec_id").alias("floor_id"))
    others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != F.col("home"))
    elsewhere = search(asked.join(floors, "query_id", "left").select(
        "query_id", "query", "block", F.explode(others).alias("shard"), "floor_score", "floor_id"))
    return _best(at_home.unionByName(elsewhere), k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by inner product of integer vectors."""
    vectors = integer_vectors(load_table(spark, root, "embeddings"))
    return nearest(vectors.filter(F.col("vec_id") % QUERY_STEP == 0), vectors)
