"""Exact search for the vectors with the highest inner products, by KD-trees.

Vectors are dealt to shards, and each shard's vectors form a tree of median splits whose
nodes know the tight box around their vectors. No vector in a box scores higher with a
query than the box's best corner. A search opens boxes best first and ends when the next
one cannot reach the k-th score known so far; a query's own shard is searched first, and
its k-th score there goes along to all others.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm import tables

#: Vectors of a leaf and of a shard, and queries of a block; they bound a task's memory.
LEAF, SHARD, BLOCK = 256, 16_384, 4_096


class KdTree:
    """Median splits along the widest side, down to leaves of at most LEAF vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.leaves: list[np.ndarray | None] = []
        self.children: list[tuple[int, int] | None] = []
        self.low: list[np.ndarray] = []
        self.high: list[np.ndarray] = []
        self._grow(np.arange(len(ids)))
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _grow(self, rows: np.ndarray) -> int:
        own, node = self.vectors[rows], len(self.leaves)
        low, high = own.min(0), own.max(0)
        self.low.append(low)
        self.high.append(high)
        self.leaves.append(None)
        self.children.append(None)
        if len(rows) <= LEAF or (low == high).all():
            self.leaves[node] = np.sort(rows)
        else:
            half = np.argpartition(own[:, np.argmax(high - low)], len(rows) // 2)
            self.children[node] = (self._grow(rows[half[: len(rows) // 2]]), self._grow(rows[half[len(rows) // 2:]]))
        return node

    def search(self, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> list[tuple[int, int, int]]:
        """(query, vector, score) of each query's k best of this tree that reach ``least``."""
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        out = []
        for query_id, query, bound, bar in zip(query_ids.tolist(), queries, bounds.tolist(), least.tolist()):
            best: list[tuple[int, int]] = []  # the k best as (score, -id), worst first
            ahead = [(-bound[0], 0)]
            while ahead and -ahead[0][0] >= bar:
                node = heapq.heappop(ahead)[1]
                if self.children[node]:
                    for child in self.children[node]:
                        heapq.heappush(ahead, (-bound[child], child))
                    continue
                rows = self.leaves[node]
                scores = self.vectors[rows] @ query
                reach = np.flatnonzero(scores >= bar)
                if len(reach) > k + 1:  # ids rise within a leaf, so a stable sort leaves ties to smaller ones
                    reach = reach[np.argsort(-scores[reach], kind="stable")[: k + 1]]
                for i in reach:
                    own = (int(scores[i]), -int(self.ids[rows[i]]))
                    if -own[1] == query_id:
                        continue
                    if len(best) < k:
                        heapq.heappush(best, own)
                    else:
                        heapq.heappushpop(best, own)
                if len(best) == k:
                    bar = max(bar, best[0][0])
            out += [(query_id, -i, score) for score, i in best]
        return out


def whole_components(vector: Column) -> Column:
    """floor(256 x) of each component, or null if the vector lacks one or holds no finite one."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf"))) & ~F.isnan(x.cast("double")))
    return F.when(vector.isNotNull() & finite, F.transform(vector, lambda x: F.floor(x.cast("double") * 256)))


def _search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k best candidates of every query in each (size, shard, block) that it was sent to."""
    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            v, q = np.stack(left["vector"]), np.stack(right["vector"])
            # Doubles are exact, and faster, while no sum of products can pass 2^53.
            safe = float(np.abs(v).max(initial=0)) * float(np.abs(q).max(initial=0)) * max(1, v.shape[1]) < 2 ** 53
            kind = np.float64 if safe else np.int64
            found = KdTree(left["vec_id"].to_numpy(), v.astype(kind)).search(
                right["vec_id"].to_numpy(), q.astype(kind), right["least"].fillna(-np.inf).to_numpy(), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    keys = ["size", "shard", "block"]
    return vectors.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k highest inner products of each query with the vectors: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding. Scores are products of whole numbers, floor(256 x)
    for component x, and must fit into a long; ties go to the smaller vec_id. A query never
    finds vectors of its own id. Vectors that are null or empty, or that hold null or
    non-finite components, take no part, nor do those without an id; vectors meet only
    others of their size; repeated rows count once.
    """
    ready = lambda df: (df.select(F.col("vec_id").cast("long").alias("vec_id"), whole_components(F.col("embedding")).alias("vector"))
                        .where("vec_id is not null and size(vector) > 0").distinct().withColumn("size", F.size("vector")))
    vectors, queries = tables.written(ready(vectors), "search-vectors"), tables.written(ready(queries), "search-queries")
    shards, blocks = -(-vectors.count() // SHARD) or 1, -(-queries.count() // BLOCK) or 1
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    vectors, queries = vectors.withColumn("shard", deal(shards)), queries.withColumn("block", deal(blocks))
    everywhere = vectors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))

    at_home = _search(everywhere, queries.withColumn("shard", deal(shards)).withColumn("least", F.lit(None).cast("double")), k)
    known = at_home.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("least"))
    known = tables.written(known, "search-known")
    sent = (queries.join(known.withColumnRenamed("query_id", "vec_id"), "vec_id", "left")
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<bigint>"))))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (_search(everywhere, sent, k).distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best matches of each vector whose id is divisible by 50, among all others."""
    vectors = tables.read(spark, data_dir, "embeddings")
    return top_matches(vectors, vectors.where("vec_id % 50 = 0"))
