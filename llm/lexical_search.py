"""Finds the documents that match query texts best by weighted terms, whole table by whole table.

Documents are reduced to the terms of the queries. Sorted by how common a term is, these
vectors share the paths of a prefix tree (an FP-tree of documents). Each node knows the
greatest count of every term and the shortest document below it, which bounds every score
there. A depth-first search per query leaves out the nodes whose bound can't reach the k-th
best score so far.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm import tables

#: Queries that are searched in one pass; bounds what a task holds of them.
BLOCK = 500
#: Cells of counts (documents x terms) in one tree; bounds its memory.
TREE_CELLS = 1 << 24
#: Documents of a node that isn't divided any more.
LEAF = 16

_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")


def terms(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters; only A to Z are made lower-case."""
    return _TERM.findall((text or "").encode().lower())  # bytes.lower() changes ASCII letters only


def partial_scores(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds to a score for each unit of its weight."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


class DocumentTree:
    """Prefix tree over documents given as counts of the query terms, commonest term first."""

    def __init__(self, counts: np.ndarray, ids: np.ndarray, m: np.ndarray):
        have = counts > 0
        keys = [np.flatnonzero(row).astype(">u4").tobytes() for row in have]
        order = np.array(sorted(range(len(keys)), key=lambda i: (keys[i], ids[i])), np.int64)
        self.counts, self.ids, self.m = counts[order], ids[order], m[order]
        paths = [np.frombuffer(keys[i], ">u4") for i in order]
        shared = np.array([self._shared(a, b) for a, b in zip(paths, paths[1:])], np.int64)
        self.first: list[int] = []
        self.last: list[int] = []
        self.skip: list[int] = []
        children: list[list[int]] = []
        self._grow(0, len(order), shared, children)
        self.leaf = np.array([not c for c in children])
        self.most = np.zeros((len(children), counts.shape[1]), counts.dtype)
        self.least_m = np.zeros(len(children), np.int64)
        for node in reversed(range(len(children))):  # children come after their parents
            below = children[node]
            docs = slice(self.first[node], self.last[node])
            self.most[node] = (self.most[below] if below else self.counts[docs]).max(0)
            self.least_m[node] = (self.least_m[below] if below else self.m[docs]).min()

    @staticmethod
    def _shared(a: np.ndarray, b: np.ndarray) -> int:
        n = min(len(a), len(b))
        apart = np.flatnonzero(a[:n] != b[:n])
        return int(apart[0]) if len(apart) else n

    def _grow(self, start: int, end: int, shared: np.ndarray, children: list[list[int]]) -> None:
        """Nodes in depth-first order; a node's children part where its documents share least."""
        waiting = [(start, end, -1)]
        open_nodes: list[tuple[int, int]] = []
        while waiting:
            a, b, parent = waiting.pop()
            node = len(children)
            children.append([])
            self.first.append(a)
            self.last.append(b)
            self.skip.append(0)
            if parent >= 0:
                children[parent].append(node)
            open_nodes.append((node, b))
            if b - a > LEAF:
                inside = shared[a: b - 1]
                cuts = a + 1 + np.flatnonzero(inside == inside.min())
                if len(cuts) > LEAF:  # many short branches (or equal documents) stay together in groups
                    cuts = cuts[LEAF - 1:: LEAF]
                edges = [a, *cuts.tolist(), b]
                waiting += [(x, y, node) for x, y in zip(edges[-2::-1], edges[:0:-1])]
        for node in reversed(range(len(children))):
            self.skip[node] = self.skip[children[node][-1]] if children[node] else node + 1

    def search(self, own: np.ndarray, weight: np.ndarray, k: int, best: list[tuple[int, int]]) -> None:
        """Bring ``best``, a heap of (score, -doc_id), up to date for a query's terms and weights."""
        bounds = (partial_scores(self.most[:, own].astype(np.int64), self.least_m[:, None]) @ weight).tolist()
        node, nodes = 0, len(bounds)
        while node < nodes:
            bar = best[0][0] if len(best) == k else 1
            if bounds[node] < bar:
                node = self.skip[node]
                continue
            if self.leaf[node]:
                docs = slice(self.first[node], self.last[node])
                scores = partial_scores(self.counts[docs, own].astype(np.int64), self.m[docs, None]) @ weight
                for i in np.flatnonzero(scores >= bar).tolist():
                    found = (int(scores[i]), -int(self.ids[docs.start + i]))
                    if len(best) < k:
                        heapq.heappush(best, found)
                    else:
                        heapq.heappushpop(best, found)
            node += 1


def _vectors(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """doc_id, number of terms, and the query terms of each document with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(vocabulary)})

    @F.pandas_udf("n long, term array<int>, tf array<int>")
    def reduce(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            rows = []
            for text in batch:
                found = terms(text)
                own = Counter(i for i in map(known.get, found) if i is not None)
                rows.append((len(found), list(own), list(own.values())))
            yield pd.DataFrame(rows, columns=["n", "term", "tf"])

    return docs.select("doc_id", reduce("text").alias("_v")).select("doc_id", "_v.*")


def _search_block(docs: DataFrame, queries: dict[int, set[bytes]], k: int) -> DataFrame:
    """(item_id, doc_id, score): the k best documents of every query within each task."""
    spark = docs.sparkSession
    vocabulary = sorted(set().union(*queries.values()))
    vectors = tables.written(_vectors(docs, vocabulary).where("n > 0"), "lexical-vectors")
    n_docs, n_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = dict(vectors.select(F.explode("term").alias("term")).groupBy("term").count().collect())
    # Columns stand for terms, the commonest first; terms of no document are left out.
    column = {t: c for c, t in enumerate(sorted(df, key=lambda t: (-df[t], t)))}
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in column], np.int64)
    at = {t: column.get(i) for i, t in enumerate(vocabulary)}
    own = {q: np.array(sorted(at[t] for t in ts if at[t] is not None), np.int64) for q, ts in queries.items()}
    shared = spark.sparkContext.broadcast((column, weight, own))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        column, weight, own = shared.value
        best = {q: [] for q, cols in own.items() if len(cols)}
        size = max(1, TREE_CELLS // max(1, len(column)))
        for batch in batches:
            for start in range(0, len(batch), size):
                part = batch.iloc[start: start + size]
                width = part["term"].map(len).to_numpy()
                counts = np.zeros((len(part), len(column)), np.int32)
                if width.sum():
                    found = [column[t] for ts in part["term"] for t in ts]
                    counts[np.repeat(np.arange(len(part)), width), found] = np.concatenate(part["tf"].to_numpy())
                m = 10 + 90 * part["n"].to_numpy() * n_docs // n_terms
                tree = DocumentTree(counts, part["doc_id"].to_numpy(), m)
                for q, heap in best.items():
                    tree.search(own[q], weight[own[q]], k, heap)
        yield pd.DataFrame([(q, -i, s) for q, heap in best.items() for s, i in heap],
                           columns=["item_id", "doc_id", "score"], dtype="int64")

    return vectors.mapInPandas(search, "item_id long, doc_id long, score long")


def ranked(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k documents that match each item best: item_id, rank, doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns play no part. A
    term weighs more the fewer documents hold it, and counts less in long documents. Only
    documents with a score above 0 are listed, equal scores by ascending doc_id. Several texts
    of one item_id count as one item with the terms of all. Rows without an id, null texts and
    texts without terms take no part. Repeated rows of ``docs`` are ranked each.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = -(-items.select("item_id").distinct().count() // BLOCK)
    found = None
    for block in range(blocks):
        queries: dict[int, set[bytes]] = {}
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            queries.setdefault(row["item_id"], set()).update(terms(row["text"]))
        if any(queries.values()):
            own = _search_block(docs, queries, k)
            found = own if found is None else found.unionByName(own)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 best documents for every benchmark item."""
    return ranked(tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "benchmark"))
