"""Exact nearest documents by the cosine of their topic mixtures.

Documents are grouped around pivots, and each group is cut into blocks that fit in a task. A
document is first compared with its own block. The angle to its n-th best find then rules out
all groups that lie farther away, by the triangle inequality, so most pairs of blocks never meet.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.operators.reports import top_n
from topicloom.session import new_dir

#: Documents per block; a task holds two blocks and scores them in chunks of rows.
BLOCK = 1024
#: Most pivots; every document is compared with all of them.
MAX_PIVOTS = 1024
#: Documents drawn for each pivot to choose.
DRAWN = 8
_CHUNK = 512
#: Angles below this are lost to rounding.
_SLACK = 1e-6


def _written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a table in the shared checkpoint folder, so that it is computed once."""
    path = new_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, 0.0, 1.0))


def _best(q: pd.DataFrame, c: pd.DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and similarities (-1 where none) of each query's ``n`` best candidates, ties by smaller id."""
    c = c.sort_values("doc_id", kind="stable")
    ids, ci = q["doc_id"].to_numpy(), c["doc_id"].to_numpy()
    qv, cv = np.vstack(q["u"].to_numpy()), np.vstack(c["u"].to_numpy())
    found, scores, most = [], [], min(n, len(ci))
    for at in range(0, len(ids), _CHUNK):
        # Rounded, as equal mixtures may differ in the last bits of their products.
        sim = np.round(np.clip(qv[at:at + _CHUNK] @ cv.T, 0.0, 1.0), 12)
        sim[ids[at:at + _CHUNK, None] == ci] = -1.0
        # All that equal or beat the n-th score, best first, then by id.
        cut = np.partition(sim, len(ci) - most, axis=1)[:, len(ci) - most]
        row, col = np.nonzero(sim >= cut[:, None])
        order = np.lexsort((col, -sim[row, col], row))
        best = col[order][np.searchsorted(row, np.arange(len(sim)))[:, None] + np.arange(most)]
        found.append(ci[best])
        scores.append(np.take_along_axis(sim, best, axis=1))
    return np.concatenate(found), np.concatenate(scores)


def _within(n: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Compares a block with itself.

    ``reach`` is the angle within which better finds must lie. Of equal mixtures only the
    first n + 1 ids are ``listed``, as no other document can rank more of them.
    """
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        ids, sims = _best(block, block, n)
        full = sims.shape[1] == n
        reach = np.where(sims[:, -1] >= 0, _angles(sims[:, -1]), math.pi) if full else np.full(len(block), math.pi)
        place = block["doc_id"].groupby([u.tobytes() for u in block["u"]]).rank(method="first")
        return block[["doc_id", "block", "u"]].assign(reach=reach, listed=place <= n + 1, ids=list(ids), sims=list(sims))
    return compare


def _between(n: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def compare(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if q.empty or c.empty:
            return pd.DataFrame({"doc_id": [], "ids": [], "sims": []})
        ids, sims = _best(q, c, n)
        return pd.DataFrame({"doc_id": q["doc_id"].to_numpy(), "ids": list(ids), "sims": list(sims)})
    return compare


def far_apart(vectors: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` different vectors, each the farthest from those before it, so that groups are tight."""
    chosen, nearest = [], np.full(len(vectors), -1.0)
    while len(chosen) < min(n, len(vectors)) and nearest.min() < 1 - 1e-12:
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    return vectors[chosen]


def grouped(mix: DataFrame, block: int, doc_col: str, vec_col: str) -> tuple[DataFrame, np.ndarray, pd.DataFrame]:
    """Unit vectors with their pivot and block; the pivots; and each group's size and range of angles."""
    spark = mix.sparkSession
    norm = F.sqrt(F.aggregate(vec_col, F.lit(0.0), lambda s, x: s + x * x))
    unit = _written(mix.select(F.col(doc_col).cast("long").alias("doc_id"), F.transform(vec_col, lambda x: x / norm).alias("u")), "mixtures")
    total = unit.count()
    wanted = min(MAX_PIVOTS, math.ceil(total / block))
    drawn = unit.orderBy(F.xxhash64("doc_id"), "doc_id").limit(DRAWN * wanted).collect()
    pivots = far_apart(np.array([r.u for r in drawn]), wanted)

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                cosines = np.vstack(rows["u"].to_numpy()) @ pivots.T
                yield rows.assign(pivot=cosines.argmax(axis=1), angle=_angles(cosines.max(axis=1)))

    placed = unit.mapInPandas(nearest, "doc_id long, u array<double>, pivot int, angle double")
    groups = placed.groupBy("pivot").agg(F.count("*").alias("n"), F.min("angle").alias("low"), F.max("angle").alias("high")).toPandas()
    groups["blocks"] = np.ceil(groups["n"] / block).astype(int)
    groups["first"] = groups["blocks"].cumsum() - groups["blocks"]
    layout = _layout(spark, groups)
    part = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    return placed.join(F.broadcast(layout), "pivot").select("doc_id", "u", (F.col("first") + part).alias("block")), pivots, groups


def _layout(spark, groups: pd.DataFrame) -> DataFrame:
    rows = [tuple(int(x) for x in r) for r in groups[["pivot", "first", "blocks"]].itertuples(index=False)]
    return spark.createDataFrame(rows, "pivot int, first int, blocks int")


def visits(first: DataFrame, pivots: np.ndarray, groups: pd.DataFrame) -> DataFrame:
    """Each document with every other block that may hold a better find: doc_id, u, home and block."""
    index, low, high = groups["pivot"].to_numpy(), groups["low"].to_numpy(), groups["high"].to_numpy()
    centres = pivots[index]

    def reachable(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                away = _angles(np.vstack(rows["u"].to_numpy()) @ centres.T)
                near = np.maximum(away - high, low - away) <= rows["reach"].to_numpy()[:, None] + _SLACK
                yield rows[["doc_id", "u", "block"]].assign(pivots=[index[r] for r in near])

    found = first.select("doc_id", "u", "block", "reach").mapInPandas(reachable, "doc_id long, u array<double>, block int, pivots array<int>")
    layout = _layout(first.sparkSession, groups)
    return (found.select("doc_id", "u", F.col("block").alias("home"), F.explode("pivots").alias("pivot")).join(F.broadcast(layout), "pivot")
            .select("doc_id", "u", "home", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("blocks") - 1)).alias("block"))
            .where("block <> home"))


def nearest_documents(mix: DataFrame, n: int = 5, block: int = BLOCK, doc_col: str = "doc_id",
                      vec_col: str = "topic_distribution") -> DataFrame:
    """The ``n`` other documents most similar to each: doc_id, rank, other_id and similarity.

    Exact, with ties by smaller id; similarities are rounded to 12 digits. The pivots and one row
    per pivot are all that reaches the driver. An empty table gives no rows.
    """
    placed, pivots, groups = grouped(mix, block, doc_col, vec_col)
    first = _written(placed.groupBy("block").applyInPandas(
        _within(n), "doc_id long, block int, u array<double>, reach double, listed boolean, ids array<long>, sims array<double>"), "neighbours")
    queries = visits(first, pivots, groups)
    pairs = queries.select(F.col("home").alias("asking"), F.col("block").alias("asked")).distinct()
    others = first.where("listed").select(F.col("block").alias("asked"), "doc_id", "u").join(pairs, "asked")
    more = queries.groupBy("home", "block").cogroup(others.groupBy("asking", "asked")).applyInPandas(
        _between(n), "doc_id long, ids array<long>, sims array<double>")
    found = first.select("doc_id", "ids", "sims").union(more).select(
        "doc_id", F.inline(F.arrays_zip(F.col("ids").alias("other_id"), F.col("sims").alias("similarity")))).where("similarity >= 0")
    return top_n(found, ["doc_id"], [F.desc("similarity"), F.asc("other_id")], n).select("doc_id", "rank", "other_id", "similarity")
