"""Quality scores from a regularized quadratic discriminant over document statistics.

Each class of labelled documents is a normal distribution over a dozen transformed
statistics, with a covariance that is shrunk towards the pooled one and its diagonal. The
score is the probability of the good class from the difference of both log densities,
whose Mahalanobis distances use Cholesky factors computed once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from llm import tables

#: Labelled documents that the classes are estimated from, at most.
LEARN_ROWS = 20_000
#: Weights of the pooled covariance and of its diagonal in each class covariance.
POOLED, DIAGONAL = 0.1, 0.05
_KIND = np.zeros(256, np.int64)  # 0 other signs, 1 lower-case and non-ASCII letters, 2 upper case, 3 digits, 4 space, 5 sentence signs
_KIND[[*range(97, 123), *range(128, 256)]] = 1
_KIND[65:91] = 2
_KIND[48:58] = 3
_KIND[[9, 10, 13, 32]] = 4
_KIND[[33, 44, 46, 58, 59, 63]] = 5
STATISTICS = 12


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of a whole text; null counts as empty."""
    words, raw = (text or "").split(), np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    n, size = len(words), max(1, len(raw))
    other, lower, upper, digits, space, signs = np.bincount(_KIND[raw], minlength=6) / size
    counts = Counter(words)
    lines = text.split("\n") if text else []
    share = lambda x: float(np.log(x + 0.002))
    return [float(np.log1p(n)), float(np.log1p((size - space * size) / max(1, n))),
            float(np.log((len(counts) + 1) / (n + 1))), share(sum(map(eq, words, words[1:])) / max(1, n)),
            share(max(counts.values(), default=0) / max(1, n)), share(other), share(upper), share(digits), share(signs),
            share(1 - len(set(lines)) / max(1, len(lines))), float(np.log1p(n / max(1, len(lines)))), share(lower)]


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and log densities' constants of both classes."""

    mean: np.ndarray
    factor: np.ndarray
    constant: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        density = [c - 0.5 * (((x - m) @ f.T) ** 2).sum(1) for m, f, c in zip(self.mean, self.factor, self.constant)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def discriminant(x: np.ndarray, y: np.ndarray) -> Discriminant:
    """Fit both classes; a class without rows takes the pooled distribution."""
    classes = [x[y == c] if (y == c).any() else x for c in (0, 1)]
    if not len(x):
        classes = [np.zeros((1, STATISTICS))] * 2
    covariance = [np.cov(c, rowvar=False, bias=True).reshape(STATISTICS, STATISTICS) for c in classes]
    weight = np.array([len(c) for c in classes]) / sum(map(len, classes))
    pooled = weight[0] * covariance[0] + weight[1] * covariance[1]
    spread = np.diag(np.diag(pooled) + 1e-3)
    mean, factor, constant = [], [], []
    for c, own, w in zip(classes, covariance, weight):
        lower = np.linalg.cholesky((1 - POOLED - DIAGONAL) * own + POOLED * pooled + DIAGONAL * spread)
        mean.append(c.mean(0))
        factor.append(np.linalg.inv(lower))
        constant.append(np.log(w) - np.log(np.diag(lower)).sum())
    return Discriminant(np.array(mean), np.array(factor), np.array(constant))


@F.pandas_udf(ArrayType(DoubleType()))
def document_statistics(texts: pd.Series) -> pd.Series:
    return texts.map(statistics)


def fit(docs: DataFrame, labels: DataFrame, learn_rows: int = LEARN_ROWS) -> Discriminant:
    """Estimate the classes from at most ``learn_rows`` labelled documents.

    ``labels`` has doc_id and quality (0 or 1; other rows play no part); which rows are
    taken depends on a hash of their ids alone. Copies of a text count once.
    """
    picked = (labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(learn_rows))
    # At most learn_rows rows of two numbers, so the broadcast and the result are bounded.
    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .select(tables.text_key(F.col("text")).alias("key"), "quality", document_statistics("text").alias("x")).toPandas())
    rows = rows.sort_values(["key", "quality"]).drop_duplicates("key")
    x = np.stack(rows["x"]) if len(rows) else np.zeros((0, STATISTICS))
    return discriminant(x, rows["quality"].to_numpy())


def score(model: Discriminant, text: Column) -> Column:
    """Probability that a text is good; null and empty texts are scored as empty ones."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            x = np.array([statistics(t) for t in batch]).reshape(-1, STATISTICS)
            yield pd.Series(shared.value.score(x))

    return scores(text)


def held_out(doc_id: Column) -> Column:
    """Rows that labels are never learned from: crc32 of the id as text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and prediction for every document: doc_id, held_out, score, predicted."""
    docs = tables.read(spark, data_dir, "documents")
    model = fit(docs, tables.read(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))
