"""Vocabulary, count vectors, IDF and TF-IDF, in long form and as ML vectors.

Long forms are derived from token arrays (never by densifying vectors):

    term stats   (term, tf, df)              over every term of the corpus
    vocabulary   (term_id, term, tf, df, idf) capped, numbered from 0
    term counts  (doc_id, term_id, tf)        sparse count vectors
    tfidf        (doc_id, term_id, tfidf)     sparse TF-IDF vectors

The vector form feeds MLlib: a ``CountVectorizerModel`` built from the
vocabulary and an IDF stage holding the known IDF weights, so no second
pass over the corpus is spent re-counting document frequencies.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Optional

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest vocabulary broadcast to tasks in a map-side join. The vocabulary is
# capped by construction (262,144 terms at most by default); a cap above
# this bound makes the joins below fall back to shuffle joins.
MAX_BROADCAST_TERMS = 2_000_000


def with_term_frequencies(df: DataFrame, keep: list, tokens_col: str = "tokens",
                          out_col: str = "terms") -> DataFrame:
    """``keep`` columns plus ``out_col``: the row's distinct terms with their counts.

    Counted inside the row: the tokens are sorted and each run of equal
    tokens becomes one struct(term, tf). The sorted array and the run starts
    are generated columns (one-element ``explode``), so the lambdas below
    read them instead of re-sorting per element. Nothing is shuffled.
    """
    def one(c, name: str):
        return F.explode(F.array(c)).alias(name)

    d = df.select(*keep, one(F.sort_array(tokens_col), "_s"))
    n = F.size("_s")
    s = F.col("_s")
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    d = d.select(*keep, "_s", one(F.filter(idx, lambda p: F.when(p == 0, F.lit(True))
                                           .otherwise(s[p] != s[p - 1])), "_st"))
    st = F.col("_st")
    runs = F.transform(st, lambda b, k: F.struct(
        s[b].alias("term"),
        (F.coalesce(F.try_element_at(st, k + 2), n) - b).cast("int").alias("tf")))
    return d.select(*keep, one(runs, out_col))


def term_stats(corpus: DataFrame, doc_col: str = "doc_id",
               tokens_col: str = "tokens") -> DataFrame:
    """(term, tf, df): occurrences and documents per term, every term kept.

    Each document is reduced inside its row to its distinct terms with
    counts; one aggregation on term then sums the counts (tf) and counts the
    rows (df). Nothing is shuffled by (document, term), and the sums are
    combined map-side first, so even a term in every document costs one
    row per map task in the shuffle.
    """
    rows = with_term_frequencies(corpus, [], tokens_col).select(F.inline("terms"))
    return rows.groupBy("term").agg(F.sum("tf").cast("long").alias("tf"),
                                    F.count(F.lit(1)).alias("df"))


#: Counts below this have a level of their own; greater ones share 64 levels per doubling.
_EXACT_LEVELS = 1024
#: Resolution of the sketch that splits a level of equal counts.
_RESOLUTION = 10_000


def top_candidates(stats: DataFrame, cap: int) -> DataFrame:
    """The terms that can be among the top ``cap`` by tf, then term; few more than ``cap``.

    A histogram of a few thousand levels of tf finds the level where the cap falls. If all its
    terms have the same tf, a sketch of their first bytes splits it further. Nothing is sorted.
    """
    tf = F.col("tf")
    level = F.when(tf < _EXACT_LEVELS, tf).otherwise(
        _EXACT_LEVELS + F.floor((F.log2(tf) - math.log2(_EXACT_LEVELS)) * 64)).cast("int")
    above = 0
    for at, n in sorted(stats.groupBy(level).count().collect(), reverse=True):
        if above + n > cap:
            break
        above += n
    else:
        return stats
    share = (cap - above) / n + 2 / _RESOLUTION
    if at >= _EXACT_LEVELS or share >= 1:
        return stats.where(level >= at)
    place = F.conv(F.rpad(F.hex(F.substring(F.col("term").cast("binary"), 1, 7)), 14, "0"), 16, 10).cast("long")
    last = stats.where(level == at).agg(F.percentile_approx(place, share, _RESOLUTION)).first()[0]
    return stats.where((level > at) | ((level == at) & (place <= last)))


def select_vocabulary(stats: DataFrame, min_df: int, cap: int,
                      max_df: Optional[float] = None,
                      n_docs: Optional[int] = None) -> DataFrame:
    """Capped vocabulary: df >= min_df (and df <= max_df x N), top ``cap`` by tf then term.

    Terms that can't make the cap go before any sort, so little more than
    ``cap`` rows are sorted in all. ``stats`` is read more than once.
    """
    v = stats.where(F.col("df") >= min_df)
    if max_df is not None:
        if n_docs is None:
            raise ValueError("max_df needs the number of documents")
        v = v.where(F.col("df") <= F.lit(float(max_df)) * F.lit(n_docs))
    top = top_candidates(v, int(cap)).orderBy(F.desc("tf"), F.asc("term")).limit(int(cap))
    w = Window.orderBy(F.desc("tf"), F.asc("term"))
    return top.select((F.row_number().over(w) - 1).cast("int").alias("term_id"),
                      "term", "tf", "df")


def with_idf(vocab: DataFrame, n_docs: int) -> DataFrame:
    """Add idf = ln((N + 1) / (df + 1)); 0 for a term in every document."""
    n = float(n_docs)
    return vocab.withColumn("idf", F.log((F.lit(n) + 1.0) / (F.col("df") + 1.0)))


def _vocab_side(vocab: DataFrame, n_terms: int) -> DataFrame:
    return F.broadcast(vocab) if n_terms <= MAX_BROADCAST_TERMS else vocab


def term_counts(corpus: DataFrame, vocab: DataFrame, n_terms: int,
                doc_col: str = "doc_id", tokens_col: str = "tokens") -> DataFrame:
    """(doc_id, term_id, tf) for every vocabulary term occurring in a document.

    Counted inside each row, then matched to the (broadcast) vocabulary on
    the map side: no shuffle.
    """
    occ = with_term_frequencies(corpus, [doc_col], tokens_col).select(
        doc_col, F.inline("terms"))
    hits = occ.join(_vocab_side(vocab.select("term", "term_id"), n_terms), "term")
    return hits.select(doc_col, "term_id", "tf")


def weighted_counts(counts: DataFrame, vocab: DataFrame, n_terms: int) -> DataFrame:
    """(doc_id, term_id, tf, tfidf): raw count, and the count times the term's idf."""
    idf = _vocab_side(vocab.select("term_id", "idf"), n_terms)
    return counts.join(idf, "term_id").select(
        "doc_id", "term_id", "tf", (F.col("tf") * F.col("idf")).alias("tfidf"))


def tfidf(counts: DataFrame, vocab: DataFrame, n_terms: int) -> DataFrame:
    """(doc_id, term_id, tfidf): raw count times the term's idf, not normalized."""
    return weighted_counts(counts, vocab, n_terms).drop("tf")


def weight_mass(vocab: DataFrame) -> float:
    """Sum of all TF-IDF weights of the corpus, from the vocabulary alone."""
    return float(vocab.agg(F.sum(F.col("tf") * F.col("idf"))).first()[0] or 0.0)


@dataclass
class Features:
    """A fitted vocabulary with its IDF, plus the MLlib stages that apply it."""

    vocab: DataFrame          # term_id, term, tf, df, idf
    terms: list[str]
    idf: list[float]
    n_docs: int

    @property
    def size(self) -> int:
        return len(self.terms)

    def stages(self, tokens_col: str = "tokens", counts_col: str = "raw_features",
               features_col: str = "features") -> PipelineModel:
        """Count and IDF stages that turn tokens into TF-IDF vectors."""
        cv = CountVectorizerModel.from_vocabulary(self.terms, inputCol=tokens_col,
                                                  outputCol=counts_col)
        idf = ElementwiseProduct(scalingVec=DenseVector(self.idf), inputCol=counts_col,
                                 outputCol=features_col)
        return PipelineModel(stages=[cv, idf])


def fit_features(corpus: DataFrame, min_df: int, cap: int,
                 max_df: Optional[float] = None, n_docs: Optional[int] = None,
                 doc_col: str = "doc_id", tokens_col: str = "tokens") -> Features:
    """Vocabulary and IDF of a tokenized corpus.

    The vocabulary (bounded by ``cap``) is collected to build the count
    stage; that and the document count are the only data on the driver.
    """
    if n_docs is None:
        n_docs = corpus.count()
    stats = term_stats(corpus, doc_col, tokens_col).persist()
    vocab = with_idf(select_vocabulary(stats, min_df, cap, max_df, n_docs), n_docs)
    vocab = vocab.persist()
    rows = vocab.orderBy("term_id").select("term", "idf").collect()
    stats.unpersist()
    return Features(vocab=vocab, terms=[r.term for r in rows], idf=[r.idf for r in rows],
                    n_docs=n_docs)
