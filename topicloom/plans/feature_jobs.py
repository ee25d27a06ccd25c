"""Vocabulary and TF-IDF jobs over the modelled corpus, and term statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.config import BASELINE
from topicloom.functions import text as tx
from topicloom.operators import features as ft
from topicloom.operators import reports as rep
from topicloom.operators.tokens import prepare_corpus
from topicloom.plans import sql_fragments as q
from topicloom.plans.topic_run import baseline_corpus
from topicloom.session import new_dir
from topicloom.sinks import reports as rp
from topicloom.sources import stopwords as sw
from topicloom.sources import tables


def _corpus(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    words = sw.stopword_set(tables.stopword_lists(spark, data_dir))
    return prepare_corpus(tables.articles(spark, data_dir), words, BASELINE, keep)


def _features(spark: SparkSession, data_dir: str):
    """The baseline corpus D and its vocabulary, computed once per folder and session."""
    corpus, feats, _ = baseline_corpus(spark, data_dir)
    return corpus.select("doc_id", "tokens", "n_tokens"), feats


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped vocabulary (term_id, term, tf, df): df >= 5, top 25,000 by tf then term."""
    _, feats = _features(spark, data_dir)
    return feats.vocab.select("term_id", "term", "tf", "df")


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse count vectors in long form (doc_id, term_id, tf)."""
    corpus, feats = _features(spark, data_dir)
    return ft.term_counts(corpus, feats.vocab, feats.size)


def idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term_id, term, df, idf) over the modelled corpus."""
    _, feats = _features(spark, data_dir)
    return feats.vocab.select("term_id", "term", "df", "idf")


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnormalized TF-IDF in long form (doc_id, term_id, tfidf)."""
    corpus, feats = _features(spark, data_dir)
    return ft.tfidf(ft.term_counts(corpus, feats.vocab, feats.size), feats.vocab, feats.size)


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the modelled corpus and of its vocabulary."""
    _, feats = _features(spark, data_dir)
    return spark.createDataFrame([(feats.n_docs, feats.size)],
                                 "num_docs bigint, vocab_size int")


def corpus_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenized corpus job: writes the table, logs retention and the kept count."""
    arts = tables.articles(spark, data_dir)
    words = sw.stopword_set(tables.stopword_lists(spark, data_dir))
    from topicloom.operators.corpus import retention
    ret = retention(arts, BASELINE.min_text_length, BASELINE.max_text_length).first()
    d = prepare_corpus(arts, words, BASELINE).select(
        "doc_id", F.col("n_tokens").cast("int"), F.array_join("tokens", " ").alias("tokens"))
    path = new_dir(spark, "tokenized")
    # sorted by key inside each file: row-group statistics then skip on doc_id lookups
    d.sortWithinPartitions("doc_id").write.parquet(path)
    out = spark.read.parquet(path)
    kept = out.count()
    report = spark.createDataFrame(
        [(ret["total"], ret["kept"], ret["dropped"], ret["pct_kept"], kept)],
        "total bigint, kept bigint, dropped bigint, pct_kept double, kept_after_tokens bigint")
    report.write.json(f"{path}-report")
    return out


def feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary with df and idf; writes vocabulary JSON, long-form weights and stages."""
    corpus, feats = _features(spark, data_dir)
    out = new_dir(spark, "features")
    rp.write_vocabulary_json(feats.vocab, f"{out}/vocabulary.json")
    counts = ft.term_counts(corpus, feats.vocab, feats.size)
    ft.weighted_counts(counts, feats.vocab, feats.size).write.parquet(f"{out}/weights")
    rp.save_stages(feats.stages(), f"{out}/stages", overwrite=False)
    return feats.vocab.select("term_id", "term", "tf", "df", "idf")


def max_df_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms a max_df of 0.85 would remove: df > 0.85 x N."""
    corpus, feats = _features(spark, data_dir)
    n = feats.n_docs
    stats = ft.term_stats(corpus)
    limit = BASELINE.max_df * n
    return stats.where(F.col("df") > F.lit(limit)).select(
        "term", "df", (F.col("df") / F.lit(float(n))).alias("share"))


def docs_without_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept documents none of whose tokens is a vocabulary term."""
    corpus, feats = _features(spark, data_dir)
    terms = feats.vocab.select("term")
    terms = F.broadcast(terms) if feats.size <= ft.MAX_BROADCAST_TERMS else terms
    hits = (corpus.select("doc_id", F.explode(F.array_distinct("tokens")).alias("term"))
            .join(terms, "term", "left_semi").select("doc_id").distinct())
    return corpus.join(hits, "doc_id", "left_anti").select(
        "doc_id", F.col("n_tokens").cast("int"))


def top_terms_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, the ten terms in most documents (ties by term)."""
    d = _corpus(spark, data_dir, keep=["site_id"])
    per = (d.select("site_id", F.explode(F.array_distinct("tokens")).alias("term"))
           .groupBy("site_id", "term").agg(F.count(F.lit(1)).alias("df")))
    return rep.top_n(per, ["site_id"], [F.desc("df"), F.asc("term")], 10).select(
        "site_id", "rank", "term", "df")


def doc_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest positive TF-IDF terms of every kept document."""
    corpus, feats = _features(spark, data_dir)
    w = ft.tfidf(ft.term_counts(corpus, feats.vocab, feats.size), feats.vocab, feats.size)
    w = w.where(F.col("tfidf") > 0)
    top = rep.top_n(w, ["doc_id"], [F.desc("tfidf"), F.asc("term_id")], 5)
    terms = F.broadcast(feats.vocab.select("term_id", "term"))
    return top.join(terms, "term_id").select("doc_id", "rank", "term", "tfidf")


def vocabulary_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """A capped vocabulary per language, numbered from 0 within each language."""
    d = _corpus(spark, data_dir, keep=["lang"]).withColumn("lang", tx.lang_key("lang"))
    d = d.where(F.col("lang").isNotNull())
    per_doc = (d.select("lang", "doc_id", F.explode("tokens").alias("term"))
               .groupBy("lang", "doc_id", "term").agg(F.count(F.lit(1)).alias("n")))
    stats = per_doc.groupBy("lang", "term").agg(F.sum("n").alias("tf"),
                                               F.count(F.lit(1)).alias("df"))
    stats = stats.where(F.col("df") >= BASELINE.min_df)
    top = rep.top_n(stats, ["lang"], [F.desc("tf"), F.asc("term")], BASELINE.vocab_cap)
    return top.select("lang", (F.col("rank") - 1).cast("int").alias("term_id"),
                      "term", "tf", "df")


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the distinct terms of the corpus (about 1% error)."""
    d = _corpus(spark, data_dir)
    t = d.select(F.explode("tokens").alias("term"))
    return t.agg(F.approx_count_distinct("term", 0.01).cast("double").alias("distinct_terms"))


def approx_distinct_terms_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ distinct-term estimate per site; sketches merge map-side."""
    d = _corpus(spark, data_dir, keep=["site_id"])
    t = d.select("site_id", F.explode("tokens").alias("term"))
    return t.groupBy("site_id").agg(
        F.approx_count_distinct("term", 0.01).cast("double").alias("distinct_terms"))


def approx_top_doc_freq(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` terms in most documents with their exact numbers of documents."""
    return rep.approx_top_df(_corpus(spark, data_dir), n)


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) stating what each job returns; tests compare.

VOCABULARY_SQL = f"WITH {q.VOCAB} SELECT term_id, term, tf, df FROM vocab"
TERM_COUNTS_SQL = f"WITH {q.VOCAB} SELECT doc_id, term_id, tf FROM counts"
IDF_SQL = f"WITH {q.VOCAB} SELECT term_id, term, df, idf FROM vocab"
TFIDF_SQL = f"WITH {q.VOCAB} SELECT doc_id, term_id, tfidf FROM weights"
CORPUS_STATS_SQL = f"""WITH {q.VOCAB}
SELECT (SELECT count(*) FROM d) AS num_docs,
       CAST((SELECT count(*) FROM vocab) AS INTEGER) AS vocab_size"""
CORPUS_PREPARE_SQL = f"""WITH {q.CORPUS}
SELECT doc_id, CAST(n_tokens AS INTEGER) AS n_tokens, array_to_string(tokens, ' ') AS tokens
FROM d"""
FEATURE_BUILD_SQL = f"WITH {q.VOCAB} SELECT term_id, term, tf, df, idf FROM vocab"
MAX_DF_CANDIDATES_SQL = f"""WITH {q.CORPUS},
occ AS (SELECT DISTINCT doc_id, unnest(tokens) AS term FROM d),
nd AS (SELECT count(*) AS n FROM d)
SELECT term, count(*) AS df, count(*) / any_value(nd.n) AS share
FROM occ, nd GROUP BY term HAVING count(*) > 0.85 * any_value(nd.n)"""
DOCS_WITHOUT_TERMS_SQL = f"""WITH {q.VOCAB}
SELECT doc_id, CAST(n_tokens AS INTEGER) AS n_tokens FROM d
WHERE doc_id NOT IN (SELECT doc_id FROM counts)"""
TOP_TERMS_BY_SITE_SQL = f"""WITH {q.CORPUS},
occ AS (SELECT DISTINCT site_id, doc_id, unnest(tokens) AS term FROM d),
per AS (SELECT site_id, term, count(*) AS df FROM occ GROUP BY site_id, term),
r AS (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY df DESC, term) AS rank
      FROM per)
SELECT site_id, CAST(rank AS INTEGER) AS rank, term, df FROM r WHERE rank <= 10"""
DOC_KEYWORDS_SQL = f"""WITH {q.VOCAB},
r AS (SELECT w.doc_id, v.term, w.tfidf,
             row_number() OVER (PARTITION BY w.doc_id ORDER BY w.tfidf DESC, w.term_id) AS rank
      FROM weights w JOIN vocab v ON w.term_id = v.term_id WHERE w.tfidf > 0)
SELECT doc_id, CAST(rank AS INTEGER) AS rank, term, tfidf FROM r WHERE rank <= 5"""
VOCABULARY_BY_LANG_SQL = f"""WITH {q.CORPUS},
dl AS (SELECT {q.LANG_KEY} AS lang, doc_id, tokens FROM d),
occ AS (SELECT lang, doc_id, unnest(tokens) AS term FROM dl WHERE lang IS NOT NULL),
stats AS (SELECT lang, term, count(*) AS tf, count(DISTINCT doc_id) AS df
          FROM occ GROUP BY lang, term HAVING count(DISTINCT doc_id) >= 5),
r AS (SELECT *, row_number() OVER (PARTITION BY lang ORDER BY tf DESC, term) AS rn FROM stats)
SELECT lang, CAST(rn - 1 AS INTEGER) AS term_id, term, tf, df FROM r WHERE rn <= 25000"""
