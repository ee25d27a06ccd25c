"""Cleaner steps, filters and corpus statistics over the distinct article revisions.

Each cleaner step is exposed on its own so that its output can be checked;
every step starts from the output of the step before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicloom.config import BASELINE
from topicloom.functions import text as tx
from topicloom.operators import corpus as cp
from topicloom.operators.tokens import prepare_corpus, revision_tokens
from topicloom.plans import sql_fragments as q
from topicloom.session import spread
from topicloom.sources import stopwords as sw
from topicloom.sources import tables


def _revisions(spark: SparkSession, data_dir: str, *exprs: Column | str) -> DataFrame:
    """One row per revision: (doc_id, exprs...).

    The expressions are evaluated per row before copies are removed, so the
    deduplicating shuffle carries their (usually small) results.
    """
    arts = spread(tables.articles(spark, data_dir).select("revision_id", "text"))
    return cp.distinct_revisions(arts.select(F.col("revision_id").alias("doc_id"), *exprs))


def _steps(text: Column | str, upto: int) -> Column:
    """The cleaner up to step ``upto`` (1 null guard ... 7 squeeze blanks)."""
    fns = [tx.null_guard, tx.lowercase, tx.strip_links, tx.strip_tags,
           tx.blank_punctuation, tx.strip_digits, tx.squeeze_blanks]
    c = text
    for fn in fns[:upto]:
        c = fn(c)
    return c


def _step_job(upto: int):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return _revisions(spark, data_dir, _steps("text", upto).alias("text"))
    return job


text_null_guard = _step_job(1)
text_lowercase = _step_job(2)
text_strip_urls = _step_job(3)
text_strip_tags = _step_job(4)
text_blank_punctuation = _step_job(5)
text_strip_digits = _step_job(6)
text_squeeze_spaces = _step_job(7)
text_null_guard.__doc__ = "Missing text becomes ''."
text_lowercase.__doc__ = "Unicode lower case after the null guard."
text_strip_urls.__doc__ = "Links deleted from the lower-cased text."
text_strip_tags.__doc__ = "Markup tags deleted after link removal."
text_blank_punctuation.__doc__ = "Punctuation and symbols turned into spaces."
text_strip_digits.__doc__ = "Decimal digits deleted after punctuation blanking."
text_squeeze_spaces.__doc__ = "Blank runs collapsed to one space and trimmed."


def text_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text split into words; '' gives an empty array."""
    w = tx.split_words(_steps("text", 7))
    return _revisions(spark, data_dir, w.alias("words")).withColumn("n_words", F.size("words"))


def filter_token_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of 3 to 20 code points, no stopword removal."""
    return _revisions(spark, data_dir, tx.length_between(tx.words("text")).alias("words"))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that are not stopwords, no length filter; order and repeats kept."""
    words = sw.stopword_set(tables.stopword_lists(spark, data_dir))
    return _revisions(spark, data_dir, tx.drop_words(tx.words("text"), words).alias("words"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full cleaner on every distinct revision: tokens joined by spaces and their count."""
    words = sw.stopword_set(tables.stopword_lists(spark, data_dir))
    toks = revision_tokens(tables.articles(spark, data_dir), words)
    return toks.select("doc_id", F.array_join("tokens", " ").alias("tokens"), "n_tokens")


def filter_text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct revisions whose raw text is 100 to 50,000 code points long."""
    arts = cp.length_filter(tables.articles(spark, data_dir), BASELINE.min_text_length,
                            BASELINE.max_text_length)
    return cp.distinct_revisions(arts.select(F.col("revision_id").alias("doc_id"),
                                             F.length("text").cast("int").alias("n_chars")))


def filter_min_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelled corpus D: length-filtered documents with at least 15 tokens."""
    words = sw.stopword_set(tables.stopword_lists(spark, data_dir))
    d = prepare_corpus(tables.articles(spark, data_dir), words, BASELINE)
    return d.select("doc_id", F.col("n_tokens").cast("int"))


def stopword_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stopwords with the lists that hold each."""
    return sw.stopword_union(tables.stopword_lists(spark, data_dir))


def retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept and dropped by the length filter, counted as read."""
    return cp.retention(tables.articles(spark, data_dir),
                        BASELINE.min_text_length, BASELINE.max_text_length)


def retention_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length-filter retention per registered site, zeros for sites without rows."""
    lo, hi = BASELINE.min_text_length, BASELINE.max_text_length
    per_site = (tables.articles(spark, data_dir).groupBy("site_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(tx.text_length_ok("text", lo, hi)).alias("kept")))
    s = tables.sites(spark, data_dir).select("site_id", "host")
    j = s.join(per_site, "site_id", "left")
    total = F.coalesce("total", F.lit(0)).cast("long")
    kept = F.coalesce("kept", F.lit(0)).cast("long")
    return j.select("site_id", "host", total.alias("total"), kept.alias("kept"),
                    (total - kept).alias("dropped"), cp.pct(kept, total).alias("pct_kept"))


# Length buckets of raw text, in code points: (name, lower bound, upper bound).
LENGTH_BUCKETS = [("0", 0, 0), ("1-99", 1, 99), ("100-999", 100, 999),
                  ("1000-9999", 1000, 9999), ("10000-50000", 10000, 50000)]


def doc_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per raw-length bucket; every bucket present, empty ones with 0."""
    n = F.length("text")
    bucket = F.when(F.col("text").isNull(), F.lit("null"))
    for name, lo, hi in LENGTH_BUCKETS:
        bucket = bucket.when(n.between(lo, hi), F.lit(name))
    bucket = bucket.otherwise(F.lit(">50000"))
    docs = _revisions(spark, data_dir, bucket.alias("bucket"))
    counts = docs.groupBy("bucket").agg(F.count(F.lit(1)).alias("n_docs"))
    names = ["null"] + [b[0] for b in LENGTH_BUCKETS] + [">50000"]
    all_b = spark.createDataFrame([(b,) for b in names], "bucket string")
    j = all_b.join(counts, "bucket", "left").select(
        "bucket", F.coalesce("n_docs", F.lit(0)).cast("long").alias("n_docs"))
    total = F.sum("n_docs").over(Window.partitionBy())
    return j.select("bucket", "n_docs",
                    F.coalesce(F.try_divide(F.col("n_docs"), total), F.lit(0.0))
                    .cast("double").alias("share"))


def token_stats_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens of the modelled corpus per normalized language tag."""
    words = sw.stopword_set(tables.stopword_lists(spark, data_dir))
    d = prepare_corpus(tables.articles(spark, data_dir), words, BASELINE, keep=["lang"])
    g = d.groupBy(tx.lang_key("lang").alias("lang")).agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum("n_tokens").cast("long").alias("n_tokens"))
    return g.withColumn("avg_tokens", F.col("n_tokens") / F.col("n_docs"))


def stopword_share_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cleaned words that are stopwords, per language, over length-kept docs."""
    words = sw.stopword_set(tables.stopword_lists(spark, data_dir))
    arts = spread(cp.length_filter(tables.articles(spark, data_dir).select(
        "revision_id", "text", "lang"), BASELINE.min_text_length, BASELINE.max_text_length))
    w = tx.words("text")
    n_stop = F.size(F.filter(w, lambda x: x.isin(words))) if words else F.lit(0)
    per = cp.distinct_revisions(arts.select(
        "revision_id", tx.lang_key("lang").alias("lang"), F.size(w).alias("nw"),
        n_stop.alias("ns")))
    g = per.groupBy("lang").agg(F.sum("nw").cast("long").alias("n_words"),
                                F.sum("ns").cast("long").alias("n_stop"))
    return g.withColumn("share", F.coalesce(
        F.try_divide(F.col("n_stop").cast("double"), F.col("n_words")), F.lit(0.0)))


# Probabilities reported by the length-quantile sketch.
QUANTILE_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate raw-length quantiles with a mergeable sketch (rank error <= 0.5%).

    ``percentile_approx`` keeps a bounded summary per task and merges them,
    so its memory does not grow with the corpus.
    """
    arts = tables.articles(spark, data_dir).where(F.col("text").isNotNull())
    docs = cp.distinct_revisions(arts.select("revision_id", F.length("text").alias("n")))
    q = docs.agg(F.percentile_approx("n", QUANTILE_PROBS, 20000).alias("v"))
    return q.select(F.posexplode("v").alias("i", "n_chars")).select(
        F.element_at(F.array(*[F.lit(p) for p in QUANTILE_PROBS]), F.col("i") + 1).alias("q"),
        F.col("n_chars").cast("long"))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) stating what each job returns; tests compare.


def _step_sql(upto: int) -> str:
    return f"WITH {q.REVS} SELECT doc_id, {q.clean('text', upto)} AS text FROM revs"


TEXT_NULL_GUARD_SQL = _step_sql(1)
TEXT_LOWERCASE_SQL = _step_sql(2)
TEXT_STRIP_URLS_SQL = _step_sql(3)
TEXT_STRIP_TAGS_SQL = _step_sql(4)
TEXT_BLANK_PUNCTUATION_SQL = _step_sql(5)
TEXT_STRIP_DIGITS_SQL = _step_sql(6)
TEXT_SQUEEZE_SPACES_SQL = _step_sql(7)

TEXT_SPLIT_SQL = f"""WITH {q.REVS}
SELECT doc_id, w AS words, CAST(len(w) AS INTEGER) AS n_words
FROM (SELECT doc_id, {q.words('text')} AS w FROM revs)"""

FILTER_TOKEN_LENGTH_SQL = f"""WITH {q.REVS}
SELECT doc_id, list_filter({q.words('text')}, lambda x: length(x) BETWEEN 3 AND 20) AS words
FROM revs"""

REMOVE_STOPWORDS_SQL = f"""WITH {q.REVS}, {q.STOP}
SELECT doc_id, list_filter({q.words('r.text')}, lambda x: NOT list_contains(sw.words, x))
       AS words
FROM revs r, sw"""

TOKENIZE_SQL = f"""WITH {q.REVS}, {q.STOP}
SELECT doc_id, array_to_string(t, ' ') AS tokens, CAST(len(t) AS INTEGER) AS n_tokens
FROM (SELECT doc_id, {q.tokens('r.text')} AS t FROM revs r, sw)"""

FILTER_TEXT_LENGTH_SQL = f"""WITH {q.REVS}
SELECT doc_id, CAST(length(text) AS INTEGER) AS n_chars FROM revs
WHERE text IS NOT NULL AND length(text) BETWEEN 100 AND 50000"""

FILTER_MIN_TOKENS_SQL = f"""WITH {q.CORPUS}
SELECT doc_id, CAST(n_tokens AS INTEGER) AS n_tokens FROM d"""

STOPWORD_UNION_SQL = """SELECT word, string_agg(DISTINCT list_name, ',' ORDER BY list_name) AS lists
FROM stopword_lists GROUP BY word"""

RETENTION_REPORT_SQL = """SELECT total, kept, total - kept AS dropped,
       CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * kept / total END AS pct_kept
FROM (SELECT count(*) AS total,
             count(*) FILTER (WHERE text IS NOT NULL AND length(text) BETWEEN 100 AND 50000)
             AS kept
      FROM articles)"""

RETENTION_BY_SITE_SQL = """WITH per AS (
  SELECT site_id, count(*) AS total,
         count(*) FILTER (WHERE text IS NOT NULL AND length(text) BETWEEN 100 AND 50000)
         AS kept
  FROM articles GROUP BY site_id)
SELECT s.site_id, s.host, CAST(coalesce(total, 0) AS BIGINT) AS total,
       CAST(coalesce(kept, 0) AS BIGINT) AS kept,
       CAST(coalesce(total, 0) - coalesce(kept, 0) AS BIGINT) AS dropped,
       CASE WHEN coalesce(total, 0) = 0 THEN 0.0 ELSE 100.0 * kept / total END AS pct_kept
FROM sites s LEFT JOIN per p ON s.site_id = p.site_id"""

DOC_LENGTH_HISTOGRAM_SQL = f"""WITH {q.REVS},
b AS (
  SELECT CASE WHEN text IS NULL THEN 'null'
              WHEN length(text) = 0 THEN '0'
              WHEN length(text) <= 99 THEN '1-99'
              WHEN length(text) <= 999 THEN '100-999'
              WHEN length(text) <= 9999 THEN '1000-9999'
              WHEN length(text) <= 50000 THEN '10000-50000'
              ELSE '>50000' END AS bucket
  FROM revs),
names AS (SELECT unnest(['null', '0', '1-99', '100-999', '1000-9999', '10000-50000',
                         '>50000']) AS bucket),
c AS (SELECT n.bucket, CAST(count(b.bucket) AS BIGINT) AS n_docs
      FROM names n LEFT JOIN b ON n.bucket = b.bucket GROUP BY n.bucket)
SELECT bucket, n_docs,
       CASE WHEN sum(n_docs) OVER () = 0 THEN 0.0
            ELSE n_docs / sum(n_docs) OVER () END AS share
FROM c"""

TOKEN_STATS_BY_LANG_SQL = f"""WITH {q.CORPUS}
SELECT {q.LANG_KEY} AS lang, count(*) AS n_docs, CAST(sum(n_tokens) AS BIGINT) AS n_tokens,
       sum(n_tokens) / count(*) AS avg_tokens
FROM d GROUP BY 1"""

STOPWORD_SHARE_BY_LANG_SQL = f"""WITH {q.REVS}, {q.STOP},
w AS (SELECT {q.LANG_KEY} AS lang, {q.words('r.text')} AS w, sw.words AS s
      FROM revs r, sw
      WHERE r.text IS NOT NULL AND length(r.text) BETWEEN 100 AND 50000),
per AS (SELECT lang, len(w) AS nw, len(list_filter(w, lambda x: list_contains(s, x))) AS ns
        FROM w)
SELECT lang, CAST(sum(nw) AS BIGINT) AS n_words, CAST(sum(ns) AS BIGINT) AS n_stop,
       CASE WHEN sum(nw) = 0 THEN 0.0 ELSE sum(ns) / sum(nw) END AS share
FROM per GROUP BY lang"""
