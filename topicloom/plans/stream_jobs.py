"""Streaming jobs run over a data folder until its files are processed, then read back.

Each call uses a fresh work folder (checkpoint and output); calling the
``topicloom.streaming.jobs`` runners again with the same work folder
resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.operators import corpus as cp
from topicloom.plans.topic_run import saved_model
from topicloom.session import new_dir
from topicloom.sinks import reports as rp
from topicloom.sources import stopwords as sw
from topicloom.sources import tables
from topicloom.streaming import jobs as sj
from topicloom.streaming import versioned
from topicloom.plans import sql_fragments as q

ARTICLE_FILES = "articles.parquet"
EDIT_FILES = "article_edits.parquet"


def _words(spark: SparkSession, data_dir: str) -> list[str]:
    return sw.stopword_set(tables.stopword_lists(spark, data_dir))


def _finish(q) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def stream_tokenize_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_dir(spark, "stream-tokenize")
    _finish(sj.run_tokenize_articles(spark, data_dir, ARTICLE_FILES, _words(spark, data_dir),
                                     work))
    return spark.read.parquet(f"{work}/table")


def stream_retention_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_dir(spark, "stream-retention")
    _finish(sj.run_retention_daily(spark, data_dir, ARTICLE_FILES, work))
    return versioned.read_current(spark, f"{work}/table").select(
        "day", "total", "kept", "pct_kept")


def stream_term_doc_freq(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_dir(spark, "stream-termfreq")
    _finish(sj.run_term_doc_freq(spark, data_dir, ARTICLE_FILES, _words(spark, data_dir), work))
    return sj.term_doc_freq(spark, work)


def stream_score_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    stages = rp.load_stages(f"{saved_model(spark, data_dir)}/stages")
    work = new_dir(spark, "stream-score")
    _finish(sj.run_score_edits(spark, data_dir, EDIT_FILES, _words(spark, data_dir), stages,
                               work))
    return spark.read.parquet(f"{work}/table")


def stream_topic_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    stages = rp.load_stages(f"{saved_model(spark, data_dir)}/stages")
    work = new_dir(spark, "stream-topic-days")
    _finish(sj.run_topic_counts_daily(spark, data_dir, EDIT_FILES, _words(spark, data_dir),
                                      stages, work))
    return versioned.read_current(spark, f"{work}/table").select(
        "day", "dominant_topic", "n_events")


def stream_apply_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = cp.snapshot_latest(tables.articles(spark, data_dir))
    work = new_dir(spark, "stream-edits")
    _finish(sj.run_apply_edits(spark, data_dir, EDIT_FILES, snap, work))
    return sj.current_articles(spark, work)


def stream_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-feed events that can't be applied for their op, with the reason."""
    work = new_dir(spark, "stream-quarantine")
    _finish(sj.run_feed_quarantine(spark, data_dir, EDIT_FILES, work))
    return spark.read.parquet(f"{work}/table")


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) of the final tables; tests compare.
STREAM_TERM_DOC_FREQ_SQL = f"""WITH {q.CORPUS},
occ AS (SELECT doc_id, unnest(tokens) AS term FROM d)
SELECT term, count(*) AS tf, count(DISTINCT doc_id) AS df FROM occ GROUP BY term"""

STREAM_RETENTION_DAILY_SQL = """WITH r AS (
  SELECT revision_id, any_value(text) AS text, any_value(fetched_at) AS fetched_at
  FROM articles GROUP BY revision_id)
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS total,
       count(*) FILTER (WHERE text IS NOT NULL AND length(text) BETWEEN 100 AND 50000) AS kept,
       100.0 * count(*) FILTER (WHERE text IS NOT NULL AND length(text) BETWEEN 100 AND 50000)
         / count(*) AS pct_kept
FROM r GROUP BY 1"""

STREAM_FEED_QUARANTINE_SQL = """SELECT event_id,
       CASE WHEN op IS NULL THEN 'null_op' ELSE 'unknown_op' END AS reason,
       article_id, op, revision_id, site_id, title, text, lang, event_time, arrived_at
FROM (SELECT DISTINCT ON (event_id) * FROM article_edits)
WHERE op IS NULL OR lower(trim(op)) NOT IN ('upsert', 'delete')"""
