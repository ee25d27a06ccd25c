"""Input-quality and coverage reports around a topic run.

These answer questions a data team asks before trusting a refresh: how
stale the crawl is per site, how clean the change feed is, and whether the
topics line up with the editorial categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicloom.operators import corpus as cp
from topicloom.plans.analysis_jobs import baseline_scores
from topicloom.sources import tables

# A revision fetched more than this many days after it was made counts as late.
LATE_FETCH_DAYS = 30
# A feed event arriving more than this many days after it happened counts as late.
LATE_EVENT_DAYS = 1

_US_PER_DAY = 86_400_000_000


def _days_between(later: str, earlier: str):
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(
        float(_US_PER_DAY))


def fetch_lag_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: distinct revisions, how many were fetched late, mean and max lag in days."""
    arts = tables.articles(spark, data_dir)
    revs = cp.distinct_revisions(arts.select(
        "revision_id", "site_id", _days_between("fetched_at", "revised_at").alias("lag")))
    return revs.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_revisions"),
        F.count_if(F.col("lag") > LATE_FETCH_DAYS).alias("n_late"),
        F.avg("lag").alias("avg_lag_days"),
        F.max("lag").alias("max_lag_days"))


def feed_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event class (upsert, delete, unknown op, null op): deliveries, events, late events."""
    edits = tables.article_edits(spark, data_dir)
    op = cp.normalized_op("op")
    cls = (F.when(F.col("op").isNull(), F.lit("null op"))
           .when(op.isin("upsert", "delete"), op).otherwise(F.lit("unknown op")))
    rows = edits.select("event_id", cls.alias("event_class"),
                        (_days_between("arrived_at", "event_time") > LATE_EVENT_DAYS)
                        .alias("late"))
    per_event = rows.groupBy("event_class", "event_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.max("late").alias("late"))
    return per_event.groupBy("event_class").agg(
        F.sum("deliveries").cast("long").alias("n_deliveries"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_if("late").alias("n_late_events"))


def topic_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per editorial category, documents per dominant topic and their share (null kept)."""
    s = baseline_scores(spark, data_dir, ["category"])
    per = s.groupBy("category", "dominant_topic").agg(F.count(F.lit(1)).alias("n_docs"))
    total = F.sum("n_docs").over(Window.partitionBy("category"))
    return per.select("category", "dominant_topic", "n_docs",
                      (F.col("n_docs") / total).alias("share"))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) stating what each job returns; tests compare.
FETCH_LAG_BY_SITE_SQL = f"""WITH r AS (
  SELECT DISTINCT revision_id, site_id,
         (epoch_us(fetched_at) - epoch_us(revised_at)) / {float(_US_PER_DAY)} AS lag
  FROM articles)
SELECT site_id, count(*) AS n_revisions, count(*) FILTER (WHERE lag > {LATE_FETCH_DAYS}) AS n_late,
       avg(lag) AS avg_lag_days, max(lag) AS max_lag_days
FROM r GROUP BY site_id"""

FEED_EVENT_SUMMARY_SQL = f"""WITH rows AS (
  SELECT event_id,
         CASE WHEN op IS NULL THEN 'null op'
              WHEN lower(trim(op)) IN ('upsert', 'delete') THEN lower(trim(op))
              ELSE 'unknown op' END AS event_class,
         (epoch_us(arrived_at) - epoch_us(event_time)) / {float(_US_PER_DAY)}
           > {LATE_EVENT_DAYS} AS late
  FROM article_edits),
e AS (SELECT event_class, event_id, count(*) AS deliveries, bool_or(late) AS late
      FROM rows GROUP BY event_class, event_id)
SELECT event_class, CAST(sum(deliveries) AS BIGINT) AS n_deliveries, count(*) AS n_events,
       count(*) FILTER (WHERE late) AS n_late_events
FROM e GROUP BY event_class"""
