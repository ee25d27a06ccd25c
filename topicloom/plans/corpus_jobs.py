"""Corpus maintenance jobs: current-article snapshot, change feed merge, run settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom import config
from topicloom.operators import corpus as cp
from topicloom.operators import history
from topicloom.session import new_dir
from topicloom.sources import tables


def corpus_snapshot_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current revision of every article, written as a table keyed by article_id."""
    snap = cp.snapshot_latest(tables.articles(spark, data_dir))
    path = new_dir(spark, "snapshot")
    # sorted by key inside each file: row-group statistics then skip on article_id lookups
    snap.sortWithinPartitions("article_id").write.parquet(path)
    return spark.read.parquet(path)


def corpus_apply_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot merged with the change feed; invalid events are quarantined.

    The merge is a pure function of (snapshot, distinct events), so applying
    the same feed twice gives the same table.
    """
    snap = cp.snapshot_latest(tables.articles(spark, data_dir))
    events = cp.classify_events(tables.article_edits(spark, data_dir))
    out = new_dir(spark, "merged")
    events.where(F.col("reject_reason").isNotNull()).drop("op_norm").write.parquet(
        f"{out}/quarantine")
    merged = cp.apply_edits(snap, events)
    merged.sortWithinPartitions("article_id").write.parquet(f"{out}/corpus")
    return spark.read.parquet(f"{out}/corpus")


def article_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each article with the time that it was current, written as a table.

    The corpus of a past time T is the rows with valid_from <= T and valid_to null or > T.
    """
    own = ["revision_id", "site_id", "title", "text", "lang"]
    revisions = tables.articles(spark, data_dir).select(
        "article_id", F.col("revised_at").alias("valid_from"), F.struct(F.lit(0).alias("fed"), F.col("revision_id").alias("id")).alias("change"),
        F.lit(False).alias("deleted"), *own, F.struct("category").alias("filed")).distinct()
    events = cp.classify_events(tables.article_edits(spark, data_dir)).where("reject_reason is null").select(
        "article_id", F.col("event_time").alias("valid_from"), F.struct(F.lit(1).alias("fed"), F.col("event_id").alias("id")).alias("change"),
        (F.col("op_norm") == "delete").alias("deleted"), *own, F.lit(None).cast("struct<category:string>").alias("filed"))
    changes = revisions.unionByName(events)

    # The order of changes is worked out without the texts.
    times = changes.select("article_id", "valid_from", "change", "filed")
    times = history.with_previous(times, "article_id", "valid_from", "change", F.col("valid_from"), "valid_to", ahead=True)
    times = history.with_previous(times, "article_id", "valid_from", "change", F.col("filed"), "filed_before")
    lasting = times.where("valid_to is null or valid_to > valid_from").select(
        "change", "valid_to", F.coalesce("filed", "filed_before")["category"].alias("category"))
    versions = changes.where("not deleted").drop("filed").join(lasting, "change").select(
        "article_id", "valid_from", "valid_to", *own, "category")
    path = new_dir(spark, "versions")
    versions.write.parquet(path)
    return spark.read.parquet(path)


def run_config_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored run setting with ``valid`` and the first failed rule as ``reason``."""
    rc = tables.run_configs(spark, data_dir)
    reason = config.rejection_reason()
    return rc.select("run_id", reason.alias("reason")).select(
        "run_id", F.col("reason").isNull().alias("valid"), "reason")


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) stating what each job returns; tests compare.

CORPUS_SNAPSHOT_LATEST_SQL = """SELECT article_id, revision_id, site_id, title, text, lang,
       category, revised_at
FROM (SELECT DISTINCT * FROM articles)
QUALIFY row_number() OVER (PARTITION BY article_id
                           ORDER BY revised_at DESC, revision_id DESC) = 1"""

CORPUS_APPLY_EDITS_SQL = f"""WITH snap AS ({CORPUS_SNAPSHOT_LATEST_SQL}),
ev AS (SELECT DISTINCT ON (event_id) *, lower(trim(op)) AS op_norm FROM article_edits),
cand AS (
  SELECT article_id, revised_at AS t, 0 AS src, NULL::BIGINT AS event_id, 'keep' AS op_norm,
         revision_id, site_id, title, text, lang, category FROM snap
  UNION ALL
  SELECT article_id, event_time, 1, event_id, op_norm, revision_id, site_id, title, text,
         lang, NULL FROM ev WHERE op_norm IN ('upsert', 'delete')),
w AS (SELECT * FROM cand
      QUALIFY row_number() OVER (PARTITION BY article_id
                                 ORDER BY t DESC, src DESC, event_id DESC NULLS LAST) = 1)
SELECT w.article_id, w.revision_id, w.site_id, w.title, w.text, w.lang,
       s.category, w.t AS updated_at
FROM w LEFT JOIN snap s ON w.article_id = s.article_id
WHERE w.op_norm <> 'delete'"""

RUN_CONFIG_CHECK_SQL = """SELECT run_id, reason IS NULL AS valid, reason FROM (
  SELECT run_id, CASE
    WHEN NOT coalesce(num_topics >= 2, false) THEN 'num_topics'
    WHEN NOT coalesce(max_iterations >= 1, false) THEN 'max_iterations'
    WHEN NOT coalesce(terms_per_topic >= 1, false) THEN 'terms_per_topic'
    WHEN NOT coalesce(min_text_length <= max_text_length, false) THEN 'text_length'
    WHEN NOT coalesce(min_df >= 1, false) THEN 'min_df'
    WHEN NOT coalesce(max_df IS NULL OR (max_df > 0 AND max_df <= 1), false) THEN 'max_df'
    WHEN NOT coalesce(subsampling_rate > 0 AND subsampling_rate <= 1, false)
      THEN 'subsampling_rate'
    WHEN NOT coalesce(vocab_size IS NULL OR vocab_size >= 1, false) THEN 'vocab_size'
    WHEN NOT coalesce(min_tokens >= 0, false) THEN 'min_tokens'
  END AS reason FROM run_configs)"""

ARTICLE_VERSION_HISTORY_SQL = """WITH changes AS (
  SELECT article_id, revised_at AS t, 0 AS fed, revision_id AS id, false AS deleted, revision_id, site_id, title, text, lang,
         {'c': category} AS filed
  FROM (SELECT DISTINCT ON (revision_id) * FROM articles)
  UNION ALL
  SELECT article_id, event_time, 1, event_id, lower(trim(op)) = 'delete', revision_id, site_id, title, text, lang, NULL
  FROM (SELECT DISTINCT ON (event_id) * FROM article_edits) WHERE lower(trim(op)) IN ('upsert', 'delete')),
timed AS (
  SELECT *, lead(t) OVER (PARTITION BY article_id ORDER BY t, fed, id) AS valid_to,
         last_value(filed IGNORE NULLS) OVER (PARTITION BY article_id ORDER BY t, fed, id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_filed
  FROM changes)
SELECT article_id, t AS valid_from, valid_to, revision_id, site_id, title, text, lang, last_filed.c AS category
FROM timed WHERE NOT deleted AND (valid_to IS NULL OR valid_to > t)"""
