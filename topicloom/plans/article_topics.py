"""A lasting table of every live article's topics, kept up to date with the change feed.

The table knows each article's newest change, so that a feed can arrive in any order and more
than once. An update scores only articles with a newer change, with a saved model, and writes
only the buckets that hold them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.config import BASELINE, RunConfig
from topicloom.functions import text as tx
from topicloom.operators import corpus as cp
from topicloom.operators import lda
from topicloom.operators.tokens import with_tokens
from topicloom.plans.topic_run import model_home, saved_model
from topicloom.sinks import bucketed
from topicloom.sinks import reports as rp
from topicloom.sources import stopwords as sw
from topicloom.sources import tables

_CHANGE = ["article_id", "revision_id", "title", "updated_at", "event_id"]
SCHEMA = ("article_id long, revision_id long, title string, updated_at timestamp, event_id long, listed boolean, "
          "has_terms boolean, dominant_topic int, topic_distribution array<double>")


def _order() -> Column:
    """Which of two changes of an article is newer; at equal times events override fetched revisions."""
    return F.struct("updated_at", F.col("event_id").isNotNull().alias("fed"), "event_id")


def _scored(changes: DataFrame, stages: PipelineModel, stopwords: Sequence[str], cfg: RunConfig) -> DataFrame:
    """Changes with the topics of their texts; texts outside the corpus rules aren't listed."""
    usable = ~F.col("deleted") & tx.text_length_ok("text", cfg.min_text_length, cfg.max_text_length)
    words = tx.tokens("text", stopwords, cfg.min_token_length, cfg.max_token_length)
    none = F.array().cast("array<string>")
    docs = with_tokens(changes, [*_CHANGE, usable.alias("usable")], F.when(usable, words).otherwise(none))
    docs = docs.withColumn("listed", F.col("usable") & (F.size("tokens") >= cfg.min_tokens))
    docs = docs.withColumn("tokens", F.when(F.col("listed"), F.col("tokens")).otherwise(none))
    return lda.scored(stages, docs, [*_CHANGE, "listed"]).select(
        *_CHANGE, "listed", "has_terms", "dominant_topic", "topic_distribution")


def create(articles: DataFrame, folder: str, stages: PipelineModel, stopwords: Sequence[str],
           cfg: RunConfig = BASELINE) -> None:
    """Fill a new table with the current revision of every article."""
    snapshot = cp.snapshot_latest(articles).select(
        "article_id", "revision_id", "title", F.col("revised_at").alias("updated_at"),
        F.lit(None).cast("long").alias("event_id"), "text", F.lit(False).alias("deleted"))
    bucketed.replace(_scored(snapshot, stages, stopwords, cfg), folder, "article_id")


def update(edits: DataFrame, folder: str, stages: PipelineModel, stopwords: Sequence[str],
           cfg: RunConfig = BASELINE) -> int:
    """Apply change-feed events; returns the number of buckets written (0 if nothing is newer)."""
    spark = edits.sparkSession
    events = cp.classify_events(edits).where("reject_reason is null").select(
        "article_id", "revision_id", "title", F.col("event_time").alias("updated_at"), "event_id", "text",
        (F.col("op_norm") == "delete").alias("deleted"))
    newest = events.groupBy("article_id").agg(F.max_by(F.struct(*events.columns[1:]), _order()).alias("c"), F.max(_order()).alias("at"))
    known = bucketed.read(spark, folder, SCHEMA).select("article_id", _order().alias("known"))
    newer = (newest.join(known, "article_id", "left").where("known is null or at > known")
             .select("article_id", "c.*").persist())
    touched = [r[0] for r in newer.select(bucketed.bucket_of("article_id")).distinct().collect()]
    if touched:
        scored = _scored(newer, stages, stopwords, cfg)
        stay = bucketed.read(spark, folder, SCHEMA, touched).join(newer.select("article_id"), "article_id", "left_anti")
        bucketed.replace(stay.unionByName(scored), folder, "article_id", touched)
    newer.unpersist()
    return len(touched)


def current(spark: SparkSession, folder: str) -> DataFrame:
    """The live articles that keep the corpus rules, with their topics."""
    return bucketed.read(spark, folder, SCHEMA).where("listed").select(
        "article_id", "revision_id", "title", "updated_at", "has_terms", "dominant_topic", "topic_distribution")


def article_topics_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics of every live article after the change feed, by the saved model.

    The table stays beside the models: a later call, also of another application, applies the
    feed to it and writes only what is new.
    """
    model = saved_model(spark, data_dir)
    folder = f"{model_home(spark, data_dir, 'article-topics')}/{model.rsplit('/', 1)[1]}"
    stages = rp.load_stages(f"{model}/stages")
    words = sw.stopword_set(tables.stopword_lists(spark, data_dir))
    if not bucketed.exists(spark, folder):
        create(tables.articles(spark, data_dir), folder, stages, words)
    update(tables.article_edits(spark, data_dir), folder, stages, words)
    return current(spark, folder)
