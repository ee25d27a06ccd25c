"""Streaming jobs over the article fetches and the change feed.

Each ``run_*`` function starts one streaming query over files landing in
``source_dir`` (matched by ``pattern``), with its checkpoint and output
under ``work_dir``. ``trigger_once=True`` processes what is there and stops
(the same query resumes later from the checkpoint); otherwise it keeps
running on a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from topicloom.config import BASELINE, RunConfig
from topicloom.functions import text as tx
from topicloom.operators import corpus as cp
from topicloom.operators import features as ft
from topicloom.operators import lda
from topicloom.operators.tokens import with_tokens
from topicloom.session import is_folder
from topicloom.sources.tables import ARTICLES_SCHEMA, EDITS_SCHEMA
from topicloom.streaming import versioned


def file_stream(spark: SparkSession, source_dir: str, pattern: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``source_dir`` whose name matches ``pattern``; fixed schema.

    If ``pattern`` names a folder there, the table is that folder and all its part files
    are read.
    """
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    if "*" not in pattern and is_folder(spark, f"{source_dir}/{pattern}"):
        return r.parquet(f"{source_dir}/{pattern}")
    return r.option("pathGlobFilter", pattern).parquet(source_dir)


def _start(writer, checkpoint: str, trigger_once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else \
        writer.trigger(processingTime="30 seconds")
    return writer.start()


def utc_day(ts: str, spark: SparkSession):
    tz = spark.conf.get("spark.sql.session.timeZone")
    return F.to_date(F.to_utc_timestamp(F.col(ts), tz))


def tokenized_articles(arts: DataFrame, stopwords: Sequence[str],
                       cfg: RunConfig = BASELINE) -> DataFrame:
    """Streaming corpus: length filter, one row per revision across batches, tokens.

    The filter runs before deduplication (copies are identical), so the
    dedup state only holds revisions that pass it.
    """
    kept = cp.length_filter(arts.select("revision_id", "text"),
                            cfg.min_text_length, cfg.max_text_length)
    docs = kept.dropDuplicates(["revision_id"])
    toks = tx.tokens("text", stopwords, cfg.min_token_length, cfg.max_token_length)
    return (with_tokens(docs, [F.col("revision_id").alias("doc_id")], toks)
            .withColumn("n_tokens", F.size("tokens"))
            .where(F.col("n_tokens") >= cfg.min_tokens))


def run_tokenize_articles(spark: SparkSession, source_dir: str, pattern: str,
                          stopwords: Sequence[str], work_dir: str,
                          trigger_once: bool = True) -> StreamingQuery:
    """Append kept, tokenized revisions to ``work_dir/table`` (exactly once)."""
    arts = file_stream(spark, source_dir, pattern, ARTICLES_SCHEMA)
    out = tokenized_articles(arts, stopwords).select(
        "doc_id", F.col("n_tokens").cast("int"), F.array_join("tokens", " ").alias("tokens"))
    w = out.writeStream.format("parquet").option("path", f"{work_dir}/table")
    return _start(w.outputMode("append"), f"{work_dir}/checkpoint", trigger_once)


def run_retention_daily(spark: SparkSession, source_dir: str, pattern: str, work_dir: str,
                        cfg: RunConfig = BASELINE, trigger_once: bool = True) -> StreamingQuery:
    """Per UTC fetch day: distinct revisions and those passing the length filter."""
    arts = file_stream(spark, source_dir, pattern, ARTICLES_SCHEMA)
    docs = arts.select("revision_id", "text", "fetched_at").dropDuplicates(["revision_id"])
    ok = tx.text_length_ok("text", cfg.min_text_length, cfg.max_text_length)
    agg = docs.groupBy(utc_day("fetched_at", spark).alias("day")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(ok).alias("kept"))
    table = f"{work_dir}/table"

    def publish(batch: DataFrame, epoch: int) -> None:
        versioned.write_version(
            batch.withColumn("pct_kept", cp.pct(F.col("kept"), F.col("total"))), table,
            epoch + 1)

    w = agg.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(w, f"{work_dir}/checkpoint", trigger_once)


def summed_terms(counts: DataFrame) -> DataFrame:
    return counts.groupBy("term").agg(F.sum("tf").cast("long").alias("tf"), F.sum("df").cast("long").alias("df"))


def run_term_doc_freq(spark: SparkSession, source_dir: str, pattern: str,
                      stopwords: Sequence[str], work_dir: str,
                      trigger_once: bool = True) -> StreamingQuery:
    """Running (term, tf, df) over distinct kept revisions, read with ``term_doc_freq``."""
    docs = tokenized_articles(file_stream(spark, source_dir, pattern, ARTICLES_SCHEMA), stopwords)

    def update(batch: DataFrame, epoch: int) -> None:
        versioned.append_log(ft.term_stats(batch), f"{work_dir}/table", epoch + 1, summed_terms)

    return _start(docs.writeStream.foreachBatch(update), f"{work_dir}/checkpoint", trigger_once)


def term_doc_freq(spark: SparkSession, work_dir: str) -> DataFrame:
    """The current counts of ``run_term_doc_freq``."""
    found = versioned.read_log(spark, f"{work_dir}/table", summed_terms)
    return spark.createDataFrame([], "term string, tf long, df long") if found is None else found.select("term", "tf", "df")


def upsert_events(edits: DataFrame, stopwords: Sequence[str]) -> DataFrame:
    """Distinct upsert events with text, tokenized (streaming dedup on event_id)."""
    ev = edits.dropDuplicates(["event_id"]).withColumn("op_norm", cp.normalized_op("op"))
    ups = ev.where((F.col("op_norm") == "upsert") & F.col("text").isNotNull())
    return ups.select("event_id", "article_id", "event_time",
                      tx.tokens("text", stopwords).alias("tokens"))


def run_score_edits(spark: SparkSession, source_dir: str, pattern: str,
                    stopwords: Sequence[str], stages: PipelineModel, work_dir: str,
                    trigger_once: bool = True) -> StreamingQuery:
    """Append topic scores of new upsert texts to ``work_dir/table`` (exactly once)."""
    edits = file_stream(spark, source_dir, pattern, EDITS_SCHEMA)
    s = lda.scored(stages, upsert_events(edits, stopwords), ["event_id", "article_id"])
    out = s.select("event_id", "article_id", "has_terms", "dominant_topic",
                   "topic_distribution")
    w = out.writeStream.format("parquet").option("path", f"{work_dir}/table")
    return _start(w.outputMode("append"), f"{work_dir}/checkpoint", trigger_once)


def run_topic_counts_daily(spark: SparkSession, source_dir: str, pattern: str,
                           stopwords: Sequence[str], stages: PipelineModel, work_dir: str,
                           trigger_once: bool = True) -> StreamingQuery:
    """Per UTC event day and dominant topic, feed texts with vocabulary terms."""
    edits = file_stream(spark, source_dir, pattern, EDITS_SCHEMA)
    s = lda.scored(stages, upsert_events(edits, stopwords),
                   ["event_id", "article_id", "event_time"]).where("has_terms")
    agg = s.groupBy(utc_day("event_time", spark).alias("day"), "dominant_topic").agg(
        F.count(F.lit(1)).alias("n_events"))
    table = f"{work_dir}/table"

    def publish(batch: DataFrame, epoch: int) -> None:
        versioned.write_version(batch, table, epoch + 1)

    w = agg.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(w, f"{work_dir}/checkpoint", trigger_once)


def snapshot_changes(snapshot: DataFrame) -> DataFrame:
    """The articles of a snapshot, as changes that any event of the same time overrides."""
    return snapshot.select(*[c for c in cp.SNAPSHOT_COLUMNS if c != "revised_at"],
                           F.col("revised_at").alias("updated_at"), F.lit(0).alias("win_src"),
                           F.lit(None).cast("long").alias("win_event_id"), F.lit(False).alias("deleted"))


def event_changes(events: DataFrame) -> DataFrame:
    """The usable ones of classified events, as changes."""
    return events.where(F.col("reject_reason").isNull()).select(
        "article_id", "revision_id", "site_id", "title", "text", "lang",
        F.lit(None).cast("string").alias("category"), F.col("event_time").alias("updated_at"),
        F.lit(1).alias("win_src"), F.col("event_id").alias("win_event_id"),
        (F.col("op_norm") == "delete").alias("deleted"))


def newest_changes(changes: DataFrame) -> DataFrame:
    """The newest change of each article; deletes stay, so that late, older events can't undo them.

    Only snapshots know an article's category, so it is kept whatever change wins.
    """
    own = [c for c in changes.columns if c not in ("article_id", "category")]
    return changes.groupBy("article_id").agg(
        F.max_by(F.struct(*own), F.struct("updated_at", "win_src", "win_event_id")).alias("w"),
        F.max("category").alias("category")).select("article_id", "w.*", "category").select(*changes.columns)


def run_apply_edits(spark: SparkSession, source_dir: str, pattern: str, snapshot: DataFrame,
                    work_dir: str, trigger_once: bool = True) -> StreamingQuery:
    """Merge every event so far into a snapshot; read with ``current_articles``.

    A batch writes its own changes only. Events without a usable op go to a quarantine, read
    with ``quarantined_events``.
    """
    edits = file_stream(spark, source_dir, pattern, EDITS_SCHEMA)
    versioned.write_version(snapshot_changes(snapshot), f"{work_dir}/table/merged", 0)

    def update(batch: DataFrame, epoch: int) -> None:
        events = cp.classify_events(batch).persist()
        versioned.write_version(events.where("reject_reason is not null").drop("op_norm"), f"{work_dir}/quarantine", epoch)
        versioned.append_log(newest_changes(event_changes(events)), f"{work_dir}/table", epoch + 1, newest_changes)
        events.unpersist()

    return _start(edits.writeStream.foreachBatch(update), f"{work_dir}/checkpoint", trigger_once)


def current_articles(spark: SparkSession, work_dir: str) -> DataFrame:
    """The live articles of ``run_apply_edits``."""
    return versioned.read_log(spark, f"{work_dir}/table", newest_changes).where("not deleted").select(*cp.MERGED_COLUMNS)


def quarantined_events(spark: SparkSession, work_dir: str) -> DataFrame:
    """All events that ``run_apply_edits`` rejected so far, each once, with ``reject_reason``."""
    found = versioned.read_all(spark, f"{work_dir}/quarantine")
    if found is None:
        return cp.classify_events(spark.createDataFrame([], EDITS_SCHEMA)).drop("op_norm")
    return found.dropDuplicates(["event_id"])


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_feed_quarantine(spark: SparkSession, source_dir: str, pattern: str, work_dir: str,
                        trigger_once: bool = True) -> StreamingQuery:
    """Append rejected change-feed events, as delivered, to ``work_dir/table`` with their reason.

    An event counts once, however often and late it is delivered. What is remembered for that
    are the ids of rejected events, kept on the executors' disks rather than in their memory.
    """
    edits = file_stream(spark, source_dir, pattern, EDITS_SCHEMA)
    bad = (edits.withColumn("reason", cp.reject_reason("op")).where("reason is not null")
           .dropDuplicates(["event_id"]).select(*QUARANTINE_COLUMNS))
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        w = bad.writeStream.format("parquet").option("path", f"{work_dir}/table").outputMode("append")
        return _start(w, f"{work_dir}/checkpoint", trigger_once)
    finally:
        spark.conf.set(_STATE_STORE, before)


QUARANTINE_COLUMNS = ["event_id", "reason", *[f.name for f in EDITS_SCHEMA if f.name != "event_id"]]
