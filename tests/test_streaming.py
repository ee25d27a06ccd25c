"""Streaming jobs: files landing in several steps, stop and resume, equal to batch jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from table_checks import sf_dir
from topicloom.operators import corpus as cp
from topicloom.plans import feature_jobs
from topicloom.sources import stopwords as sw
from topicloom.sources import tables
from topicloom.streaming import jobs as sj
from topicloom.streaming import versioned


def _land(df, folder: str, parts: int, start: int) -> None:
    """Write ``df`` as ``parts`` Parquet files into ``folder`` (names from ``start``)."""
    pieces = df.randomSplit([1.0] * parts, seed=3)
    for i, p in enumerate(pieces):
        tmp = tempfile.mkdtemp()
        p.coalesce(1).write.mode("overwrite").parquet(tmp)
        f = [x for x in os.listdir(tmp) if x.endswith(".parquet")][0]
        os.rename(os.path.join(tmp, f), os.path.join(folder, f"part-{start + i:04d}.parquet"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_tokenize_stream_resumes_without_loss_or_doubles(spark):
    data = sf_dir("sf0.01")
    arts = tables.articles(spark, data)
    words = sw.stopword_set(tables.stopword_lists(spark, data))
    src, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    first, rest = arts.randomSplit([0.4, 0.6], seed=11)
    _land(first, src, 2, 0)
    sj.run_tokenize_articles(spark, src, "*.parquet", words, work).awaitTermination()
    # repeated rows of the first files arrive again later
    _land(rest.unionByName(first.limit(20)), src, 3, 10)
    sj.run_tokenize_articles(spark, src, "*.parquet", words, work).awaitTermination()
    sj.run_tokenize_articles(spark, src, "*.parquet", words, work).awaitTermination()
    got = spark.read.parquet(f"{work}/table")
    assert _rows(got) == _rows(feature_jobs.corpus_prepare(spark, data))


def test_apply_edits_stream_matches_batch_merge(spark):
    data = sf_dir("sf0.01")
    edits = tables.article_edits(spark, data)
    snap = cp.snapshot_latest(tables.articles(spark, data))
    src, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    late, early = edits.randomSplit([0.5, 0.5], seed=5)
    _land(early, src, 2, 0)
    sj.run_apply_edits(spark, src, "*.parquet", snap, work).awaitTermination()
    _land(late.unionByName(early.limit(10)), src, 2, 10)
    sj.run_apply_edits(spark, src, "*.parquet", snap, work).awaitTermination()
    got = sj.current_articles(spark, work)
    want = cp.apply_edits(snap, cp.classify_events(edits))
    assert _rows(got) == _rows(want)


def test_term_doc_freq_stream_matches_batch(spark):
    data = sf_dir("sf0.01")
    arts = tables.articles(spark, data)
    words = sw.stopword_set(tables.stopword_lists(spark, data))
    src, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    a, b = arts.randomSplit([0.5, 0.5], seed=2)
    _land(a, src, 1, 0)
    sj.run_term_doc_freq(spark, src, "*.parquet", words, work).awaitTermination()
    _land(b.unionByName(a.limit(15)), src, 2, 10)
    sj.run_term_doc_freq(spark, src, "*.parquet", words, work).awaitTermination()
    got = sj.term_doc_freq(spark, work)
    corpus = feature_jobs._corpus(spark, data)
    from topicloom.operators.features import term_stats
    assert _rows(got) == _rows(term_stats(corpus).select("term", "tf", "df"))


def test_retention_daily_counts_each_revision_once(spark):
    data = sf_dir("sf0.01")
    arts = tables.articles(spark, data)
    src, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    _land(arts, src, 2, 0)
    sj.run_retention_daily(spark, src, "*.parquet", work).awaitTermination()
    _land(arts.limit(50), src, 1, 10)
    sj.run_retention_daily(spark, src, "*.parquet", work).awaitTermination()
    got = versioned.read_current(spark, f"{work}/table")
    distinct = arts.select("revision_id").distinct().count()
    assert got.agg(F.sum("total")).first()[0] == distinct


def test_quarantine_keeps_rejects_of_all_batches_once(spark, tmp_path):
    from topicloom.plans.stream_jobs import STREAM_FEED_QUARANTINE_SQL
    from table_checks import assert_same_rows, duck

    data = sf_dir("odd")
    edits = tables.article_edits(spark, data)
    src, work = str(tmp_path / "in"), str(tmp_path / "work")
    os.mkdir(src)
    first, rest = edits.randomSplit([0.5, 0.5], seed=4)
    _land(first, src, 2, 0)
    sj.run_feed_quarantine(spark, src, "*.parquet", work).awaitTermination()
    _land(rest.unionByName(first), src, 2, 10)  # all of the first events are delivered again
    sj.run_feed_quarantine(spark, src, "*.parquet", work).awaitTermination()
    assert_same_rows(spark.read.parquet(f"{work}/table"), duck(data), STREAM_FEED_QUARANTINE_SQL)


def test_rejects_of_the_merge_stay_over_batches(spark, tmp_path):
    data = sf_dir("odd")
    edits = tables.article_edits(spark, data)
    src, work = str(tmp_path / "in"), str(tmp_path / "work")
    os.mkdir(src)
    snap = cp.snapshot_latest(tables.articles(spark, data))
    for start, part in enumerate(edits.randomSplit([0.5, 0.5], seed=4)):
        _land(part, src, 1, start)
        sj.run_apply_edits(spark, src, "*.parquet", snap, work).awaitTermination()
    rejected = cp.classify_events(edits).where("reject_reason is not null")
    assert _rows(sj.quarantined_events(spark, work).select("event_id")) == _rows(rejected.select("event_id"))


def test_log_merges_changes_and_compacts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "COMPACT_EVERY", 3)
    folder = str(tmp_path / "log")
    assert versioned.read_log(spark, folder, sj.summed_terms) is None
    for version in [1, 2, 2, 3, 4]:  # a repeated batch adds nothing
        delta = spark.createDataFrame([("all", 2, 1), (f"t{version}", 1, 1)], "term string, tf long, df long")
        versioned.append_log(delta, folder, version, sj.summed_terms)
    assert _rows(versioned.read_log(spark, folder, sj.summed_terms)) == [("all", 8, 4), *((f"t{v}", 1, 1) for v in (1, 2, 3, 4))]
    assert list(versioned.finished_versions(spark, f"{folder}/merged")) == [3]
    assert all(spark.read.parquet(p).count() == 2 for p in versioned.finished_versions(spark, f"{folder}/changes").values())
