"""Models and tables that later applications use, and runs over stored settings and CSV files."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from table_checks import sf_dir
from topicloom.functions import text as tx
from topicloom.operators import corpus as cp
from topicloom.operators import history
from topicloom.operators import lda
from topicloom.plans import article_topics
from topicloom.plans.topic_run import saved_model
from topicloom.sinks import model_store
from topicloom.sinks import reports as rp
from topicloom.sources import tables
from topicloom.sources import stopwords as sw
from topicloom.streaming import versioned


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


ANOTHER_APPLICATION = """
import sys
from pyspark.sql import SparkSession
from topicloom.operators import lda
from topicloom.plans import article_topics, lifecycle_jobs
lda.fit = None  # any fit fails
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", sys.argv[1]).getOrCreate())
print("scored", lifecycle_jobs.score_new_texts(spark, sys.argv[2]).count(),
      article_topics.article_topics_current(spark, sys.argv[2]).count())
"""


def test_unfinished_model_versions_are_never_read(spark, tmp_path):
    home = str(tmp_path / "home")
    assert model_store.latest(spark, home) is None
    write = lambda folder: spark.range(1).write.parquet(f"{folder}/t")
    first, second = model_store.publish(spark, home, write), model_store.publish(spark, home, write)

    def fail(folder):
        write(folder)
        raise OSError("disk full")

    with pytest.raises(OSError):
        model_store.publish(spark, home, fail)
    assert model_store.published(spark, home) == [first, second] and model_store.latest(spark, home) == second


def test_article_topics_follow_the_feed_in_any_order(spark, tmp_path):
    data = sf_dir("sf0.01")
    stages = rp.load_stages(f"{saved_model(spark, data)}/stages")
    words = sw.stopword_set(tables.stopword_lists(spark, data))
    arts, edits = tables.articles(spark, data), tables.article_edits(spark, data)
    folder = str(tmp_path / "topics")
    article_topics.create(arts, folder, stages, words)
    early, late = edits.randomSplit([0.5, 0.5], seed=9)
    assert article_topics.update(late, folder, stages, words) > 0
    written = article_topics.update(early.unionByName(late), folder, stages, words)
    assert 0 < written < 256
    before = versioned.current_version(spark, f"{folder}/buckets")
    assert article_topics.update(edits, folder, stages, words) == 0
    assert versioned.current_version(spark, f"{folder}/buckets") == before

    got = article_topics.current(spark, folder)
    merged = cp.apply_edits(cp.snapshot_latest(arts), cp.classify_events(edits)).where(tx.text_length_ok("text", 100, 50_000))
    merged = merged.withColumn("tokens", tx.tokens("text", words)).where("size(tokens) >= 15")
    want = lda.scored(stages, merged, ["article_id", "revision_id", "title", "updated_at"])
    assert _rows(got) == _rows(want.select(got.columns))


def test_previous_rows_over_days(spark):
    rows = [("a", f"2024-01-0{d} 0{h}:00:00", 10 * d + h) for d in (1, 2, 5) for h in (1, 2, 3)] + [("b", "2024-01-01 00:00:00", 1), (None, "2024-01-01 00:00:00", 2), (None, "2024-01-03 00:00:00", 3)]
    df = spark.createDataFrame(rows, "k string, at string, id int").withColumn("at", F.to_timestamp("at"))
    got = {(r.k, r.id): r.was for r in history.with_previous(df, "k", "at", "id", F.col("id"), "was").collect()}
    ids = [r[2] for r in rows[:9]]
    assert got == {**{("a", i): p for i, p in zip(ids, [None, *ids])}, ("b", 1): None, (None, 2): None, (None, 3): 2}
