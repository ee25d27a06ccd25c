"""Tables stored as folders of part files, and tables that grow within a session."""

from __future__ import annotations

import shutil

from table_checks import sf_dir
from topicloom.plans import feature_jobs, stream_jobs
from topicloom.plans.topic_run import release_cached


def test_streams_and_statistics_follow_a_folder_table(spark, tmp_path):
    source = sf_dir("sf0.001")
    for name in ("article_edits", "sites", "stopword_lists", "run_configs"):
        shutil.copy(f"{source}/{name}.parquet", tmp_path / f"{name}.parquet")
    articles = spark.read.parquet(f"{source}/articles.parquet")
    table = str(tmp_path / "articles.parquet")
    articles.where("revision_id % 2 = 0").repartition(3).write.parquet(table)
    half = feature_jobs.corpus_stats(spark, str(tmp_path)).collect()
    articles.where("revision_id % 2 = 1").repartition(3).write.mode("append").parquet(table)

    whole = feature_jobs.corpus_stats(spark, str(tmp_path)).collect()
    assert whole != half
    assert whole == feature_jobs.corpus_stats(spark, source).collect()
    rows = lambda folder: sorted(map(tuple, stream_jobs.stream_retention_daily(spark, folder).collect()))
    assert rows(str(tmp_path)) == rows(source)
    release_cached(spark)
