"""Plan shape: native expressions only, filters and columns pushed to the scan."""

from __future__ import annotations

from table_checks import sf_dir
from topicloom.plans import feature_jobs, text_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_text_and_feature_jobs(spark):
    for job in (text_jobs.tokenize, text_jobs.filter_min_tokens, feature_jobs.term_counts,
                feature_jobs.doc_keywords):
        plan = _plan(job(spark, sf_dir("sf0.01")))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_length_filter_and_pruning_reach_the_scan(spark):
    df = text_jobs.filter_text_length(spark, sf_dir("sf0.01"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(text)]" in plan
    assert "ReadSchema: struct<revision_id:bigint,text:string>" in plan


def test_spread_only_touches_under_partitioned_input(spark):
    from topicloom.session import spread
    wide = spark.range(0, 1000, numPartitions=16)
    assert spread(wide) is wide
    narrow = spark.range(0, 1000, numPartitions=1)
    assert spread(narrow).rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
