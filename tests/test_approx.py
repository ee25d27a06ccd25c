"""Approximate jobs against exact brute-force answers, within their stated error."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_checks import sf_dir
from topicloom.operators import reports
from topicloom.operators.features import term_stats
from topicloom.plans import feature_jobs, text_jobs

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_terms_within_five_percent(spark, scale):
    d = feature_jobs._corpus(spark, sf_dir(scale), keep=["site_id"])
    exact = d.select(F.explode("tokens")).distinct().count()
    est = feature_jobs.approx_distinct_terms(spark, sf_dir(scale)).first()[0]
    assert abs(est - exact) <= 0.05 * exact
    by_site = {r.site_id: r.n for r in d.select("site_id", F.explode("tokens").alias("t"))
               .distinct().groupBy("site_id").agg(F.count("t").alias("n")).collect()}
    got = {r.site_id: r.distinct_terms
           for r in feature_jobs.approx_distinct_terms_by_site(spark, sf_dir(scale)).collect()}
    assert set(got) == set(by_site)
    assert all(abs(got[s] - by_site[s]) <= 0.05 * by_site[s] for s in by_site)


@pytest.mark.parametrize("scale", SCALES)
def test_length_quantiles_rank_error(spark, scale):
    arts = spark.read.parquet(f"{sf_dir(scale)}/articles.parquet")
    lens = sorted(r[1] for r in arts.where("text IS NOT NULL").select(
        "revision_id", F.length("text")).distinct().collect())
    n = len(lens)
    for r in text_jobs.approx_text_length_quantiles(spark, sf_dir(scale)).collect():
        below = sum(1 for x in lens if x < r.n_chars)
        at_or_below = sum(1 for x in lens if x <= r.n_chars)
        assert r.n_chars in lens
        assert below <= r.q * n + 0.01 * n and at_or_below >= r.q * n - 0.01 * n


@pytest.mark.parametrize("scale", SCALES)
def test_top_doc_freq_bounds(spark, scale):
    d = feature_jobs._corpus(spark, sf_dir(scale))
    n = d.count()
    exact = {r.term: r.df for r in term_stats(d).collect()}
    ranked = sorted(exact.values(), reverse=True)
    f100 = ranked[min(99, len(ranked) - 1)]
    got = {r.term: r.df_estimate for r in feature_jobs.approx_top_doc_freq(spark, sf_dir(scale))
           .collect()}
    assert len(got) <= 100
    assert all(abs(got[t] - exact[t]) <= 0.005 * n for t in got)
    assert all(t in got for t, df in exact.items() if df > f100 + 0.01 * n)
    assert all(exact[t] >= f100 - 0.01 * n for t in got)


def test_top_doc_freq_of_documents_with_many_distinct_terms(spark):
    own = F.transform(F.sequence(F.lit(1), F.lit(4000)), lambda i: F.concat_ws("-", "id", i))
    # The shared terms come last in each partition, after many others.
    shared = F.filter(F.transform(F.sequence(F.lit(1), F.lit(9)), lambda i: F.when(
        F.col("id") % 125 >= 125 - 3 * i, F.concat(F.lit("t"), i))), lambda t: t.isNotNull())
    corpus = spark.range(0, 1000, 1, 8).select(F.concat(own, shared).alias("tokens"))
    got = {r.term: r.df_estimate for r in reports.approx_top_df(corpus, 9).collect()}
    assert set(got) == {f"t{i}" for i in range(1, 10)}
    assert all(abs(got[f"t{i}"] - 24 * i) <= 0.005 * 1000 for i in range(1, 10))
