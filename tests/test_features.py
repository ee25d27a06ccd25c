"""Vocabulary, counts, IDF and TF-IDF on a small hand-built corpus."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from topicloom.operators import features as ft


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(0, "b a a z"), (1, "b c z"), (2, "d c z"), (3, "q z")]
    df = spark.createDataFrame(rows, "doc_id int, t string")
    return df.select("doc_id", F.split("t", " ").alias("tokens"))


def test_vocabulary_order_and_idf(corpus):
    feats = ft.fit_features(corpus, min_df=1, cap=100)
    v = [(r.term_id, r.term, r.tf, r.df, round(r.idf, 6))
         for r in feats.vocab.orderBy("term_id").collect()]
    assert v == [(0, "z", 4, 4, 0.0), (1, "a", 2, 1, 0.916291), (2, "b", 2, 2, 0.510826),
                 (3, "c", 2, 2, 0.510826), (4, "d", 1, 1, 0.916291), (5, "q", 1, 1, 0.916291)]
    assert feats.terms == ["z", "a", "b", "c", "d", "q"]


def test_tfidf_long_form_and_vectors_agree(corpus):
    feats = ft.fit_features(corpus, min_df=1, cap=100)
    counts = ft.term_counts(corpus, feats.vocab, feats.size)
    weights = ft.tfidf(counts, feats.vocab, feats.size).collect()
    w = {(r.doc_id, r.term_id): r.tfidf for r in weights}
    assert math.isclose(w[(0, 1)], 2 * math.log(5 / 2))
    assert w[(0, 0)] == 0.0
    vec = feats.stages().transform(corpus).select("doc_id", "features").collect()
    for r in vec:
        for i, x in zip(r.features.indices, r.features.values):
            assert math.isclose(w[(r.doc_id, int(i))], x, abs_tol=1e-12)
    mass = sum(w.values())
    assert math.isclose(ft.weight_mass(feats.vocab), mass, rel_tol=1e-12)


def test_max_df_and_min_df(corpus):
    f1 = ft.fit_features(corpus, min_df=1, cap=100, max_df=0.5, n_docs=4)
    assert "z" not in f1.terms and len(f1.terms) == 5
    f2 = ft.fit_features(corpus, min_df=2, cap=100)
    assert f2.terms == ["z", "b", "c"]
    counts = ft.term_counts(corpus, f2.vocab, f2.size)
    doc3 = ft.tfidf(counts, f2.vocab, f2.size).where("doc_id = 3").collect()
    assert [r.tfidf for r in doc3] == [0.0]


def test_cap_keeps_highest_counts(corpus):
    f = ft.fit_features(corpus, min_df=1, cap=2)
    assert f.terms == ["z", "a"]


def test_vocabulary_matches_countvectorizer(spark, corpus):
    from pyspark.ml.feature import CountVectorizer
    cv = CountVectorizer(inputCol="tokens", outputCol="v", minDF=1).fit(corpus)
    f = ft.fit_features(corpus, min_df=1, cap=100)
    assert sorted(cv.vocabulary) == sorted(f.terms)


@pytest.mark.parametrize("cap", [1, 3, 250, 4000, 100_000])
def test_capped_vocabulary_without_sorting_all_terms(spark, cap):
    """Made-up counts: a few frequent terms, and thousands that all occur twice."""
    terms = [(f"w{i}", 5_000_000 // (i + 1) + 3, 1) for i in range(2000)]
    terms += [(f"{i * 7919 % 20_000:05d}", 2, 1) for i in range(20_000)] + [("\u00e4", 2, 1), ("\U0001f600", 2, 1), ("", 2, 1)]
    stats = spark.createDataFrame(terms, "term string, tf long, df long")
    want = sorted(terms, key=lambda t: (-t[1], t[0].encode()))[:cap]
    got = ft.select_vocabulary(stats, 1, cap).orderBy("term_id").collect()
    assert [(r.term_id, r.term) for r in got] == [(i, t[0]) for i, t in enumerate(want)]
    assert ft.top_candidates(stats, cap).count() <= cap + 60
