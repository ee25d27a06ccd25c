"""Topic-model invariants: planted topics, laws of the baseline run, save and load."""

from __future__ import annotations

import math
import os
import random
import string

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from table_checks import sf_dir
from topicloom.config import BASELINE, RunConfig
from topicloom.operators import lda
from topicloom.plans import model_jobs
from topicloom.plans.topic_run import baseline_run, run_on_corpus


def _word(rng: random.Random) -> str:
    return "".join(rng.choice(string.ascii_lowercase) for _ in range(8))


def test_planted_topics_are_separated(spark):
    rng = random.Random(7)
    groups = [[_word(rng) for _ in range(30)] for _ in range(3)]
    rows = [(g * 1000 + i, g, [rng.choice(groups[g]) for _ in range(40)])
            for g in range(3) for i in range(100)]
    corpus = spark.createDataFrame(rows, "doc_id long, grp int, tokens array<string>")
    cfg = RunConfig(num_topics=3, max_iterations=30, min_df=1, min_tokens=0,
                    subsampling_rate=1.0, learning_offset=16.0, seed=1)
    run = run_on_corpus(corpus.select("doc_id", "tokens", "grp"), cfg, 0, keep=["grp"])
    scored = lda.scored(run.model, run.vectors, ["doc_id", "grp"])
    best = (scored.groupBy("grp", "dominant_topic").count()
            .withColumn("r", F.row_number().over(
                __import__("pyspark.sql").sql.Window.partitionBy("grp").orderBy(F.desc("count"))))
            .where("r = 1").collect())
    assert len({r.dominant_topic for r in best}) == 3
    assert all(r["count"] >= 90 for r in best)
    run.release()


@pytest.fixture(scope="module")
def run(spark):
    return baseline_run(spark, sf_dir("sf0.01"))


def test_ranked_terms_laws(spark, run):
    rows = run.ranked_terms().collect()
    k, n = BASELINE.num_topics, BASELINE.terms_per_topic
    assert len(rows) == k * n
    by_topic = {}
    for r in rows:
        by_topic.setdefault(r.topic_id, []).append(r)
    assert sorted(by_topic) == list(range(k))
    for t, rs in by_topic.items():
        rs.sort(key=lambda r: r.rank)
        assert [r.rank for r in rs] == list(range(1, n + 1))
        assert len({r.term for r in rs}) == n
        w = [r.weight for r in rs]
        assert all(x > 0 for x in w) and w == sorted(w, reverse=True) and sum(w) <= 1 + 1e-9


def test_likelihood_is_the_models_without_its_pass_over_all_topics_per_document(spark, monkeypatch):
    rng, size = random.Random(3), 60
    rows = [(i, Vectors.sparse(size, sorted(rng.sample(range(size), 12)), [1.0 + j % 3 for j in range(12)])) for i in range(50)]
    rows += [(50, Vectors.sparse(size, [], [])), (51, Vectors.sparse(size, [5], [0.0]))]
    docs = spark.createDataFrame(rows, ["doc_id", "features"])
    model = lda.fit(docs, RunConfig(num_topics=3, max_iterations=2, subsampling_rate=1.0), size).model
    expected = model.logLikelihood(docs)
    monkeypatch.delattr(type(model).__mro__[1], "logLikelihood")  # it computes the whole topic matrix for each document
    assert lda.log_likelihood(model, docs) == pytest.approx(expected, rel=1e-4)
    assert lda.log_likelihood(model, docs.limit(0)) < 0


def test_persisted_documents_are_not_unpacked_for_every_mini_batch(spark, monkeypatch):
    rows = [(i, Vectors.sparse(6, [i % 6], [1.0 + i % 2])) for i in range(40)]
    docs = spark.createDataFrame(rows, ["doc_id", "features"]).coalesce(1).persist()
    cfg, levels, plain_fit = RunConfig(num_topics=2, max_iterations=3, subsampling_rate=0.5), [], lda.LDA.fit

    def watched_fit(self, dataset):
        levels.append(dataset.storageLevel)
        return plain_fit(self, dataset)

    monkeypatch.setattr(lda.LDA, "fit", watched_fit)
    topics = [lda.fit(d, cfg, 6).model.topicsMatrix().toArray() for d in (docs, docs.select("features"))]
    assert not any(level.useMemory or level.useDisk for level in levels)  # MLlib keeps only such vectors unpacked
    assert (topics[0] == topics[1]).all()
    docs.unpersist()


def test_a_fit_has_few_partitions_however_many_the_corpus_has(spark):
    corpus = spark.createDataFrame([(i, [f"w{i % 7}", f"w{i % 5}"]) for i in range(300)], "doc_id long, tokens array<string>")
    cfg = RunConfig(num_topics=2, max_iterations=1, min_df=1, subsampling_rate=1.0)
    run = run_on_corpus(corpus.repartition(150), cfg, 0, evaluate=False)
    assert run.vectors.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
    assert sorted(r.doc_id for r in run.vectors.select("doc_id").collect()) == list(range(300))
    run.release()


def test_a_corpus_of_few_partitions_keeps_its_layout(spark):
    docs = spark.range(100).withColumnRenamed("id", "doc_id").repartition(2 * spark.sparkContext.defaultParallelism, "doc_id").persist()
    docs.count()
    places = [d.withColumn("at", F.spark_partition_id()).collect() for d in (docs.sortWithinPartitions("doc_id"), lda.fit_layout(docs))]
    assert places[0] == places[1]
    docs.unpersist()


def test_fit_metrics_laws(spark, run):
    assert run.log_likelihood == pytest.approx(run.model.logLikelihood(run.vectors), rel=1e-5)
    assert run.log_likelihood < 0 and math.isfinite(run.log_likelihood)
    assert run.log_perplexity > 0
    summary = lda.topic_summary(run.model, run.vocab_size).collect()
    assert len(summary) == BASELINE.num_topics
    assert all(abs(r.term_mass - 1) < 1e-9 and r.doc_concentration > 0 for r in summary)


def test_mixtures_sum_to_one(spark, run):
    mix = lda.scored(run.model, run.vectors, ["doc_id"])
    total = F.aggregate("topic_distribution", F.lit(0.0), lambda a, x: a + x)
    bad = mix.where((F.col("has_terms") & (F.abs(total - 1) > 1e-6))
                    | (~F.col("has_terms") & (total != 0))).count()
    assert bad == 0 and mix.count() == run.n_docs
    dom = mix.groupBy("dominant_topic").count().agg(F.sum("count")).first()[0]
    assert dom == run.n_docs


def test_refit_on_same_layout_is_identical(spark, run):
    again = run_on_corpus(run.corpus.select("doc_id", "tokens", "n_tokens"), BASELINE,
                          run.stopwords_count, evaluate=False)
    a = run.model.topicsMatrix().toArray()
    b = again.model.topicsMatrix().toArray()
    assert (a == b).all()
    again.release()


def test_saved_stages_score_identically(spark):
    rows = model_jobs.model_roundtrip(spark, sf_dir("sf0.01")).collect()
    assert rows and all(r.same for r in rows)


def test_incremental_update_moves_mass_to_new_words(spark, tmp_path):
    import numpy as np
    from pyspark.ml.clustering import LocalLDAModel
    from pyspark.ml.linalg import Vectors

    from topicloom.operators import lda_update as up

    rng = random.Random(3)
    groups = [[_word(rng) for _ in range(20)] for _ in range(2)]
    rows = [(g * 1000 + i, [rng.choice(groups[g]) for _ in range(30)])
            for g in range(2) for i in range(60)]
    corpus = spark.createDataFrame(rows, "doc_id long, tokens array<string>")
    cfg = RunConfig(num_topics=2, max_iterations=20, min_df=1, min_tokens=0,
                    subsampling_rate=1.0, learning_offset=16.0, seed=2)
    run = run_on_corpus(corpus, cfg, 0, evaluate=False)
    path = str(tmp_path / "lda")
    run.model.write().overwrite().save(path)
    data = spark.read.parquet(f"{path}/data").first()
    ids = {t: i for i, t in enumerate(run.features.terms)}
    new = spark.createDataFrame(
        [(9000 + i, Vectors.sparse(len(ids), {ids[w]: 3.0 for w in groups[0][:5]})) for i in range(20)],
        ["doc_id", "features"])
    lam0 = run.model.topicsMatrix().toArray().T
    same, n0 = up.update_model(run.model, new.limit(0), 120, 20, float(data["topicConcentration"]))
    assert n0 == 0 and np.array_equal(same, lam0)
    lam, n = up.update_model(run.model, new, 140, 20, float(data["topicConcentration"]))
    assert n == 20
    counts = {r.term_id: sum(r.counts) for r in up.topic_counts(run.model, new).collect()}
    assert counts == pytest.approx({ids[w]: 60.0 for w in groups[0][:5]})
    hot = [ids[w] for w in groups[0][:5]]
    topic = int(np.argmax(lam0[:, hot].sum(axis=1)))
    share0 = lam0[topic, hot].sum() / lam0[topic].sum()
    share1 = lam[topic, hot].sum() / lam[topic].sum()
    assert share1 > share0
    up.save_updated(spark, path, str(tmp_path / "updated"), lam)
    loaded = LocalLDAModel.load(str(tmp_path / "updated"))
    assert np.allclose(loaded.topicsMatrix().toArray().T, lam)
    run.release()


def test_invalid_settings_are_refused_before_fitting(spark):
    from topicloom.operators.lda import check_fit_inputs
    with pytest.raises(ValueError, match="num_topics"):
        RunConfig(num_topics=1).validate()
    with pytest.raises(ValueError, match="text_length"):
        RunConfig(min_text_length=500, max_text_length=400).validate()
    with pytest.raises(ValueError, match="empty"):
        check_fit_inputs(20, 0)
    corpus = spark.createDataFrame([(1, ["a", "b"])], "doc_id long, tokens array<string>")
    with pytest.raises(ValueError, match="empty"):
        run_on_corpus(corpus, RunConfig(min_df=5, min_tokens=0), 0)


def test_full_run_writes_every_report(spark, tmp_path):
    import json

    out = str(tmp_path / "run")
    ranked = model_jobs.topic_model_run(spark, sf_dir("sf0.01"), out).collect()
    assert len(ranked) == BASELINE.num_topics * BASELINE.terms_per_topic

    def text_of(folder, suffix):
        files = [f for f in os.listdir(folder) if f.startswith("part-") and f.endswith(suffix)]
        assert len(files) == 1
        return open(os.path.join(folder, files[0]), encoding="utf-8").read()

    vocab = json.loads(text_of(f"{out}/vocabulary.json", ".txt"))
    assert isinstance(vocab, list) and all(isinstance(t, str) for t in vocab)
    doc = json.loads(text_of(f"{out}/topics.json", ".json"))
    meta = doc["metadata"]
    for key in ("timestamp", "vocab_size", "num_docs", "num_topics", "stopwords_count",
                "max_iterations", "training_time", "log_likelihood", "log_perplexity",
                "config"):
        assert key in meta
    assert len(meta["config"]) == 12 and meta["vocab_size"] == len(vocab)
    assert [t["topic_id"] for t in doc["topics"]] == list(range(BASELINE.num_topics))
    assert set(doc["topics"][0]["top_terms"][0]) == {"term", "weight"}
    lines = text_of(f"{out}/topics.csv", ".csv").splitlines()
    assert lines[0] == "topic_id,rank,term,weight" and len(lines) == len(ranked) + 1
    metrics = json.loads(text_of(f"{out}/metrics.json", ".json"))
    assert metrics["log_likelihood"] < 0 < metrics["log_perplexity"]
    assert metrics["config"]["max_df"] == 0.85
    assert os.path.isdir(f"{out}/lda_model/stages")


def test_document_of_terms_found_everywhere_gets_the_prior(spark):
    corpus = spark.createDataFrame([(i, ["every", "word%d" % (i % 3)]) for i in range(30)] + [(99, ["every"]), (100, ["new"])],
                                   "doc_id long, tokens array<string>")
    cfg = RunConfig(num_topics=2, max_iterations=3, min_df=2, min_tokens=0, subsampling_rate=1.0)
    run = run_on_corpus(corpus.where("doc_id < 100"), cfg, 0, evaluate=False)
    got = {r.doc_id: r for r in lda.scored(run.stages(), corpus, ["doc_id"]).collect()}
    prior = run.model.estimatedDocConcentration().toArray()
    assert got[99].has_terms and got[99].topic_distribution == pytest.approx(list(prior / prior.sum()))
    assert not got[100].has_terms and got[100].topic_distribution == [0.0, 0.0] and got[100].dominant_topic == 0
    run.release()


def test_release_cached_unpersists_the_baseline(spark):
    from topicloom.plans.topic_run import baseline_corpus, release_cached
    corpus, _, _ = baseline_corpus(spark, sf_dir("odd"))
    assert corpus.is_cached
    release_cached(spark, sf_dir("odd"))
    assert not corpus.is_cached
