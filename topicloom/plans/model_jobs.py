"""Topic-model jobs: fit, save, score and describe the baseline model of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.config import BASELINE
from topicloom.operators import lda
from topicloom.plans.topic_run import (TopicRun, baseline_corpus, baseline_run, model_home,
                                       save_run, saved_model)
from topicloom.session import new_dir
from topicloom.sinks import reports as rp


def write_reports(spark: SparkSession, run: TopicRun, source: str, out: str) -> DataFrame:
    """Write a run's model, vocabulary, topics (JSON and CSV) and metrics; returns the ranked terms.

    ``source`` is recorded as the run's input. A write into a used folder fails.
    """
    cfg = run.cfg.with_paths(source, out)
    ranked = run.ranked_terms().persist()
    rp.save_stages(run.stages(), f"{out}/lda_model")
    rp.write_vocabulary_json(run.features.vocab, f"{out}/vocabulary.json")
    rp.write_topics_json(ranked, run_metadata_for(run, cfg), f"{out}/topics.json")
    rp.write_topics_csv(ranked, f"{out}/topics.csv")
    rp.write_metrics_json(run.metrics(spark).withColumn("config", _config_col(cfg)), f"{out}/metrics.json")
    return ranked


def topic_model_run(spark: SparkSession, data_dir: str,
                    output_dir: str | None = None) -> DataFrame:
    """End-to-end run with the baseline settings; returns the ranked topic terms.

    Writes the model folder (count, IDF and LDA stages), the vocabulary JSON,
    topics JSON and CSV and the metrics JSON into ``output_dir`` (a fresh
    folder under the session's work folder when not given).
    """
    return write_reports(spark, baseline_run(spark, data_dir), f"{data_dir}/articles.parquet",
                         output_dir or new_dir(spark, "topic-run"))


def _config_col(cfg):
    return F.struct(*[F.lit(v).cast(rp.CONFIG_TYPE[k].dataType).alias(k)
                      for k, v in cfg.record().items()])


def run_metadata(run) -> dict:
    """Metadata block of the topics report."""
    return {
        "timestamp": None,
        "num_topics": run.cfg.num_topics, "max_iterations": run.cfg.max_iterations,
        "vocab_size": run.vocab_size, "num_docs": run.n_docs,
        "stopwords_count": run.stopwords_count,
        "training_time": run.fitted.training_time,
        "log_likelihood": run.log_likelihood, "log_perplexity": run.log_perplexity,
        "config": run.cfg.record(),
    }


def run_metadata_for(run, cfg) -> dict:
    meta = run_metadata(run)
    meta["config"] = cfg.record()
    return meta


def topic_model_fit_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline model, save its stages, vocabulary and metrics; one metrics row."""
    run = baseline_run(spark, data_dir)
    save_run(spark, run, model_home(spark, data_dir))
    return run.metrics(spark).select("num_docs", "vocab_size", "num_topics", "training_time",
                                     "log_likelihood", "log_perplexity")


def lda_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: learned document prior, total term mass and vocabulary size.

    The fit time is recorded in the metrics of the saved baseline model folder.
    """
    run = baseline_run(spark, data_dir)
    saved_model(spark, data_dir)
    return lda.topic_summary(run.model, run.vocab_size)


def lda_log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    run = baseline_run(spark, data_dir)
    return spark.createDataFrame([(run.log_likelihood,)], "log_likelihood double")


def lda_log_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    run = baseline_run(spark, data_dir)
    return spark.createDataFrame(
        [(run.log_likelihood, run.weight_mass, run.log_perplexity)],
        "log_likelihood double, weight_mass double, log_perplexity double")


def lda_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    run = baseline_run(spark, data_dir)
    return lda.ranked_topic_terms(run.model, run.vocab_size, run.cfg.terms_per_topic)


def lda_doc_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    run = baseline_run(spark, data_dir)
    return lda.mixtures(run.model, run.vectors, ["doc_id"])


def corpus_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every kept document with the saved stages (no refit); writes the table."""
    stages = rp.load_stages(f"{saved_model(spark, data_dir)}/stages")
    corpus, _, _ = baseline_corpus(spark, data_dir)
    out = lda.scored(stages, corpus, ["doc_id"]).select(
        "doc_id", "topic_distribution", "dominant_topic", "has_terms")
    path = new_dir(spark, "corpus-score")
    out.sortWithinPartitions("doc_id").write.parquet(path)
    return spark.read.parquet(path)


def topic_report_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports from the saved model folder, without refitting."""
    folder = saved_model(spark, data_dir)
    stages = rp.load_stages(f"{folder}/stages")
    model = stages.stages[-1]
    vocab = rp.read_vocabulary_json(spark, f"{folder}/vocabulary")
    metrics = rp.read_metrics_json(spark, f"{folder}/metrics").first()
    n_terms = metrics["vocab_size"]
    ids = lda.ranked_topic_terms(model, n_terms, metrics["config"]["terms_per_topic"])
    ranked = ids.join(F.broadcast(vocab), "term_id").select("topic_id", "rank", "term",
                                                            "weight").persist()
    out = new_dir(spark, "topic-report")
    meta = {"timestamp": None, **{k: metrics[k] for k in (
        "num_topics", "vocab_size", "num_docs", "stopwords_count", "training_time",
        "log_likelihood", "log_perplexity")},
        "max_iterations": metrics["config"]["max_iterations"],
        "config": metrics["config"].asDict()}
    rp.write_topics_json(ranked, meta, f"{out}/topics.json")
    rp.write_topics_csv(ranked, f"{out}/topics.csv")
    rp.write_metrics_json(rp.read_metrics_json(spark, f"{folder}/metrics"),
                          f"{out}/metrics.json")
    return ranked


def metrics_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run record written as JSON and read back."""
    run = baseline_run(spark, data_dir)
    out = new_dir(spark, "metrics")
    cfg = BASELINE.with_paths(f"{data_dir}/articles.parquet", out)
    rec = run.metrics(spark).withColumn("config", _config_col(cfg))
    rp.write_metrics_json(rec, out)
    return rp.read_metrics_json(spark, out)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the stages, load them back and compare mixtures document by document."""
    run = baseline_run(spark, data_dir)
    folder = new_dir(spark, "roundtrip")
    rp.save_stages(run.stages(), folder)
    loaded = rp.load_stages(folder)
    first = (run.stages().transform(run.corpus.select("doc_id", "tokens"))
             .select("doc_id", "tokens", F.col("topicDistribution").alias("orig")))
    both = loaded.transform(first)
    return both.select("doc_id", (F.col("orig") == F.col("topicDistribution")).alias("same"))

