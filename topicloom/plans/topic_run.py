"""The topic run: corpus -> tokens -> vocabulary and TF-IDF -> online LDA -> metrics.

A run keeps its intermediate tables persisted for the reports that follow
and can save its stages (count, IDF, LDA) as one reusable model folder.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from typing import Optional, Sequence

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.config import BASELINE, RunConfig
from topicloom.operators import features as ft
from topicloom.operators import lda
from topicloom.operators.tokens import prepare_corpus
from topicloom.session import data_key, files_key
from topicloom.sinks import model_store
from topicloom.sinks import reports as rp
from topicloom.sources import stopwords as sw
from topicloom.sources import tables


@dataclass
class TopicRun:
    cfg: RunConfig
    corpus: DataFrame          # doc_id, tokens, n_tokens, kept columns (persisted)
    features: ft.Features
    vectors: DataFrame         # doc_id, features, kept columns (persisted, fit layout)
    fitted: lda.FittedLDA
    stopwords_count: int
    log_likelihood: float = float("nan")
    weight_mass: float = float("nan")
    keep: Sequence[str] = field(default_factory=tuple)

    @property
    def model(self):
        return self.fitted.model

    @property
    def log_perplexity(self) -> float:
        return lda.log_perplexity(self.log_likelihood, self.weight_mass)

    @property
    def n_docs(self) -> int:
        return self.features.n_docs

    @property
    def vocab_size(self) -> int:
        return self.features.size

    def stages(self) -> PipelineModel:
        """Count, IDF and LDA stages: tokens in, topic mixture out."""
        fs = self.features.stages()
        return PipelineModel(stages=[*fs.stages, self.model])

    def ranked_terms(self, n: Optional[int] = None) -> DataFrame:
        """(topic_id, rank, term, weight), top ``n`` terms per topic."""
        n = self.cfg.terms_per_topic if n is None else n
        ids = lda.ranked_topic_terms(self.model, self.vocab_size, n)
        vocab = F.broadcast(self.features.vocab.select("term_id", "term"))
        return ids.join(vocab, "term_id").select("topic_id", "rank", "term", "weight")

    def metrics(self, spark: SparkSession) -> DataFrame:
        return rp.metrics_record(
            spark, self.vocab_size, self.n_docs, self.cfg.num_topics, self.stopwords_count,
            self.fitted.training_time, self.log_likelihood, self.log_perplexity,
            self.cfg.record())

    def release(self) -> None:
        self.vectors.unpersist()
        self.corpus.unpersist()
        self.features.vocab.unpersist()


def build_features(corpus: DataFrame, cfg: RunConfig) -> tuple[DataFrame, ft.Features]:
    """Persist the corpus, fit vocabulary and IDF; returns (persisted corpus, features)."""
    corpus = corpus.persist(StorageLevel.MEMORY_AND_DISK)
    n_docs = corpus.count()
    feats = ft.fit_features(corpus, cfg.min_df, cfg.vocab_cap, cfg.effective_max_df, n_docs)
    return corpus, feats


def run_on_corpus(corpus: DataFrame, cfg: RunConfig, stopwords_count: int,
                  keep: Sequence[str] = (), evaluate: bool = True,
                  features: Optional[ft.Features] = None) -> TopicRun:
    """Features, fit and training metrics over an already tokenized corpus.

    ``features`` may pass a vocabulary already fitted on this (persisted) corpus.
    """
    cfg.validate()
    if features is None:
        corpus, feats = build_features(corpus, cfg)
    else:
        feats = features
    lda.check_fit_inputs(cfg.num_topics, feats.size)
    vec = feats.stages().transform(corpus).select("doc_id", "features", *keep)
    vec = lda.fit_layout(vec).persist(StorageLevel.MEMORY_AND_DISK)
    fitted = lda.fit(vec, cfg, feats.size)
    run = TopicRun(cfg, corpus, feats, vec, fitted, stopwords_count, keep=tuple(keep))
    if evaluate:
        run.log_likelihood = lda.log_likelihood(fitted.model, vec)
        run.weight_mass = ft.weight_mass(feats.vocab)
    return run


def run_topics(articles: DataFrame, stopword_lists: DataFrame, cfg: RunConfig = BASELINE,
               keep: Sequence[str] = (), evaluate: bool = True) -> TopicRun:
    """Full run from raw articles and stopword lists."""
    cfg.validate()
    words = sw.stopword_set(stopword_lists)
    corpus = prepare_corpus(articles, words, cfg, keep)
    return run_on_corpus(corpus, cfg, len(words), keep, evaluate)


# One baseline corpus (with its vocabulary) and one baseline run per input
# folder and application, shared by the jobs that all describe the baseline
# corpus or model of the same tables, so each is computed and cached once.
_PREPARED: dict[tuple[str, str], tuple[DataFrame, ft.Features, int]] = {}
_RUNS: dict[tuple[str, str], TopicRun] = {}


def table_state(spark: SparkSession, data_dir: str) -> str:
    """Key of an input folder and of the files that its corpus tables consist of now."""
    return data_key(data_dir) + "-" + files_key(spark, [f"{data_dir}/{t}.parquet" for t in ("articles", "stopword_lists")])


BASELINE_KEEP = ("article_id", "site_id", "lang", "category", "revised_at")


def baseline_corpus(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ft.Features, int]:
    """(persisted corpus D with BASELINE_KEEP columns, baseline features, stopword count)."""
    key = (spark.sparkContext.applicationId, table_state(spark, data_dir))
    hit = _PREPARED.get(key)
    if hit is None or hit[0].sparkSession is not spark:
        words = sw.stopword_set(tables.stopword_lists(spark, data_dir))
        corpus = prepare_corpus(tables.articles(spark, data_dir), words, BASELINE,
                                BASELINE_KEEP)
        corpus, feats = build_features(corpus, BASELINE)
        hit = (corpus, feats, len(words))
        _PREPARED[key] = hit
    return hit


def baseline_run(spark: SparkSession, data_dir: str, cfg: RunConfig = BASELINE) -> TopicRun:
    """The baseline run of a folder, fitted once per application and then reused.

    ``cfg`` may differ from the baseline only in its recorded paths.
    """
    if replace(cfg, hdfs_path="", output_dir="") != BASELINE:
        raise ValueError("baseline_run only takes the baseline settings")
    key = (spark.sparkContext.applicationId, table_state(spark, data_dir))
    run = _RUNS.get(key)
    if run is None or run.corpus.sparkSession is not spark:
        corpus, feats, n_words = baseline_corpus(spark, data_dir)
        run = run_on_corpus(corpus, cfg, n_words, BASELINE_KEEP, features=feats)
        _RUNS[key] = run
    return run


def model_home(spark: SparkSession, data_dir: str, name: str = "baseline") -> str:
    """Home of the versions of one model of an input folder, as its files are now."""
    return f"{model_store.models_root(spark)}/{table_state(spark, data_dir)}/{name}"


def save_run(spark: SparkSession, run: TopicRun, home: str, extra=None) -> str:
    """Publish a run's stages, vocabulary and record (and what ``extra(folder)`` writes) as the next version."""
    def write(folder: str) -> None:
        rp.save_stages(run.stages(), f"{folder}/stages", overwrite=False)
        rp.write_vocabulary_json(run.features.vocab, f"{folder}/vocabulary")
        rp.write_metrics_json(run.metrics(spark), f"{folder}/metrics")
        if extra is not None:
            extra(folder)

    return model_store.publish(spark, home, write)


def saved_model(spark: SparkSession, data_dir: str) -> str:
    """Folder of the newest baseline model of ``data_dir``, whichever application saved it.

    Only if there is none, a model is fitted and published.
    """
    home = model_home(spark, data_dir)
    return model_store.latest(spark, home) or save_run(spark, baseline_run(spark, data_dir), home)


def release_cached(spark: SparkSession, data_dir: str | None = None) -> None:
    """Unpersist the cached baseline corpus and run (of one folder, or of all folders)."""
    app = spark.sparkContext.applicationId
    keys = [k for k in set(_PREPARED) | set(_RUNS)
            if k[0] == app and (data_dir is None or k[1].startswith(data_key(data_dir)))]
    for k in keys:
        run = _RUNS.pop(k, None)
        if run is not None:
            run.vectors.unpersist()
        prepared = _PREPARED.pop(k, None)
        if prepared is not None:
            prepared[0].unpersist()
            prepared[1].vocab.unpersist()
