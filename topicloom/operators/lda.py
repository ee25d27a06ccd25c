"""Online LDA (Hoffman, Blei and Bach 2010) through Spark MLlib, plus its reports.

The fit reads a persisted, doc_id-sorted feature table so that the same
data, settings and partition layout always give the same model. Model
matrices are vocabulary x k and live with the model on the driver; every
per-document step (inference, likelihood) runs on the executors.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicloom.config import RunConfig
from topicloom.functions.gamma import digamma, log_gamma
from topicloom.functions.topics import dominant_topic, holds_terms


@dataclass
class FittedLDA:
    model: LocalLDAModel
    training_time: float
    k: int
    vocab_size: int


def check_fit_inputs(k: int, vocab_size: int) -> None:
    """Refuse settings Spark would reject or fit silently into nonsense."""
    if k < 2:
        raise ValueError(f"num_topics must be at least 2, got {k}")
    if vocab_size < 1:
        raise ValueError("the vocabulary is empty; lower min_df or add documents")


def fit_layout(features: DataFrame, doc_col: str = "doc_id") -> DataFrame:
    """Fix the order of documents inside partitions (the sampler depends on it).

    Every partition adds a whole topic matrix to the shuffle of each mini-batch, however few
    documents it holds. So more than two partitions for each core are brought together, by the
    place where they are kept.
    """
    most = 2 * features.sparkSession.sparkContext.defaultParallelism
    if features.rdd.getNumPartitions() > most:
        features = features.coalesce(most)
    return features.sortWithinPartitions(doc_col)


def fit(features: DataFrame, cfg: RunConfig, vocab_size: int,
        features_col: str = "features") -> FittedLDA:
    """Fit online LDA on a feature column; the returned time covers the fit only.

    MLlib keeps the vectors in memory itself unless they come from a persisted table, which it
    would unpack as a whole for every mini-batch. So it gets a selection from that table.
    """
    check_fit_inputs(cfg.num_topics, vocab_size)
    lda = LDA(k=cfg.num_topics, maxIter=cfg.max_iterations, seed=int(cfg.seed),
              optimizer="online", learningDecay=cfg.learning_decay,
              learningOffset=cfg.learning_offset, subsamplingRate=cfg.subsampling_rate,
              optimizeDocConcentration=cfg.optimize_doc_concentration,
              featuresCol=features_col, topicDistributionCol="topicDistribution")
    t0 = time.perf_counter()
    model = lda.fit(features.select(features_col))
    return FittedLDA(model, time.perf_counter() - t0, cfg.num_topics, vocab_size)


def log_likelihood(model: LocalLDAModel, features: DataFrame) -> float:
    """Variational lower bound of the log likelihood, summed over all documents.

    The same bound as ``model.logLikelihood``, which goes through the whole topic matrix again
    for every document. Here a document costs only its own terms. Its topic weights follow
    from its mixture, as they add up to the prior's and the document's weight.
    """
    topics = model.topicsMatrix().toArray()
    alpha = model.estimatedDocConcentration().toArray()
    size, k = topics.shape
    eta = model.getTopicConcentration() if model.isDefined("topicConcentration") else 1.0 / k
    log_beta = digamma(topics) - digamma(topics.sum(axis=0))
    bound = (((eta - topics) * log_beta).sum() + (log_gamma(topics) - log_gamma(eta)).sum()
             + (log_gamma(eta * size) - log_gamma(topics.sum(axis=0))).sum())
    shared = features.sparkSession.sparkContext.broadcast(log_beta)

    @F.pandas_udf("double")
    def document_bound(ids: pd.Series, weights: pd.Series, mixtures: pd.Series) -> pd.Series:
        gamma = np.array(mixtures.to_list()) * (alpha.sum() + np.array([w.sum() for w in weights]))[:, None]
        log_theta = digamma(gamma) - digamma(gamma.sum(axis=1, keepdims=True))
        found = (((alpha - gamma) * log_theta + log_gamma(gamma) - log_gamma(alpha)).sum(axis=1)
                 + log_gamma(alpha.sum()) - log_gamma(gamma.sum(axis=1)))
        for i, (own, weight) in enumerate(zip(ids, weights)):
            terms = shared.value[own] + log_theta[i]
            most = terms.max(axis=1)
            found[i] += weight @ (most + np.log(np.exp(terms - most[:, None]).sum(axis=1)))
        return pd.Series(found)

    vector = F.unwrap_udt("features")
    docs = model.transform(features.select("features")).select(
        vector["indices"].alias("ids"), vector["values"].alias("weights"), vector_to_array("topicDistribution").alias("mixture"))
    docs = docs.where(F.exists("weights", lambda w: w != 0))
    total = docs.select(document_bound("ids", "weights", "mixture").alias("bound")).agg(F.sum("bound")).first()[0]
    shared.unpersist()
    return float(bound + (total or 0.0))


def log_perplexity(ll: float, mass: float) -> float:
    """Minus the lower bound per unit of feature weight."""
    return -ll / mass if mass else float("nan")


def topic_terms(model: LocalLDAModel, n_terms: int) -> DataFrame:
    """(topic_id, term_id, weight) for the ``n_terms`` heaviest terms per topic.

    Weights are the topic's term probabilities over the whole vocabulary.
    """
    desc = model.describeTopics(maxTermsPerTopic=n_terms)
    z = desc.select(F.col("topic").alias("topic_id"),
                    F.explode(F.arrays_zip("termIndices", "termWeights")).alias("z"))
    return z.select("topic_id", F.col("z.termIndices").alias("term_id"),
                    F.col("z.termWeights").alias("weight"))


def ranked_topic_terms(model: LocalLDAModel, vocab_size: int, n: int) -> DataFrame:
    """(topic_id, rank, term_id, weight): top ``n`` per topic, ties by smaller term_id."""
    full = topic_terms(model, vocab_size)
    w = Window.partitionBy("topic_id").orderBy(F.desc("weight"), F.asc("term_id"))
    return (full.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("topic_id", F.col("rank").cast("int").alias("rank"), "term_id", "weight"))


def topic_summary(model: LocalLDAModel, vocab_size: int) -> DataFrame:
    """(topic_id, doc_concentration, term_mass, n_terms) of a fitted model."""
    spark = model.describeTopics(1).sparkSession
    alpha = [float(a) for a in model.estimatedDocConcentration().toArray()]
    prior = spark.createDataFrame(list(enumerate(alpha)),
                                  "topic_id int, doc_concentration double")
    mass = (topic_terms(model, vocab_size).groupBy("topic_id")
            .agg(F.sum("weight").alias("term_mass")))
    return (prior.join(mass, "topic_id")
            .select("topic_id", "doc_concentration", "term_mass",
                    F.lit(vocab_size).cast("int").alias("n_terms")))


def mixtures(model_or_stages, df: DataFrame, keep: list[str]) -> DataFrame:
    """Topic mixture per row: ``topic_distribution`` array and ``has_terms``.

    A document whose vocabulary terms all weigh nothing (they are in every document of the
    corpus) tells nothing about its topics, so it gets the mean of the model's prior. Without
    any vocabulary term the mixture is all zero.
    """
    out = model_or_stages.transform(df)
    prior = getattr(model_or_stages, "stages", [model_or_stages])[-1].estimatedDocConcentration().toArray()
    mean = F.array(*[F.lit(float(p)) for p in prior / prior.sum()])
    dist = F.col("topic_distribution")
    return (out.select(*keep, vector_to_array("topicDistribution").alias("topic_distribution"),
                       holds_terms("features").alias("has_terms"))
            .withColumn("topic_distribution", F.when(F.col("has_terms") & (F.array_max(dist) <= 0), mean).otherwise(dist)))


def scored(model_or_stages, df: DataFrame, keep: list[str]) -> DataFrame:
    """Mixtures plus ``dominant_topic``."""
    m = mixtures(model_or_stages, df, keep)
    return m.withColumn("dominant_topic", dominant_topic("topic_distribution"))

