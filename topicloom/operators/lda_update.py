"""Updates a saved LDA model with new documents, without fitting it again.

The model says how likely each topic of a new document is, and how likely each word is in a
topic. Together they split every word's weight over the topics; summed over the new
documents, the topics move towards these counts by one step of online LDA (Hoffman, Blei and
Bach 2010):

    topics <- (1 - rho) topics + rho (eta + D / |S| counts),   rho = (tau0 + t) ** -kappa,

for |S| new documents of D in all and t updates so far. The counts are one row for each term
of the capped vocabulary; only these reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import LocalLDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicloom.operators import lda


def topic_counts(model: LocalLDAModel, docs: DataFrame) -> DataFrame:
    """(term_id, counts): each term's weight in ``docs``, split over the model's topics.

    ``docs`` has the column ``features`` that the model was fitted on.
    """
    k, size = model.getK(), model.vocabSize()
    chances = lda.topic_terms(model, size).groupBy("term_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("topic_id", "weight"))), lambda x: x["weight"]).alias("chances"))
    vector = F.unwrap_udt("features")
    words = model.transform(docs).select(
        vector_to_array("topicDistribution").alias("mixture"),
        F.explode(F.arrays_zip(vector["indices"].alias("term_id"), vector["values"].alias("weight"))).alias("w"))
    split = words.select("mixture", "w.*").join(chances, "term_id").select(
        "term_id", "weight", F.zip_with("mixture", "chances", lambda x, y: x * y).alias("parts"))
    split = split.withColumn("unit", F.try_divide("weight", F.aggregate("parts", F.lit(0.0), lambda s, x: s + x)))
    sums = split.where("unit is not null").groupBy("term_id").agg(
        *[F.sum(F.col("parts")[i] * F.col("unit")).alias(f"t{i}") for i in range(k)])
    return sums.select("term_id", F.array(*[f"t{i}" for i in range(k)]).alias("counts"))


def update_model(model: LocalLDAModel, docs: DataFrame, corpus_size: int, updates_so_far: int, eta: float,
                 tau0: float = 1024.0, kappa: float = 0.51) -> tuple[np.ndarray, int]:
    """The topic matrix (k x terms) after one step over ``docs``, and their number."""
    topics = model.topicsMatrix().toArray().T.copy()
    n_new = docs.count()
    if n_new == 0:
        return topics, 0
    counts = np.zeros_like(topics)
    for row in topic_counts(model, docs).toLocalIterator():
        counts[:, row["term_id"]] = row["counts"]
    rho = (tau0 + updates_so_far + 1) ** -kappa
    return (1 - rho) * topics + rho * (eta + corpus_size / n_new * counts), n_new


def save_updated(spark: SparkSession, old_path: str, new_path: str, lam: np.ndarray) -> None:
    """Write a saved-model folder equal to ``old_path`` except for the topic matrix.

    ``new_path`` must not exist yet.
    """
    spark.read.text(f"{old_path}/metadata").coalesce(1).write.text(
        f"{new_path}/metadata")
    old = spark.read.parquet(f"{old_path}/data").first()
    k, v = lam.shape
    topics = DenseMatrix(v, k, lam.T.reshape(-1, order="F").tolist())  # V x k, column-major
    row = (int(old["vocabSize"]), topics, DenseVector(old["docConcentration"].toArray()),
           float(old["topicConcentration"]), float(old["gammaShape"]))
    from pyspark.ml.linalg import MatrixUDT, VectorUDT
    schema = T.StructType([T.StructField("vocabSize", T.IntegerType(), False),
                           T.StructField("topicsMatrix", MatrixUDT(), False),
                           T.StructField("docConcentration", VectorUDT(), False),
                           T.StructField("topicConcentration", T.DoubleType(), False),
                           T.StructField("gammaShape", T.DoubleType(), False)])
    spark.createDataFrame([row], schema).coalesce(1).write.parquet(
        f"{new_path}/data")
