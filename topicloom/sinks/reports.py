"""Report files of a topic run, written as Spark output folders.

Each writer also has a reader, so a report can be checked by reading it
back. All writes let errors propagate: a failed save fails the run. A
writer refuses an existing path unless ``overwrite`` is set; only the model
folder is replaced by default, as a saved model is meant to be.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TERM_WEIGHT = T.StructType([T.StructField("term", T.StringType()),
                            T.StructField("weight", T.DoubleType())])
TOPICS_SCHEMA = T.StructType([
    T.StructField("metadata", T.StringType()),
    T.StructField("topics", T.ArrayType(T.StructType([
        T.StructField("topic_id", T.IntegerType()),
        T.StructField("top_terms", T.ArrayType(TERM_WEIGHT))]))),
])
CONFIG_TYPE = T.StructType([
    T.StructField("hdfs_path", T.StringType()), T.StructField("output_dir", T.StringType()),
    T.StructField("min_text_length", T.IntegerType()),
    T.StructField("max_text_length", T.IntegerType()),
    T.StructField("min_tokens", T.IntegerType()), T.StructField("num_topics", T.IntegerType()),
    T.StructField("max_iterations", T.IntegerType()),
    T.StructField("vocab_size", T.IntegerType()), T.StructField("min_df", T.IntegerType()),
    T.StructField("max_df", T.DoubleType()), T.StructField("terms_per_topic", T.IntegerType()),
    T.StructField("seed", T.IntegerType()),
])
METRICS_SCHEMA = T.StructType([
    T.StructField("vocab_size", T.IntegerType()), T.StructField("num_docs", T.LongType()),
    T.StructField("num_topics", T.IntegerType()),
    T.StructField("stopwords_count", T.IntegerType()),
    T.StructField("training_time", T.DoubleType()),
    T.StructField("log_likelihood", T.DoubleType()),
    T.StructField("log_perplexity", T.DoubleType()),
    T.StructField("config", CONFIG_TYPE),
])


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def save_stages(stages: PipelineModel, path: str, overwrite: bool = True) -> None:
    """Save count, IDF and LDA stages as one model folder (replacing it by default)."""
    w = stages.write()
    (w.overwrite() if overwrite else w).save(path)


def load_stages(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def write_vocabulary_json(vocab: DataFrame, path: str, overwrite: bool = False) -> None:
    """One UTF-8 JSON array of terms; the position of a term is its term_id.

    The vocabulary is capped, so building the one array is a bounded task.
    """
    arr = vocab.agg(F.sort_array(F.collect_list(F.struct("term_id", "term"))).alias("a"))
    text = arr.select(F.to_json(F.transform("a", lambda x: x["term"])).alias("value"))
    text.coalesce(1).write.mode(_mode(overwrite)).text(path)


def read_vocabulary_json(spark: SparkSession, path: str) -> DataFrame:
    """(term_id, term) from a vocabulary JSON array."""
    arr = spark.read.text(path).select(F.from_json("value", "array<string>").alias("a"))
    return arr.select(F.posexplode("a").alias("term_id", "term")).select(
        F.col("term_id").cast("int"), "term")


def topics_document(ranked: DataFrame, metadata: dict) -> DataFrame:
    """One row {metadata, topics}; topics sorted by id, terms in rank order."""
    per_topic = (ranked.groupBy("topic_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "term", "weight"))).alias("t"))
        .select("topic_id", F.transform("t", lambda x: F.struct(
            x["term"].alias("term"), x["weight"].alias("weight"))).alias("top_terms")))
    topics = per_topic.agg(F.sort_array(F.collect_list(F.struct("topic_id", "top_terms")))
                           .alias("topics"))
    meta = _metadata_col(metadata)
    return topics.select(meta.alias("metadata"), "topics")


def _metadata_col(metadata: dict):
    fields = []
    for k, v in metadata.items():
        if isinstance(v, dict):
            fields.append(_metadata_col(v).alias(k))
        elif k == "timestamp" and v is None:
            fields.append(F.date_format(F.current_timestamp(),
                                        "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias(k))
        else:
            fields.append(F.lit(v).cast("double").alias(k) if v is None else F.lit(v).alias(k))
    return F.struct(*fields)


def write_topics_json(ranked: DataFrame, metadata: dict, path: str,
                      overwrite: bool = False) -> None:
    """Topics with run metadata as one JSON document; unknown metadata is null."""
    topics_document(ranked, metadata).coalesce(1).write.mode(_mode(overwrite)).json(path, ignoreNullFields=False)


def read_topics_json(spark: SparkSession, path: str) -> DataFrame:
    """(topic_id, rank, term, weight) read back from a topics JSON document."""
    schema = T.StructType([T.StructField("topics", TOPICS_SCHEMA["topics"].dataType)])
    doc = spark.read.schema(schema).json(path)
    t = doc.select(F.explode("topics").alias("t"))
    z = t.select(F.col("t.topic_id").alias("topic_id"),
                 F.posexplode("t.top_terms").alias("pos", "tw"))
    return z.select("topic_id", (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("tw.term").alias("term"), F.col("tw.weight").alias("weight"))


def write_topics_csv(ranked: DataFrame, path: str, overwrite: bool = False) -> None:
    """One CSV file with header topic_id,rank,term,weight, ordered by topic then rank."""
    (ranked.select("topic_id", "rank", "term", "weight").coalesce(1)
     .sortWithinPartitions("topic_id", "rank")
     .write.mode(_mode(overwrite)).option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_topics_csv(spark: SparkSession, path: str) -> DataFrame:
    schema = "topic_id int, rank int, term string, weight double"
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def metrics_record(spark: SparkSession, vocab_size: int, num_docs: int, num_topics: int,
                   stopwords_count: int, training_time: float, log_likelihood: float,
                   log_perplexity: float, config: dict) -> DataFrame:
    cfg = tuple(config[f.name] for f in CONFIG_TYPE.fields)
    row = (vocab_size, num_docs, num_topics, stopwords_count, training_time,
           log_likelihood, log_perplexity, cfg)
    return spark.createDataFrame([row], METRICS_SCHEMA)


def write_metrics_json(record: DataFrame, path: str, overwrite: bool = False) -> None:
    record.coalesce(1).write.mode(_mode(overwrite)).json(path)


def read_metrics_json(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(METRICS_SCHEMA).json(path)
