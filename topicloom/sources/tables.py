"""Parquet tables of a topic-modelling service, read by name from one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ARTICLES_SCHEMA = T.StructType([
    T.StructField("revision_id", T.LongType(), False),
    T.StructField("article_id", T.LongType(), False),
    T.StructField("site_id", T.LongType(), True),
    T.StructField("title", T.StringType(), True),
    T.StructField("text", T.StringType(), True),
    T.StructField("lang", T.StringType(), True),
    T.StructField("category", T.StringType(), True),
    T.StructField("revised_at", T.TimestampType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
])

EDITS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType(), False),
    T.StructField("article_id", T.LongType(), True),
    T.StructField("op", T.StringType(), True),
    T.StructField("revision_id", T.LongType(), True),
    T.StructField("site_id", T.LongType(), True),
    T.StructField("title", T.StringType(), True),
    T.StructField("text", T.StringType(), True),
    T.StructField("lang", T.StringType(), True),
    T.StructField("event_time", T.TimestampType(), True),
    T.StructField("arrived_at", T.TimestampType(), True),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "articles")


def article_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "article_edits")


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sites")


def stopword_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stopword_lists")


def run_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_configs")
