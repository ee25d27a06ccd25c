"""A table split into buckets by a key, where an update writes only the buckets that it touches.

Every update writes its buckets to a new folder and then a new list of where each bucket
lies. Files are never replaced, so readers see the table before or after an update, and an
update cut off by a failure is never seen. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from typing import Optional

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.streaming import versioned

BUCKETS = 256


def bucket_of(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def _places(spark: SparkSession, folder: str) -> dict[int, str]:
    listed = versioned.read_current(spark, f"{folder}/buckets")
    return {} if listed is None else {r["bucket"]: r["place"] for r in listed.collect()}


def exists(spark: SparkSession, folder: str) -> bool:
    return versioned.current_version(spark, f"{folder}/buckets") is not None


def read(spark: SparkSession, folder: str, schema: str, buckets: Optional[Iterable[int]] = None) -> DataFrame:
    """The whole table, or some of its buckets."""
    places = _places(spark, folder)
    wanted = [places[b] for b in (places if buckets is None else buckets) if b in places]
    return spark.read.schema(schema).parquet(*wanted) if wanted else spark.createDataFrame([], schema)


def replace(rows: DataFrame, folder: str, key: str, buckets: Optional[Iterable[int]] = None) -> None:
    """Put ``rows`` in place of the given buckets' content (of the whole table by default)."""
    spark = rows.sparkSession
    data = f"{folder}/data/{uuid.uuid4().hex}"
    (rows.withColumn("bucket", bucket_of(key)).repartition("bucket").sortWithinPartitions("bucket", key)
     .write.partitionBy("bucket").parquet(data))
    written = {int(name.split("=")[1]): f"{data}/{name}" for name in versioned.children(spark, data) if name.startswith("bucket=")}
    gone = set(range(BUCKETS)) if buckets is None else set(buckets)
    places = {b: p for b, p in _places(spark, folder).items() if b not in gone} | written
    listed = spark.createDataFrame(sorted(places.items()), "bucket int, place string").coalesce(1)
    newest = versioned.current_version(spark, f"{folder}/buckets")
    versioned.write_version(listed, f"{folder}/buckets", 0 if newest is None else newest + 1)
