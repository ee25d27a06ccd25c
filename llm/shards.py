"""Split documents into contiguous shards of equal size in bytes.

Rows sorted by id lie in partitions; each partition's total, summed over those before it,
tells at which byte of the whole corpus every row begins. Cuts at equal steps of that
number line give the shards, however uneven the partitions are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm import tables

SHARDS = 8


def _before(rows: DataFrame, group: str, value: Column, name: str) -> DataFrame:
    """The sum of ``value`` over all earlier groups: one row per group, few enough for one task."""
    totals = rows.groupBy(group).agg(F.sum(value).alias("_total"))
    earlier = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(group, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias(name))


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard and slot.

    ``size`` is the text's UTF-8 bytes and 1 more, so empty and null texts count too; shard
    sizes differ from equal ones by half a document at either end. Documents keep the order
    of their ids (null first), and ``slot`` numbers them from 0 in each shard. Repeated rows
    each get their own slot. With fewer documents than shards some shards stay empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    slim = tables.written(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                      F.crc32(text.cast("binary")).alias("text_crc32"), F.monotonically_increasing_id().alias("_row")), "shard-sizes")
    # Written, so that every later step sees the same rows in the same partitions.
    placed = tables.written(slim.repartitionByRange("doc_id", "_row").withColumn("_part", F.spark_partition_id()), "shard-order")
    up_to = Window.partitionBy("_part").orderBy("doc_id", "_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum("size").over(up_to) + F.col("_bytes_before")
    rows = placed.join(F.broadcast(_before(placed, "_part", F.col("size"), "_bytes_before")), "_part")
    total = placed.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    middle = (2 * F.col("_end") - F.col("size")) * shards  # in halves of a byte, times shards
    cut = rows.withColumn("_end", end).withColumn("shard", F.floor(middle / F.lit(2.0 * max(total, 1))).cast("int"))
    counts = cut.groupBy("_part", "shard").agg(F.count("*").alias("_n"))  # at most partitions + shards rows
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("_part", "shard", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first"))
    within = Window.partitionBy("_part", "shard").orderBy("doc_id", "_row")
    return (cut.join(F.broadcast(first), ["_part", "shard"])
            .select("doc_id", "size", "text_crc32", "shard", (F.row_number().over(within) - 1 + F.col("_first")).cast("long").alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, by the law that shard sizes in bytes are nearly equal."""
    return assign_shards(tables.read(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
