"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.tables import written


def components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected ``edges`` (a long, b long): node, label.

    The label is the smallest node of the component. Each round takes the smallest label
    among a node's neighbours and then jumps to that label's own label, so chains shrink
    by half; the rounds end when no label changes.
    """
    both = written(edges.select("a", "b").union(edges.select("b", "a"))
                   .where("a <> b").distinct(), "component-edges")
    labels = written(both.groupBy("a").agg(F.min("b").alias("least"))
                     .select(F.col("a").alias("node"), F.least("a", "least").alias("label")), "component-labels")
    while True:
        heard = (both.join(labels.select(F.col("node").alias("b"), "label"), "b")
                 .groupBy("a").agg(F.min("label").alias("heard")).withColumnRenamed("a", "node"))
        near = labels.join(heard, "node").select("node", F.least("label", "heard").alias("next"), "label")
        jump = labels.select(F.col("node").alias("next"), F.col("label").alias("far"))
        moved = written(near.join(jump, "next").select("node", F.least("next", "far").alias("label"),
                                                       (F.least("next", "far") != F.col("label")).alias("moved")),
                        "component-labels")
        labels = moved.select("node", "label")
        if moved.where("moved").isEmpty():
            return labels
