"""Neighbouring rows in long histories, such as the revision before each revision.

A history is split by day, so one that holds much of a table is spread over tasks. Rows find
neighbours on other days through one row for each day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, key: str, at: str, tie: str, value: Column, name: str, ahead: bool = False) -> DataFrame:
    """Add ``name``: the nearest ``value`` that isn't null among the rows before in the history of ``key``.

    Rows are ordered by the timestamp ``at``, then by ``tie``. With ``ahead`` the rows after
    are searched instead.
    """
    turn, outermost = (F.desc, F.min_by) if ahead else (F.asc, F.max_by)
    days = df.withColumn("_day", F.to_date(at)).withColumn("_value", value)
    order = F.when(F.col("_value").isNotNull(), F.struct(at, tie))
    edges = days.groupBy(key, "_day").agg(outermost("_value", order).alias("_edge"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    other = edges.select(F.col(key).alias("_key"), F.col("_day").alias("_on"),
                         F.last("_edge", ignorenulls=True).over(before(Window.partitionBy(key).orderBy(turn("_day")))).alias("_far"))
    near = F.last("_value", ignorenulls=True).over(before(Window.partitionBy(key, "_day").orderBy(turn(at), turn(tie))))
    return (days.withColumn("_near", near)
            .join(other, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_day") == F.col("_on")), "left")
            .select(*df.columns, F.coalesce("_near", "_far").alias(name)))
