"""Reading the shared tables and keeping intermediate results of this package."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.session import new_dir

#: Removes a query's shuffle files when it ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Texts reach Python workers in batches of so many rows, as a worker holds a batch and all that it makes of it.
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH = "1000"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the input tables (a Parquet file or a folder of Parquet files)."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@contextmanager
def lean(spark: SparkSession) -> Iterator[None]:
    """Queries that start within it leave no shuffle files behind and send small batches to Python workers."""
    before = {_CLEANUP: spark.conf.get(_CLEANUP, "false"), _BATCH_ROWS: spark.conf.get(_BATCH_ROWS, "10000")}
    spark.conf.set(_CLEANUP, "true")
    spark.conf.set(_BATCH_ROWS, BATCH)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor sees, so a lost executor
    costs no recomputation, and all of them see the same rows. The shuffle files behind
    the table go once it is written.
    """
    path = new_dir(df.sparkSession, purpose)
    with lean(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """64-bit key of a text; with the document id it names a row whose id is repeated."""
    return F.xxhash64(text)
