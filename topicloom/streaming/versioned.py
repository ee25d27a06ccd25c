"""Tables written by micro-batches: complete versions, or logs of small changes.

Version N is written to its own attempt folder ``v=N.<id>``; Spark's
``_SUCCESS`` file marks it finished. A replayed batch finds version N
already finished and keeps it (it would be identical); an attempt cut off by
a failure is never read. Nothing is overwritten or deleted, and readers
always see the newest finished version.

A log takes only the changes of each batch, so a batch costs in proportion to its own size.
Readers merge the changes; now and then the merged table is written as well, so that they
never have many changes to merge.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Optional

from pyspark.sql import DataFrame, SparkSession

from topicloom.session import path_exists


def children(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies directly in a folder; none if there is no such folder."""
    if not path_exists(spark, folder):
        return []
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(root))


def finished_versions(spark: SparkSession, folder: str) -> dict[int, str]:
    """Finished versions of the table: version -> folder (first finished attempt)."""
    out: dict[int, str] = {}
    for name in children(spark, folder):
        if name.startswith("v=") and path_exists(spark, f"{folder}/{name}/_SUCCESS"):
            out.setdefault(int(name[2:].split(".", 1)[0]), f"{folder}/{name}")
    return out


def current_version(spark: SparkSession, folder: str) -> Optional[int]:
    done = finished_versions(spark, folder)
    return max(done) if done else None


def read_current(spark: SparkSession, folder: str) -> Optional[DataFrame]:
    done = finished_versions(spark, folder)
    return spark.read.parquet(done[max(done)]) if done else None


def write_version(df: DataFrame, folder: str, version: int) -> None:
    """Write version ``version`` unless a finished copy of it already exists."""
    if version in finished_versions(df.sparkSession, folder):
        return
    df.write.mode("errorifexists").parquet(f"{folder}/v={version:012d}.{uuid.uuid4().hex}")


#: Batches after which a log's merged table is written.
COMPACT_EVERY = 20


def read_log(spark: SparkSession, folder: str, merge: Callable[[DataFrame], DataFrame]) -> Optional[DataFrame]:
    """``merge`` of the newest merged table and all later changes; None if nothing was written."""
    merged, changes = (finished_versions(spark, f"{folder}/{part}") for part in ("merged", "changes"))
    newest = max(merged, default=-1)
    parts = [path for version, path in changes.items() if version > newest]
    if newest in merged:
        parts.append(merged[newest])
    return merge(spark.read.parquet(*parts)) if parts else None


def append_log(changes: DataFrame, folder: str, version: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Add the changes of one batch; a repeated batch adds nothing."""
    write_version(changes, f"{folder}/changes", version)
    if version % COMPACT_EVERY == 0:
        write_version(read_log(changes.sparkSession, folder, merge), f"{folder}/merged", version)


def read_all(spark: SparkSession, folder: str) -> Optional[DataFrame]:
    """The rows of all finished versions together."""
    done = finished_versions(spark, folder)
    return spark.read.parquet(*done.values()) if done else None
