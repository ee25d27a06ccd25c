"""Saved models that outlive the application which fitted them.

A home holds the versions of one model, each in a folder of its own that is written once.
A version counts as published when its marker file stands; readers take the newest published
one, so a version being written, or left half written by a failure, is never read. Homes lie
under the shared checkpoint folder, or under ``spark.topicloom.models`` where that is set.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Optional

from pyspark.sql import SparkSession

from topicloom.session import checkpoint_root, path_exists, write_marker

MARKER = "_COMPLETE"


def models_root(spark: SparkSession) -> str:
    """Folder of all model homes; the same for every application of a cluster."""
    return (spark.conf.get("spark.topicloom.models", None) or f"{checkpoint_root(spark)}/topicloom-models").rstrip("/")


def published(spark: SparkSession, home: str) -> list[str]:
    """Folders of the published versions under ``home``, oldest first."""
    if not path_exists(spark, home):
        return []
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(home)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(s.getPath().getName() for s in fs.listStatus(root))
    return [f"{home}/{n}" for n in names if n.startswith("v") and path_exists(spark, f"{home}/{n}/{MARKER}")]


def latest(spark: SparkSession, home: str) -> Optional[str]:
    """Folder of the newest published version, or None."""
    return next(reversed(published(spark, home)), None)


def publish(spark: SparkSession, home: str, write: Callable[[str], None]) -> str:
    """Let ``write(folder)`` fill a new version's folder, then publish it; returns the folder.

    Two applications that publish at the same time write to different folders.
    """
    newest = latest(spark, home)
    number = int(newest.rsplit("/v", 1)[1].split("-")[0]) + 1 if newest else 1
    folder = f"{home}/v{number:06d}-{uuid.uuid4().hex[:8]}"
    write(folder)
    write_marker(spark, f"{folder}/{MARKER}")
    return folder
