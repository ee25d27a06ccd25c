"""Where jobs keep intermediate tables, models and reports.

Every folder lives under the cluster-wide checkpoint directory that the
session names in ``spark.checkpoint.dir`` (a shared file system on a real
cluster). Only a local-mode session without that setting gets a private
temporary folder, which is what tests use.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder of this session, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster run needs a shared folder")
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_FALLBACK:
            _LOCAL_FALLBACK[app] = tempfile.mkdtemp(prefix="topicloom-")
        root = _LOCAL_FALLBACK[app]
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def app_dir(spark: SparkSession) -> str:
    """Folder owned by this application run."""
    return f"{checkpoint_root(spark)}/topicloom/{spark.sparkContext.applicationId}"


def new_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder for one output of one job run."""
    return f"{app_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def data_key(data_dir: str) -> str:
    """Short stable key of an input folder, to name what is derived from it."""
    return hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder (never local)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its (Hadoop-compatible) file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder on its (Hadoop-compatible) file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def files_key(spark: SparkSession, paths: list[str]) -> str:
    """Short key of the names, sizes and times of all files under some tables' paths."""
    found = []
    for path in paths:
        fs, jpath = _fs(spark, path)
        files = fs.listFiles(jpath, True)
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:12]


def write_marker(spark: SparkSession, path: str, content: str = "") -> None:
    """Create a small marker file that publishes a finished folder; kept if present."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        return
    out = fs.create(jpath, False)
    out.write(bytearray(content.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        buf = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(buf).decode("utf-8")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks before CPU-heavy row work.

    A Parquet file with few row groups scans in few tasks; the text cleaner
    would then run on one core. Only such under-partitioned inputs are
    round-robin repartitioned; a large input (many files or row groups) is
    returned unchanged, so no shuffle is added at scale.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df
