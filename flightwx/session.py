"""Session-level helpers: storage locations and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables (sectors, stations, rules, calendars) above this many rows
# are joined by shuffle instead of broadcast.
BROADCAST_MAX_ROWS = 2_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting must be present; only a local session without it
    gets a fresh private folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc_dir = spark.sparkContext.getCheckpointDir()
        root = sc_dir
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="flightwx-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/flightwx/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, not a folder, on whatever file system it names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(hpath) and files.getFileStatus(hpath).isFile()


def input_fingerprint(*frames: DataFrame) -> str:
    """A short hex key of the files behind ``frames``: their paths, sizes and modification times.

    Any new, removed or rewritten input file changes the key. Only file
    metadata is read, not the data.
    """
    import hashlib

    spark = frames[0].sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha256()
    for df in frames:
        for path in sorted(df.inputFiles()):
            hpath = jvm.org.apache.hadoop.fs.Path(path)
            status = hpath.getFileSystem(conf).getFileStatus(hpath)
            h.update(f"{path}|{status.getLen()}|{status.getModificationTime()}\n".encode())
    return h.hexdigest()[:24]


def stored_once(spark: SparkSession, path: str, build) -> DataFrame:
    """The Parquet table at ``path``, written from ``build()`` first if no complete copy exists.

    For derived tables that depend only on a content key in ``path`` (so any
    complete copy is the right one). The table is written to a private
    folder beside ``path`` and renamed into place, so readers never see a
    partial copy and concurrent builders do not write into each other; the
    loser of a race removes its own private folder and reads the winner's.
    """
    if not path_exists(spark, f"{path}/_SUCCESS"):
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        private = f"{path}.building-{uuid.uuid4().hex}"
        build().write.mode("overwrite").parquet(private)
        src, dst = jvm.org.apache.hadoop.fs.Path(private), jvm.org.apache.hadoop.fs.Path(path)
        fs = dst.getFileSystem(conf)
        if fs.exists(dst) or not fs.rename(src, dst):
            fs.delete(src, True)
    return spark.read.parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast join only after proving the side is small.

    The row count is taken on the (configuration-sized) table itself, at most
    ``max_rows + 1`` rows, each time it is joined, since a table may grow in
    between; one over the bound is returned unhinted, so Spark plans a shuffle
    join.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def dealt(df: DataFrame, rows_per_task: int, *keys: str | Column) -> DataFrame:
    """``df`` dealt by ``keys`` to as many tasks as its rows need, so that a larger table gives more tasks, not larger ones.

    For tables whose rows are few bytes, which Spark would gather by the
    million in one task, and stored ones, which are counted without being read.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // rows_per_task + 1)
    return df.repartition(tasks, *keys)
