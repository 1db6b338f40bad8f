"""Shared folders for intermediate tables and job outputs.

Jobs that write intermediate results place them under the folder the cluster
names in ``spark.checkpoint.dir``, which every executor can reach. Only a session
that runs in one process (a ``local`` master) may do without that setting.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Where none is configured, a local session gets a new temporary folder and a
    cluster session raises: its executors share no such folder.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
    if not folder and re.match(r"local(\[|$)", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def stored(table: DataFrame, name: str = "step") -> DataFrame:
    """The table, written to the shared folder and read again.

    For steps that build on each other: Spark estimates the size of a join from those of its
    sides, and only a written table has a size of its own. Estimates that carry on through
    many steps grow into numbers that take minutes to multiply. A written table's size is that
    of its compressed files, many times less than its rows take in memory, so joins merge it
    instead of broadcasting it through the driver.
    """
    path = new_folder(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path).hint("merge")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path names a single file rather than a folder."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly under a path; none if it is missing."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Raise when an output folder already exists, so no output is clobbered."""
    if path_exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")

