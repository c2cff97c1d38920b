"""Folders that a stream writes once: each becomes visible whole, under a name that no other writer uses."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def file_system(spark: SparkSession, path: str):
    """The JVM, the path as Hadoop sees it, and its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    _, root, fs = file_system(spark, path)
    return fs.exists(root)


def move_new(spark: SparkSession, source: str, target: str) -> bool:
    """Give ``source`` the name ``target``, unless that exists already; tells whether it was moved.

    The file system must rename in one step, as HDFS does.
    """
    jvm, to, fs = file_system(spark, target)
    fs.mkdirs(to.getParent())
    names = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        to.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    if fs.exists(to):
        return False
    try:
        names.rename(jvm.org.apache.hadoop.fs.Path(source), to, no_options)
    except Exception:
        if fs.exists(to):  # another writer was faster
            return False
        raise
    return True


def writer_id(spark: SparkSession) -> str:
    """What tells this stream's batches from those of any other: the id that its checkpoint keeps over restarts.

    Batch numbers alone don't, as they start at 0 with every new checkpoint.  Outside a stream it is ``none``.
    """
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"


def batch_folder(path: str, writer: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/writer={writer}/batch_id={batch_id}"


def publish(rows: DataFrame, path: str, batch_id: int) -> str | None:
    """Add one batch of this writer to the folder ``path``; returns the batch's own folder if it is new.

    The rows are written aside and appear at once.  A batch that is handed over again, after a failure behind this step, is
    known by its folder and left as it is.
    """
    spark = rows.sparkSession
    target = batch_folder(path, writer_id(spark), batch_id)
    if path_exists(spark, target):
        return None
    aside = f"{path.rstrip('/')}/_new-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(aside)
    if move_new(spark, aside, target):
        return target
    remove(spark, aside)
    return None


def remove(spark: SparkSession, made: str) -> None:
    """Delete a folder that the caller has written in this run."""
    _, p, fs = file_system(spark, made)
    fs.delete(p, True)
