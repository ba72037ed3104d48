"""File-system helpers over Hadoop's FileSystem, so outputs work on any store
Spark can write to (local disk, HDFS, object stores), not only the driver's disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names directly below ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    if fs.exists(d):
        raise FileExistsError(dst)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a path this process created in the same run (staging output)."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def write_single_file(lines: DataFrame, target: str, staging_dir: str) -> None:
    """Write a one-column text DataFrame as exactly one file named ``target``.

    The lines are written by Spark into a fresh folder under ``staging_dir``
    from one partition (the frame is small: a report, not data), then the one
    part file is moved to ``target``.  The move is the commit: ``target``
    either does not exist or is complete.
    """
    spark = lines.sparkSession
    tmp = f"{staging_dir.rstrip('/')}/file-{uuid.uuid4().hex}"
    lines.coalesce(1).write.mode("errorifexists").text(tmp)
    parts = [n for n in list_names(spark, tmp) if n.startswith("part-")]
    if len(parts) != 1:
        raise OSError(f"expected one part file in {tmp}, found {parts}")
    rename(spark, f"{tmp}/{parts[0]}", target)
    remove_own(spark, tmp)
