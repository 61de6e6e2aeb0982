"""File-system checks through Spark's own Hadoop client, so any scheme works."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    """The path's file system, and the path as that takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _located(spark, path)
    return bool(fs.exists(p))


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it does not exist."""
    fs, p = _located(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of a file, or of all files in a folder."""
    fs, p = _located(spark, path)
    return fs.getContentSummary(p).getLength()


def move(spark: SparkSession, path: str, target: str) -> None:
    """Give a file a new path in the same file system."""
    fs, p = _located(spark, path)
    if not fs.rename(p, _located(spark, target)[1]):
        raise OSError(f"cannot move {path} to {target}")


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, p = _located(spark, folder)
    fs.mkdirs(p)


def refuse_existing(spark: SparkSession, *paths: str) -> None:
    """Fail before any work when an output folder already exists."""
    for path in paths:
        if path_exists(spark, path):
            raise FileExistsError(f"output folder already exists: {path}")
