"""Files and folders, seen through the file systems that Spark uses."""

from __future__ import annotations

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple:
    """The file system of ``path`` and its full path there, whether or not it has a scheme or is relative."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(found)


def beside(path, name: str):
    """The path called ``name`` in the folder of ``path``."""
    return path.getParent().suffix(f"/{name}")


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the tables stored in the folder ``path`` that were written to the end, in order."""
    fs, folder = locate(spark, path)
    if not fs.exists(folder):
        return []
    # A folder without the success marker is a write that was stopped.
    return sorted(s.getPath().getName() for s in fs.listStatus(folder) if fs.exists(s.getPath().suffix("/_SUCCESS")))


def stored_bytes(spark: SparkSession, path: str) -> int:
    fs, folder = locate(spark, path)
    return fs.getContentSummary(folder).getLength()
