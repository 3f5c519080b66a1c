"""File-system checks through the session's Hadoop configuration."""

from __future__ import annotations

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def first_file(spark: SparkSession, path: str) -> str:
    """Path of some data file under ``path``, or of the folder where none was found; hidden ones don't count."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    entries = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatusIterator(p)
    while entries.hasNext():
        entry = entries.next()
        if not entry.getPath().getName().startswith(("_", ".")):
            return first_file(spark, entry.getPath().toString()) if entry.isDirectory() else entry.getPath().toString()
    return path
