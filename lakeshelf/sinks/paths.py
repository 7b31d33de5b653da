"""Existence checks on lake paths through the cluster's Hadoop file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(sc._jsc.hadoopConfiguration()).exists(jpath))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that fit a glob pattern."""
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(pattern)
    found = jpath.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(jpath)
    return [status.getPath().toString() for status in found or []]
