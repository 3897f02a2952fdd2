"""Folders of any file system that Spark can reach: listed, measured and removed."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path."""
    context = spark.sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(context._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    system, place = _at(spark, path)
    return system.exists(place)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    system, place = _at(spark, folder)
    return sorted(f.getPath().getName() for f in system.listStatus(place)) if system.exists(place) else []


def remove(spark: SparkSession, folder: str) -> int:
    """Remove a folder and return the bytes it held."""
    system, place = _at(spark, folder)
    size = system.getContentSummary(place).getLength()
    system.delete(place, True)
    return size
