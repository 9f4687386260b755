"""Listing of files on any file system that Spark reads, local or remote."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop, hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    where, system = _located(spark, path)
    return system.exists(where)


def is_file(spark: SparkSession, path: str) -> bool:
    where, system = _located(spark, path)
    return system.exists(where) and system.getFileStatus(where).isFile()


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, in order; none if there is no such folder."""
    where, system = _located(spark, folder)
    return sorted(s.getPath().getName() for s in system.listStatus(where)) if system.exists(where) else []


def complete_versions(spark: SparkSession, folder: str, key: str) -> list[int]:
    """Numbers n of the finished tables `<folder>/<key>=<n>`, in ascending order."""
    found = [n for n in names(spark, folder) if n.startswith(f"{key}=")]
    return sorted(int(n.split("=", 1)[1]) for n in found if exists(spark, f"{folder}/{n}/_SUCCESS"))
