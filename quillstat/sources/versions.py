"""Versioned table outputs.

Every write goes to a new version folder below the table's location, and readers take the
newest complete version. A rerun therefore replaces what readers see without deleting or
overwriting anything, and a write that stopped half way is never read because it lacks
Spark's ``_SUCCESS`` marker.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "version="


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hadoop_path


def new_version_name() -> str:
    return f"{_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, location: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new version under ``location`` and return the version's path."""
    path = f"{location.rstrip('/')}/{new_version_name()}"
    writer = df.write.format(fmt).mode("errorifexists")
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(path)
    return path


def list_versions(spark: SparkSession, location: str) -> list[str]:
    """Complete versions under ``location``, oldest first."""
    jvm, fs, root = _jvm_fs(spark, location)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(f"{location.rstrip('/')}/{name}")
    return sorted(found)


def list_tables(spark: SparkSession, location: str) -> list[str]:
    """Names of the folders under ``location``, in order."""
    _, fs, root = _jvm_fs(spark, location)
    return sorted(s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()) if fs.exists(root) else []


def latest_version(spark: SparkSession, location: str) -> str | None:
    versions = list_versions(spark, location)
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, location: str, fmt: str = "parquet", schema=None, **options) -> DataFrame:
    """Read the newest complete version under ``location``."""
    path = latest_version(spark, location)
    if path is None:
        raise FileNotFoundError(f"no complete version under {location}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)
