"""A Parquet table kept as numbered, immutable versions under one folder.

Spark cannot overwrite a table while reading it, and plain Parquet has no MERGE. A merge
therefore reads the latest version, computes the next one and writes it to a new folder
``v=<n>``; a version counts only once its ``_SUCCESS`` marker exists, so a run that dies
mid-write leaves the previous version current and is simply repeated. Nothing is ever
deleted here; pruning old versions is left to the storage's retention policy.

File listing goes through the Hadoop file-system API of the running session, so the
folder may live on any store the cluster can reach (HDFS, object stores, local disk).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION_DIR = re.compile(r"^v=(\d+)$")


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write completed, ascending."""
    jvm, fs, hroot = _fs_and_path(spark, root)
    if not fs.exists(hroot):
        return []
    found = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        m = _VERSION_DIR.match(name)
        if m and status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:09d}"


def read_latest(spark: SparkSession, root: str, schema: T.StructType,
                before: int | None = None) -> DataFrame | None:
    """The latest committed version (optionally the latest below ``before``), or None."""
    versions = committed_versions(spark, root)
    if before is not None:
        versions = [v for v in versions if v < before]
    if not versions:
        return None
    return spark.read.schema(schema).parquet(version_path(root, versions[-1]))


def commit(df: DataFrame, root: str, version: int | None = None) -> DataFrame:
    """Write ``df`` as version ``version`` (default: one past the latest) and return the
    written version read back. Writing a given version again replaces it, which makes a repeated
    micro-batch idempotent. Without one, the write fails if another run took the number first."""
    spark, mode = df.sparkSession, "errorifexists" if version is None else "overwrite"
    if version is None:
        versions = committed_versions(spark, root)
        version = (versions[-1] + 1) if versions else 0
    path = version_path(root, version)
    df.write.mode(mode).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_all(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    """All committed parts under ``root`` read as one table (append-only layout)."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    return spark.read.schema(schema).parquet(*[version_path(root, v) for v in versions])


# --------------------------------------------------------------------------- change logs
# A change log keeps a table as a compacted base version plus later delta versions. A
# merge appends only the rows that change the table; readers take the newest row per key
# among the base and the deltas written after it. ``compact`` writes the current table as
# a new base, after which older versions are no longer read.

_BASE_MARKER = "_BASE"
SEQUENCE = "_version"


def _mark_base(spark: SparkSession, root: str, version: int) -> None:
    jvm, fs, _ = _fs_and_path(spark, root)
    fs.create(jvm.org.apache.hadoop.fs.Path(version_path(root, version), _BASE_MARKER), True).close()


def _latest_base(spark: SparkSession, root: str, versions: list[int]) -> int | None:
    jvm, fs, _ = _fs_and_path(spark, root)
    for v in reversed(versions):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(version_path(root, v), _BASE_MARKER)):
            return v
    return None


def next_version(spark: SparkSession, root: str) -> int:
    versions = committed_versions(spark, root)
    return (versions[-1] + 1) if versions else 0


def read_log(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    """The live part of a change log (latest base and later deltas) with its ``_version``
    column; ``schema`` is the table schema without it."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    base = _latest_base(spark, root, versions)
    live = [v for v in versions if base is None or v >= base]
    logged = T.StructType(schema.fields + [T.StructField(SEQUENCE, T.LongType())])
    return spark.read.schema(logged).parquet(*[version_path(root, v) for v in live])


def append_changes(df: DataFrame, root: str, version: int | None = None) -> int:
    """Write ``df`` (table columns only) as the next delta version; returns its number."""
    spark, mode = df.sparkSession, "errorifexists" if version is None else "overwrite"
    version = next_version(spark, root) if version is None else version
    df.withColumn(SEQUENCE, F.lit(version).cast("long")).write.mode(mode).parquet(version_path(root, version))
    return version


def compact(current: DataFrame, root: str) -> int:
    """Write ``current`` (the table's current rows) as a new base version."""
    version = append_changes(current, root)
    _mark_base(current.sparkSession, root, version)
    return version
