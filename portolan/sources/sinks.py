"""Sinks: typed tables, staged results, views and run folders.

All written data goes below the cluster's shared checkpoint folder (the session's
``spark.checkpoint.dir``), never to a machine-local temporary folder, so any executor
can read what another wrote and a lost executor never loses a written table. Each run
writes to a fresh sub-folder and nothing is ever deleted here.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WORK_SUBDIR = "portolan"


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written tables and stream checkpoints.

    Uses the session's checkpoint folder (``spark.checkpoint.dir`` or one set with
    ``setCheckpointDir``). Only when neither is set does it pick a folder under the SQL
    warehouse and register it as the checkpoint folder, so later ``checkpoint()`` calls
    share it.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    base = sc.getCheckpointDir() if sc is not None else None
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = warehouse.rstrip("/") + "/_checkpoints"
        if sc is not None:
            sc.setCheckpointDir(base)
    return base.rstrip("/") + "/" + _WORK_SUBDIR


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; never reused, never removed."""
    stamp = _dt.datetime.now().strftime("%Y%m%dT%H%M%S")
    return f"{work_dir(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


def unique_name(base: str) -> str:
    """A catalog-safe table or view name that no earlier run used."""
    return re.sub(r"[^0-9A-Za-z_]", "_", base) + "_" + uuid.uuid4().hex[:10]


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Match ``df``'s columns to ``schema`` by position, casting and renaming.

    This is how an ``INSERT INTO t SELECT ...`` binds a query to a declared table.
    ANSI casts fail loudly on overflow instead of silently wrapping.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(
            f"query has {len(df.columns)} columns, table declares {len(schema.fields)}"
        )
    positional = df.toDF(*[f"_{i}" for i in range(len(df.columns))])
    return positional.select(
        *[F.col(f"_{i}").cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    )


def replace_table(df: DataFrame, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Store ``df`` as a Parquet table at ``path`` (replacing any earlier copy there) and
    return the table read back, which also cuts the lineage of what follows."""
    out = cast_to_schema(df, schema) if schema is not None else df
    out.write.mode("overwrite").parquet(path)
    spark = df.sparkSession
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def insert_into(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Append ``df`` to the typed Parquet table at ``path``, binding columns by position."""
    cast_to_schema(df, schema).write.mode("append").parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def stage(df: DataFrame, path: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Session-scoped staging table: write once (typed by ``schema`` when given), then
    serve reads from the written copy under a temporary view ``name``."""
    staged = replace_table(df, path, schema)
    staged.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query so later SQL can read it; it is re-evaluated on every read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_table(df: DataFrame, name: str, key: str | None = None, buckets: int = 64) -> DataFrame:
    """Store ``df`` as the catalog table ``name``, which later sessions find by that name, and
    return it.

    The rows go to a fresh folder under a temporary name first. Only then does the table of an
    earlier run give way, so a failed run leaves it in place and readers of its files can finish.
    With ``key``, rows are divided into ``buckets`` by that column: a lookup of one key reads one
    bucket, and joins and groupings by it need no shuffle.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} is a view, or a table that was not published by this function")
    database, dot, table = name.rpartition(".")
    staged = database + dot + unique_name(table)
    if key is None:
        writer = df.write
    else:
        writer = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    writer.option("path", run_dir(spark, table)).saveAsTable(staged)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {staged} RENAME TO {name}")
    return spark.table(name)


def publish_table_view(spark: SparkSession, name: str, table: str, columns: list[str]) -> DataFrame:
    """A permanent view ``name`` of some columns of a catalog table, replaced if it exists."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(columns)} FROM {table}")
    return spark.table(name)
