"""Reading input tables.

Every table is one Parquet dataset named ``<name>.parquet`` under a data directory. The
reader always applies the declared schema so a query's projection and filters reach the
Parquet scan (``ReadSchema`` / ``PushedFilters`` in ``explain``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from portolan.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    Tables without a declared schema are read with the schema stored in the files.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def load_many(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables at once, in the order given."""
    return [load(spark, data_dir, n) for n in names]
