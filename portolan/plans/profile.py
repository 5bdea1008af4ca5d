"""Column profiles of raw tables: what is missing, how values repeat, and their range."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.plans.common import spread
from portolan.sources import load
from portolan.sources.schemas import SCHEMAS


def profile_columns(df: DataFrame, name: str) -> DataFrame:
    """One row per column of ``df``, which holds plain values (no arrays or structs).

    Values are turned into text and counted once per column in a single pass; ranges are taken from
    the different values, read back in the column's own type. A task keeps the different values of its
    rows in memory, so the rows are dealt out first: parts of a file can hold many millions.
    """
    kinds = dict(df.dtypes)
    # Adding 0.0 makes a negative zero an ordinary one.
    text = [(F.col(c) + F.lit(0.0).cast(t) if t in ("double", "float") else F.col(c)).cast("string").alias(c) for c, t in kinds.items()]
    values = spread(df.select(*text), *kinds).unpivot([], list(kinds), "column_name", "value").groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))

    def of_kind(kind: str):
        return F.col("column_name").isin([c for c, t in kinds.items() if t == kind])

    def extreme(pick) -> list:
        return [pick(F.when(of_kind(t), F.col("value").try_cast(t))).cast("string") for t in sorted(set(kinds.values()))]

    blank = of_kind("string") & F.col("value").rlike(r"(?U)^\s*$")
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.sum(F.when(blank, F.col("n"))).alias("blanks"),
        F.count("value").alias("distinct_values"),
        F.max(F.when(F.col("value").isNotNull(), F.col("n"))).alias("largest_count"),
        F.coalesce(*extreme(F.min)).alias("lowest"), F.coalesce(*extreme(F.max)).alias("highest"))
    # A table without rows has columns all the same.
    columns = df.sparkSession.createDataFrame([(name, c) for c in kinds], "table_name string, column_name string")
    return columns.join(found, "column_name", "left").fillna(0).select("table_name", *found.columns)


def table_profile_job(spark: SparkSession, data_dir: str, tables: Sequence[str] = tuple(SCHEMAS)) -> DataFrame:
    """Profile every column of the raw ``tables`` before they are cleaned."""
    return reduce(DataFrame.union, [profile_columns(load(spark, data_dir, t), t) for t in tables])
