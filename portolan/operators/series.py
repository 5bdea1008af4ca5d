"""Per-entity series operators: increments of cumulative counters, previous values,
gaps between report days, trailing windows and an isotonic (non-decreasing) fit.

Each works over a window partitioned by the entity (a location). Rows per entity are
bounded by the calendar (one current row per location and day), so a partition stays
small however many locations the data holds; the work spreads across locations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _before(entity: Sequence[str], order: str) -> Window:
    return (
        Window.partitionBy(*entity)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def previous_reported(value: str, entity: Sequence[str], order: str) -> Column:
    """Closest earlier non-NULL ``value`` of the same entity in ``order``."""
    return F.last(F.col(value), ignorenulls=True).over(_before(entity, order))


def increments(df: DataFrame, values: Sequence[str], entity: Sequence[str], order: str,
               names: Sequence[str]) -> DataFrame:
    """Turn cumulative counters into increments in one window pass.

    For each counter, the increment on a reported day (non-NULL value) is the value minus
    the previous reported value of the entity, or the value itself on the first reported
    day; it is NULL on unreported days. Gaps are spanned and decreases stay negative.
    """
    out = df
    for v, name in zip(values, names):
        prev = previous_reported(v, entity, order)
        out = out.withColumn(name, F.col(v) - F.coalesce(prev, F.lit(0)))
    return out


def gap_runs(days: DataFrame, entity: str, day: str) -> DataFrame:
    """Maximal runs of calendar days with no row, between an entity's first and last day.

    ``days`` holds (entity, day) with ``day`` a date; repeats are allowed. Returns
    (entity, gap_start, gap_end, missing_days).
    """
    distinct_days = days.select(entity, day).distinct()
    w = Window.partitionBy(entity).orderBy(day)
    prev = F.lag(F.col(day)).over(w)
    return (
        distinct_days.withColumn("__prev", prev)
        .filter(F.datediff(F.col(day), F.col("__prev")) > 1)
        .select(
            F.col(entity),
            F.date_add(F.col("__prev"), 1).alias("gap_start"),
            F.date_sub(F.col(day), 1).alias("gap_end"),
            (F.datediff(F.col(day), F.col("__prev")) - 1).cast("int").alias("missing_days"),
        )
    )


def trailing_days(entity: Sequence[str], day_number: str, days: int) -> Window:
    """Frame of the entity's rows dated from ``days - 1`` days before through the row's
    day (``day_number`` is an integer day count, e.g. days since the epoch)."""
    return (
        Window.partitionBy(*entity)
        .orderBy(F.col(day_number))
        .rangeBetween(-(days - 1), 0)
    )


def isotonic_fit(df: DataFrame, entity: str, order: str, value: str, fitted: str) -> DataFrame:
    """Add ``fitted``: per entity, the non-decreasing series in ``order`` closest to
    ``value`` in least squares (unique). Rows must have non-NULL ``value``.

    Pool-adjacent-violators is sequential per entity, which no built-in expression
    states, so each entity's series goes through one Arrow batch with ``applyInPandas``.
    Series are bounded by the calendar (one row per day).
    """
    out_schema = T.StructType(df.schema.fields + [T.StructField(fitted, T.DoubleType(), True)])

    # Defined here so that it travels with the task: workers need no copy of this package.
    def non_decreasing(values):
        """Pool-adjacent-violators: the non-decreasing least-squares fit, equal weights."""
        import numpy as np

        means: list[float] = []
        sizes: list[int] = []
        for v in values:
            means.append(float(v))
            sizes.append(1)
            while len(means) > 1 and means[-2] > means[-1]:
                m2, s2 = means.pop(), sizes.pop()
                m1, s1 = means.pop(), sizes.pop()
                s = s1 + s2
                means.append((m1 * s1 + m2 * s2) / s)
                sizes.append(s)
        return np.repeat(np.array(means, dtype="float64"), sizes)

    def fit(pdf):
        pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
        pdf[fitted] = non_decreasing(pdf[value].to_numpy())
        return pdf

    return df.groupBy(entity).applyInPandas(fit, schema=out_schema)
