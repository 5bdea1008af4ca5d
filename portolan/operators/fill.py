"""Filling missing values from peer rows of the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FILL = "__fill"


def fill_from_peers(df: DataFrame, key: str, id_col: str, col: str) -> DataFrame:
    """Fill NULL ``col`` from the row of the same ``key`` with the lowest ``id_col`` among
    those that have a value. Rows keep their count; a NULL key never fills.

    Plan: one keyed aggregate (partial aggregation before the shuffle, so a hot key costs
    one row per map task) gives the fill value per key; only the rows that need filling
    are joined to it. Rows that already have a value never move.
    """
    k, c = F.col(key), F.col(col)
    fills = (
        df.filter(k.isNotNull() & c.isNotNull())
        .groupBy(key)
        .agg(F.min_by(c, F.col(id_col)).alias(_FILL))
    )
    needs = k.isNotNull() & c.isNull()
    filled = (
        df.filter(needs)
        .join(fills, on=key, how="left")
        .withColumn(col, F.col(_FILL))
        .drop(_FILL)
        .select(*df.columns)
    )
    return df.filter(~needs).unionByName(filled)


def fill_from_peers_window(df: DataFrame, key: str, id_col: str, col: str) -> DataFrame:
    """Same result as :func:`fill_from_peers` with one window over the key. Use it when
    the next step partitions by the same key anyway, so both share one shuffle."""
    from pyspark.sql import Window

    w = Window.partitionBy(key)
    fill = F.min_by(F.col(col), F.when(F.col(col).isNotNull(), F.col(id_col))).over(w)
    return df.withColumn(col, F.when(F.col(key).isNotNull(), F.coalesce(F.col(col), fill)).otherwise(F.col(col)))
