"""Helpers shared by the report modules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a catalog table may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 100_000


def broadcast_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint for a lookup table only when it is proven small.

    The check reads at most ``max_rows + 1`` rows. A table over the bound is returned
    unhinted, leaving the choice to the planner and adaptive execution, which switch to a
    broadcast only once they measure the side as small at run time.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal ``df`` by ``keys`` over all of ``spark.sql.shuffle.partitions``.

    Adaptive execution merges the partitions of other exchanges until each holds its advisory size.
    A task that sorts or groups such a partition several times needs many times that size in memory;
    dealt out here, rows stay in small partitions, and later steps on the same keys reuse them.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
