"""Choosing one row per key: latest version, lowest id, distinct facts.

All of these use ``row_number() ... = 1`` or a keyed aggregate, which Spark plans with a
partial step before the shuffle (window group limit or partial aggregation). A key that
holds a large share of all rows, such as a run of re-delivered copies, is collapsed on
the map side, so no single task receives the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group under ``order``. NULL keys form a group of their own
    (NULL equals NULL), as in ``GROUP BY``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)


def latest_per_key(
    df: DataFrame, keys: Sequence[str] = ("location", "date"), version: str = "loaded_at"
) -> DataFrame:
    """Current rows: per key, the row with the latest ``version``. Rows tied on the version
    are identical copies, so keeping any one of them is exact."""
    return first_per_key(df, keys, [F.col(version).desc()])


def lowest_id_per_key(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Per key (NULLs equal), the row with the lowest ``id_col``."""
    return first_per_key(df, keys, [F.col(id_col).asc()])


def distinct_plans(plans: DataFrame) -> DataFrame:
    """Installment plans with exact repeated rows counted once."""
    return plans.distinct()


def unique_payments(payments: DataFrame) -> DataFrame:
    """Payments counted once per ``payment_id`` (re-delivered rows are exact copies)."""
    return payments.dropDuplicates(["payment_id"])


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove the rows where ``predicate`` is true; a NULL predicate keeps the row (as a
    ``DELETE ... WHERE`` does)."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))
