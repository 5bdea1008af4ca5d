"""Roll-forward of the loan book: how each merchant's balance moves from month to month.

Payments are booked in the month they arrive, so a month that has ended keeps its figures. The months
are stored; each run takes the ended ones as they are and adds what came since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.functions import month_start
from portolan.plans.installments import KEY, read_payments, read_plans
from portolan.sources import run_dir
from portolan.sources.versioned import commit, read_latest

FLOWS = ["financed", "collected", "reversed", "prior_period"]
MONTHS = T.StructType([
    T.StructField("merchant_id", T.IntegerType()), T.StructField("month", T.DateType()),
    *[T.StructField(c, T.LongType()) for c in ("opening", *FLOWS, "closing")],
])


def bookings(plans: DataFrame, payments: DataFrame) -> DataFrame:
    """Amounts booked per merchant and month: contracts when bought, payments when received."""
    bought = plans.select("merchant_id", month_start("date_purch").alias("month"),
                          (F.col("qu_inst").cast("long") * F.col("inst")).alias("financed"))
    amount = F.col("payment").cast("long")
    # Summed per contract before the join, so a busy contract is one row a month there.
    received = payments.where("payment IS NOT NULL").groupBy(*KEY, month_start("received_at").alias("month")).agg(
        F.sum(F.greatest(amount, F.lit(0))).alias("collected"),
        F.sum(F.greatest(-amount, F.lit(0))).alias("reversed"),
        F.sum(F.when(month_start("date_payment") < month_start("received_at"), amount)).alias("prior_period"))
    received = received.join(plans.select(*KEY), KEY, "left_semi").drop("contract_number")
    return total(bought.unionByName(received, allowMissingColumns=True))


def total(booked: DataFrame) -> DataFrame:
    """One row per merchant and month with the sums of all amounts, 0 where nothing is booked."""
    return booked.groupBy("merchant_id", "month").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in FLOWS])


def roll_forward(booked: DataFrame) -> DataFrame:
    """Opening and closing balances of every month from a merchant's first to its last booking.

    Windows hold one row per month of a merchant.
    """
    span = booked.groupBy("merchant_id").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    grid = span.select("merchant_id", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    months = grid.join(booked, ["merchant_id", "month"], "left").fillna(0, FLOWS)
    change = F.col("financed") - F.col("collected") + F.col("reversed")
    closing = F.sum(change).over(Window.partitionBy("merchant_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    return months.withColumn("closing", closing).withColumn("opening", F.col("closing") - change).select(*MONTHS.fieldNames())


def keep_ended_months(booked: DataFrame, stored: DataFrame) -> DataFrame:
    """``booked`` with the ended months of an earlier run as they are in ``stored``.

    The latest month stored for any merchant was still open then. Amounts that have turned up since
    for earlier months are booked in that one, so the balances still add up.
    """
    still_open = stored.agg(F.max("month")).first()[0]
    if still_open is None:
        return booked
    ended = stored.where(F.col("month") < F.lit(still_open)).select("merchant_id", "month", *FLOWS)
    known = ended.select("merchant_id", "month", *[(-F.col(c)).alias(c) for c in FLOWS])
    moved = total(booked.union(known).withColumn("month", F.greatest("month", F.lit(still_open))))
    # Merchants without anything new get no row for the open month.
    own = booked.where(F.col("month") == F.lit(still_open)).select("merchant_id", F.lit(True).alias("booked"))
    moved = moved.join(own, "merchant_id", "left").where(
        (F.col("month") > F.lit(still_open)) | F.col("booked") | (F.greatest(*[F.abs(c) for c in FLOWS]) > 0)).drop("booked")
    return ended.union(moved)


def loan_book_rollforward(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Monthly roll-forward per merchant, stored under ``root``. Called again with the same folder,
    it leaves ended months as they were stored; without one, it starts a new table."""
    root = root or run_dir(spark, "loan_book_rollforward")
    booked = bookings(read_plans(spark, data_dir), read_payments(spark, data_dir))
    stored = read_latest(spark, root, MONTHS)
    if stored is not None:
        booked = keep_ended_months(booked, stored)
    return commit(roll_forward(booked), root)


ROLLFORWARD_SQL = """
WITH plans AS (SELECT DISTINCT * FROM installment_plan),
pays AS (SELECT * FROM payments SEMI JOIN plans USING (merchant_id, contract_number) WHERE payment IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1),
b AS (SELECT merchant_id, date_trunc('month', date_purch) AS month, CAST(qu_inst AS BIGINT) * inst AS financed,
        0 AS collected, 0 AS reversed, 0 AS prior_period FROM plans
      UNION ALL SELECT merchant_id, date_trunc('month', received_at), 0, greatest(payment, 0), greatest(-payment, 0),
        CASE WHEN date_trunc('month', date_payment) < date_trunc('month', received_at) THEN payment ELSE 0 END FROM pays),
g AS (SELECT merchant_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM b GROUP BY merchant_id),
m AS (SELECT merchant_id, month, coalesce(sum(financed), 0) AS financed, coalesce(sum(collected), 0) AS collected,
        coalesce(sum(reversed), 0) AS reversed, coalesce(sum(prior_period), 0) AS prior_period
      FROM g LEFT JOIN b USING (merchant_id, month) GROUP BY ALL),
c AS (SELECT *, sum(financed - collected + reversed) OVER (PARTITION BY merchant_id ORDER BY month) AS closing FROM m)
SELECT merchant_id, CAST(month AS DATE) AS month, CAST(closing - financed + collected - reversed AS BIGINT) AS opening,
  CAST(financed AS BIGINT) AS financed, CAST(collected AS BIGINT) AS collected, CAST(reversed AS BIGINT) AS reversed,
  CAST(prior_period AS BIGINT) AS prior_period, CAST(closing AS BIGINT) AS closing FROM c"""
