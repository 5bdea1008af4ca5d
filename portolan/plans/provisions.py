"""Loan-book corrections for the accounts: expected losses, payments taken back, and payments booked to
contracts that do not exist."""

from __future__ import annotations

import calendar
import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.plans import installments as book
from portolan.sources import load


def loss_provision(plans: DataFrame, payments: DataFrame, as_of: _dt.date = book.DEFAULT_AS_OF) -> DataFrame:
    """Provision per merchant and arrears bucket at the month end ``as_of``.

    A bucket's loss rate is the share of its balance a year earlier that is overdue now. It is
    common to all merchants, and NULL for a bucket that was empty then.
    """
    start = _dt.date(as_of.year - 1, as_of.month, calendar.monthrange(as_of.year - 1, as_of.month)[1])
    ends = book.month_end_book(plans, payments, start, as_of).where(F.col("month_end").isin(start, as_of))
    outstanding = F.greatest(F.col("qu_inst").cast("long") * F.col("inst") - F.col("paid_e"), F.lit(0))
    bucket = book.arrears_bucket(F.col("missed"))

    def at(day: _dt.date, value):
        return F.max(F.when(F.col("month_end") == F.lit(day), value))

    contracts = ends.groupBy(*book.KEY).agg(
        at(start, outstanding).alias("earlier"), at(start, bucket).alias("earlier_bucket"),
        at(as_of, outstanding).alias("outstanding"), at(as_of, bucket).alias("bucket"), at(as_of, F.col("debt")).alias("debt"),
    )
    rates = contracts.where("earlier > 0").groupBy(F.col("earlier_bucket").alias("bucket")).agg(
        (F.sum(F.least("earlier", "debt")) / F.sum("earlier")).alias("loss_rate"))
    balances = contracts.where("outstanding > 0").groupBy("merchant_id", "bucket").agg(
        F.count(F.lit(1)).alias("contracts"), F.sum("outstanding").alias("outstanding"))
    return balances.join(rates, "bucket", "left").select(
        "merchant_id", "bucket", "contracts", "outstanding", "loss_rate",
        (F.col("outstanding") * F.col("loss_rate")).alias("provision"))


def match_reversals(payments: DataFrame) -> DataFrame:
    """Each reversal with the payment it takes back: the latest one of the same contract and amount
    that no earlier reversal took.

    Payments and reversals of one contract and amount nest like brackets, so a reversal belongs to
    the last payment at its own depth, which two running windows find. Only contracts and amounts
    with a reversal are sorted.
    """
    keys = ["merchant_id", "contract_number", "size"]
    booked = payments.where("payment != 0").withColumns({
        "size": F.abs(F.col("payment").cast("long")), "step": F.when(F.col("payment") < 0, -1).otherwise(1)})
    booked = booked.join(booked.where("step < 0").select(*keys).distinct(), keys, "left_semi")
    order = ["date_payment", F.col("step").desc(), "payment_id"]
    events = Window.partitionBy(*keys).orderBy(*order)
    booked = booked.withColumn("sum", F.sum("step").over(events.rowsBetween(Window.unboundedPreceding, 0)))
    # Reversals that find nothing to take back lower the ground for all that follows.
    ground = F.least(F.coalesce(F.min("sum").over(events.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)), F.lit(0))
    booked = booked.withColumn("depth", F.col("sum") - ground + F.when(F.col("step") < 0, 1).otherwise(0))
    before = F.lag(F.struct("payment_id", "date_payment")).over(Window.partitionBy(*keys, "depth").orderBy(*order))
    return booked.withColumn("original", F.when(F.col("depth") > 0, before)).where("step < 0").select(
        F.col("payment_id").alias("reversal_id"), "merchant_id", "contract_number",
        F.col("date_payment").alias("reversal_date"), F.col("payment").alias("amount"),
        F.col("original.payment_id").alias("original_id"), F.col("original.date_payment").alias("original_date"),
        F.datediff("date_payment", "original.date_payment").alias("days_between"))


def match_orphans(plans: DataFrame, payments: DataFrame, days: int = 7) -> DataFrame:
    """Each payment without a contract, with the contract it was probably meant for.

    A contract fits if the same merchant expects an installment of that amount at most ``days`` days
    away, and the contract has no payment of its own in that month. It is proposed if no other fits.

    Installments of a contract lie four weeks apart or more, so those near a payment belong to
    different contracts. They are counted per merchant, amount and day first: a payment then
    meets ``2 * days + 1`` rows at most, however many contracts share its amount.
    """
    orphans = payments.join(plans, book.KEY, "left_anti")
    terms = ["merchant_id", "payment"]
    asked = orphans.where("payment >= 0").select(*terms, "date_payment").distinct()
    near = asked.withColumn("due_date", F.explode(F.sequence(F.date_sub("date_payment", days), F.date_add("date_payment", days))))
    due = plans.where("qu_inst > 0").select(*book.KEY, F.col("inst").alias("payment"), "date_purch", F.explode(F.sequence(F.lit(0), F.col("qu_inst") - 1)).alias("k"))
    due = due.withColumn("due_date", F.add_months("date_purch", F.col("k"))).withColumn("month", F.trunc("due_date", "month"))
    due = due.join(near.select(*terms, "due_date").distinct(), [*terms, "due_date"], "left_semi")
    paid = payments.select(*book.KEY, F.trunc("date_payment", "month").alias("month")).distinct()
    free = due.join(paid, [*book.KEY, "month"], "left_anti").groupBy(*terms, "due_date").agg(
        F.count(F.lit(1)).alias("n"), F.min("contract_number").alias("contract"))
    fits = near.join(free, [*terms, "due_date"]).groupBy(*terms, "date_payment").agg(
        F.sum("n").alias("candidates"), F.min("contract").alias("contract"), F.min("due_date").alias("due_date"))
    only = F.col("candidates") == 1
    return orphans.join(fits, [*terms, "date_payment"], "left").select(
        "payment_id", "merchant_id", "date_payment", "payment", F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(only, F.col("contract")).alias("proposed_contract"), F.when(only, F.col("due_date")).alias("due_date"))


def loan_loss_provision_report(spark: SparkSession, data_dir: str, as_of: _dt.date = book.DEFAULT_AS_OF) -> DataFrame:
    """Expected losses per merchant and arrears bucket."""
    return loss_provision(book.read_plans(spark, data_dir), load(spark, data_dir, "payments").transform(book.unique_payments), as_of)


def loan_reversal_matching_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment reversal with the payment it takes back."""
    return match_reversals(book.read_payments(spark, data_dir))


def loan_orphan_matching_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment booked to a contract that does not exist, with the contract it probably belongs to."""
    return match_orphans(book.read_plans(spark, data_dir), book.read_payments(spark, data_dir))


ORPHAN_MATCHING_SQL = """
WITH plans AS (SELECT DISTINCT * FROM installment_plan),
pays AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1),
due AS (SELECT merchant_id, contract_number, inst, CAST(date_purch + to_months(CAST(k AS INTEGER)) AS DATE) AS due_date
        FROM plans, range(0, 200) t(k) WHERE k < qu_inst),
free AS (SELECT * FROM due d WHERE NOT EXISTS (SELECT 1 FROM pays y WHERE y.merchant_id = d.merchant_id
  AND y.contract_number = d.contract_number AND date_trunc('month', y.date_payment) = date_trunc('month', d.due_date))),
c AS (SELECT o.payment_id, o.merchant_id, o.date_payment, o.payment, count(DISTINCT f.contract_number) AS candidates,
        min(f.contract_number) AS contract, min(f.due_date) AS due_date
      FROM (SELECT * FROM pays ANTI JOIN plans USING (merchant_id, contract_number)) o
      LEFT JOIN free f ON f.merchant_id = o.merchant_id AND f.inst = o.payment AND abs(f.due_date - o.date_payment) <= 7 GROUP BY ALL)
SELECT payment_id, merchant_id, date_payment, payment, candidates, CASE WHEN candidates = 1 THEN contract END AS proposed_contract,
  CASE WHEN candidates = 1 THEN due_date END AS due_date FROM c"""

LOSS_PROVISION_SQL = """
WITH plans AS (SELECT DISTINCT * FROM installment_plan),
pays AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1),
ends AS (SELECT DATE '2019-04-30' AS e UNION ALL SELECT DATE '2020-04-30'),
sums AS (
  SELECT p.merchant_id, p.contract_number, e, p.qu_inst * p.inst AS total, p.inst,
    least(date_diff('month', p.date_purch, e) + 1, p.qu_inst) AS due_count, coalesce(SUM(y.payment), 0) AS paid,
    COUNT(DISTINCT CASE WHEN date_trunc('month', y.date_payment) <= date_trunc('month', p.date_purch + to_months(p.qu_inst - 1))
                        THEN date_trunc('month', y.date_payment) END) AS months
  FROM plans p JOIN ends ON p.date_purch <= e
  LEFT JOIN pays y ON y.merchant_id = p.merchant_id AND y.contract_number = p.contract_number AND y.date_payment <= e
  GROUP BY ALL),
bk AS (
  SELECT merchant_id, contract_number, e, greatest(total - paid, 0) AS outstanding, greatest(due_count * inst - paid, 0) AS debt,
    CASE WHEN due_count - months >= 4 THEN '4+' ELSE CAST(greatest(due_count - months, 0) AS VARCHAR) END AS bucket FROM sums),
rates AS (
  SELECT a.bucket, SUM(least(a.outstanding, b.debt)) / SUM(a.outstanding) AS loss_rate
  FROM bk a JOIN bk b USING (merchant_id, contract_number)
  WHERE a.e = DATE '2019-04-30' AND b.e = DATE '2020-04-30' AND a.outstanding > 0 GROUP BY a.bucket)
SELECT merchant_id, bucket, COUNT(*) AS contracts, CAST(SUM(outstanding) AS BIGINT) AS outstanding, any_value(loss_rate) AS loss_rate,
  SUM(outstanding) * any_value(loss_rate) AS provision
FROM bk LEFT JOIN rates USING (bucket) WHERE e = DATE '2020-04-30' AND outstanding > 0 GROUP BY merchant_id, bucket
"""
