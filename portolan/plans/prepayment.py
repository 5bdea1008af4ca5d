"""Early payoffs: how many contracts will be paid in full ahead of schedule, and for how much.

Contracts of equal length form a cohort. Its payoff rate at each age in months is the share of
contracts paid off at that age among those that got there unpaid. An open contract's chance to be
paid off in a future month is that month's rate times the chances of having stayed open until then.

Contracts are counted by merchant, length and age first; only these few groups, whose number does
not depend on how many contracts there are, are spread over future months.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.functions import as_date_literal, month_diff, month_start
from portolan.operators import distinct_plans
from portolan.plans.installments import DEFAULT_AS_OF, KEY, read_payments
from portolan.sources import load, replace_table, run_dir


def payoff_ages(plans: DataFrame, payments: DataFrame, as_of: _dt.date) -> DataFrame:
    """Contracts bought by ``as_of`` with ``age`` then and ``payoff_age`` (NULL while open), both in
    calendar months since the purchase month.

    Running totals are kept within each month, then carried over months, so no window holds more of a
    contract than one month's payments.
    """
    day = as_date_literal(as_of)
    plans = plans.where(F.col("date_purch") <= day).withColumn("age", month_diff("date_purch", day))
    paid = payments.where((F.col("date_payment") <= day) & F.col("payment").isNotNull()).withColumn("_month", month_start("date_payment"))
    in_month = Window.partitionBy(*KEY, "_month").orderBy("date_payment", "payment_id").rowsBetween(Window.unboundedPreceding, 0)
    months = paid.withColumn("_running", F.sum("payment").over(in_month)).groupBy(*KEY, "_month").agg(
        F.sum("payment").alias("_sum"), F.max("_running").alias("_most"))
    before = Window.partitionBy(*KEY).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.sum("_sum").over(before), F.lit(0)) + F.col("_most")
    months = months.select(*KEY, "_month", reached.alias("_reached"))
    enough = F.col("_reached") >= F.col("qu_inst").cast("long") * F.col("inst")
    return plans.join(months, KEY, "left").groupBy(*plans.columns).agg(
        F.min(F.when(enough, F.col("_month"))).alias("_payoff")
    ).withColumn("payoff_age", month_diff("date_purch", "_payoff")).drop("_payoff")


def payoff_rates(contracts: DataFrame) -> DataFrame:
    """Per contract length ``qu_inst`` its payoff rates: a map from age to rate, without zeros."""
    ages = contracts.groupBy("qu_inst", F.coalesce("payoff_age", "age").alias("at")).agg(
        F.count("*").alias("_left"), F.count("payoff_age").alias("_paid"))
    # Everyone who left at this age or later got to this age.
    reached = F.sum("_left").over(Window.partitionBy("qu_inst").orderBy(F.desc("at")))
    ages = ages.withColumn("rate", F.col("_paid") / reached).where("_paid > 0")
    return ages.groupBy("qu_inst").agg(F.map_from_entries(F.collect_list(F.struct("at", "rate"))).alias("rates"))


def prepayment_forecast(plans: DataFrame, payments: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Expected early payoffs per merchant and month after ``as_of``, a month end: open contracts that
    could still be paid off early then, how many will be, and their installments not yet due."""
    contracts = payoff_ages(plans, payments, as_of)
    still_open = contracts.where("payoff_age IS NULL").groupBy("merchant_id", "qu_inst", "age").agg(
        F.count("*").alias("n"), F.sum("inst").alias("inst"))
    groups = still_open.where(F.col("age") + 1 <= F.col("qu_inst") - 2).join(payoff_rates(contracts), "qu_inst", "left")
    rate = lambda age: F.coalesce(F.try_element_at("rates", age), F.lit(0.0))
    months = groups.select("*", F.explode(F.sequence(F.col("age") + 1, F.col("qu_inst") - 2)).alias("then"))
    earlier = F.when(F.col("then") > F.col("age") + 1, F.sequence(F.col("age") + 1, F.col("then") - 1)).otherwise(F.array().cast("array<int>"))
    months = months.withColumn("chance", rate(F.col("then")) * F.aggregate(earlier, F.lit(1.0), lambda stayed, age: stayed * (1 - rate(age))))
    month = F.add_months(F.trunc(as_date_literal(as_of), "month"), F.col("then") - F.col("age"))
    return months.groupBy("merchant_id", month.alias("month")).agg(
        F.sum("n").alias("open_contracts"),
        F.sum(F.col("n") * F.col("chance")).alias("expected_payoffs"),
        F.sum(F.col("chance") * (F.col("qu_inst") - 1 - F.col("then")) * F.col("inst")).alias("expected_amount"))


def backtest(plans: DataFrame, payments: DataFrame, as_of: _dt.date, months: int = 6) -> DataFrame:
    """The forecast made ``months`` before ``as_of`` against what happened: per merchant and month the
    ``expected`` and ``actual`` early payoffs, and the merchant's ``average`` per month until then."""
    past = (_dt.date(as_of.year, as_of.month, 1) - _dt.timedelta(days=1))
    for _ in range(months - 1):
        past = past.replace(day=1) - _dt.timedelta(days=1)
    known = payoff_ages(plans, payments, as_of).where(F.col("payoff_age") <= F.col("qu_inst") - 2)
    known = known.withColumn("month", F.add_months(F.trunc("date_purch", "month"), F.col("payoff_age")))
    after = known.where((F.col("month") > as_date_literal(past)) & (F.col("date_purch") <= as_date_literal(past)))
    actual = after.groupBy("merchant_id", "month").agg(F.count("*").alias("actual"))
    first = plans.where(F.col("date_purch") <= as_date_literal(past)).groupBy("merchant_id").agg(F.min("date_purch").alias("first"))
    average = first.join(known.where(F.col("month") <= as_date_literal(past)).groupBy("merchant_id").agg(F.count("*").alias("n")), "merchant_id", "left").select(
        "merchant_id", (F.coalesce("n", F.lit(0)) / (month_diff("first", as_date_literal(past)) + 1)).alias("average"))
    forecast = prepayment_forecast(plans, payments, past).where(F.col("month") <= as_date_literal(as_of))
    return forecast.join(actual, ["merchant_id", "month"], "left").join(average, "merchant_id").select(
        "merchant_id", "month", F.col("expected_payoffs").alias("expected"), F.coalesce("actual", F.lit(0)).alias("actual"), "average")


def loan_prepayment_forecast(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Expected early payoffs per merchant and month. The backtest of the last half year is stored
    beside the run's other tables, for whoever plans with the forecast."""
    plans, payments = distinct_plans(load(spark, data_dir, "installment_plan")), read_payments(spark, data_dir)
    replace_table(backtest(plans, payments, as_of), run_dir(spark, "prepayment_backtest"))
    return prepayment_forecast(plans, payments, as_of)


PREPAYMENT_FORECAST_SQL = """
WITH plans AS (SELECT DISTINCT * FROM installment_plan WHERE date_purch <= DATE '2020-04-30'),
pays AS (SELECT * FROM payments WHERE payment IS NOT NULL AND date_payment <= DATE '2020-04-30'
         QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1),
r AS (SELECT merchant_id, contract_number, date_payment, sum(payment) OVER (
        PARTITION BY merchant_id, contract_number ORDER BY date_payment, payment_id ROWS UNBOUNDED PRECEDING) AS running FROM pays),
o AS (SELECT p.merchant_id, p.contract_number, p.qu_inst AS n, p.inst,
        12 * (2020 - year(p.date_purch)) + 4 - month(p.date_purch) AS age,
        (SELECT min(12 * (year(r.date_payment) - year(p.date_purch)) + month(r.date_payment) - month(p.date_purch)) FROM r
         WHERE r.merchant_id = p.merchant_id AND r.contract_number = p.contract_number
           AND r.running >= CAST(p.qu_inst AS BIGINT) * p.inst) AS payoff FROM plans p),
g AS (SELECT n, a, count(*) FILTER (payoff = a) / count(*) AS rate FROM o, range(0, 200) t(a)
      WHERE age >= a AND (payoff IS NULL OR payoff >= a) GROUP BY n, a),
f AS (SELECT o.*, CAST(t.a AS INTEGER) AS a, coalesce(g.rate, 0) AS rate FROM o JOIN range(0, 200) t(a) ON t.a > o.age AND t.a <= o.n - 2
      LEFT JOIN g ON g.n = o.n AND g.a = t.a WHERE payoff IS NULL),
s AS (SELECT *, rate * coalesce(product(1 - rate) OVER (
        PARTITION BY merchant_id, contract_number ORDER BY a ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS chance FROM f)
SELECT merchant_id, CAST(DATE '2020-04-01' + to_months(a - CAST(age AS INTEGER)) AS DATE) AS month, count(*) AS open_contracts,
  sum(chance) AS expected_payoffs, sum(chance * (n - 1 - a) * inst) AS expected_amount FROM s GROUP BY ALL
"""
