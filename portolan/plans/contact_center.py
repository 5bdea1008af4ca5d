"""Lookup table for contact-center agents: everything about a contract in one stored row.

The table is rebuilt once a night and read all day, one contract at a time. It is divided into
buckets by contract number, so a lookup opens one bucket however large the loan book is.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.functions import as_date_literal, month_diff
from portolan.plans.installments import DEFAULT_AS_OF, KEY, contract_terms, read_payments, read_plans
from portolan.sources import load, publish_table

TABLE = "contact_center_contracts"


def contract_overview(plans: DataFrame, payments: DataFrame, buyers: DataFrame, phones: DataFrame,
                      as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per contract: buyer, phone, amounts at ``as_of``, the first installment after it, and
    all payments, oldest first.

    Contracts without payments have paid 0 and an empty list; names without a match are NULL.
    """
    paid = payments.groupBy(*KEY).agg(
        F.sum("payment").alias("paid"),
        F.sort_array(F.collect_list(F.struct("date_payment", "payment_id", "payment"))).alias("payments"),
    )
    book = contract_terms(plans, as_of).join(paid, KEY, "left")
    book = book.join(buyers.select("client_id", "client_name", "phone_number"), "client_id", "left")
    book = book.join(phones.select("phone_id", "phone_name"), "phone_id", "left")

    day, total_paid = as_date_literal(as_of), F.coalesce("paid", F.lit(0))
    # The installment of the report month if it is still to come, else the next one.
    same_month = F.greatest(month_diff("date_purch", day), F.lit(0))
    number = same_month + F.when(F.add_months("date_purch", same_month) > day, 0).otherwise(1)
    pairs = F.transform("payments", lambda p: F.struct(p.date_payment.alias("date_payment"), p.payment.alias("payment")))
    return book.select(
        *KEY, "client_name", "phone_number", "phone_name",
        total_paid.alias("paid"),
        (F.col("total") - total_paid).alias("balance"),
        F.greatest(F.col("due_amount") - total_paid, F.lit(0)).alias("debt"),
        F.when(number < F.col("qu_inst"), F.add_months("date_purch", number)).alias("next_installment_date"),
        F.coalesce(pairs, F.array().cast("array<struct<date_payment:date,payment:int>>")).alias("payments"),
    )


def refresh_lookup(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF, table: str = TABLE,
                   buckets: int = 64) -> DataFrame:
    """Rebuild the stored table ``table`` from the current contracts and payments."""
    overview = contract_overview(
        read_plans(spark, data_dir), read_payments(spark, data_dir), load(spark, data_dir, "buyers"),
        load(spark, data_dir, "phones"), as_of)
    return publish_table(overview, table, "contract_number", buckets)


def find_contract(spark: SparkSession, merchant_id: int, contract_number: int, table: str = TABLE) -> DataFrame:
    """The stored row of one contract."""
    return spark.table(table).where((F.col("contract_number") == contract_number) & (F.col("merchant_id") == merchant_id))


def contact_center_lookup(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF,
                          merchant_id: int | None = None, contract_number: int | None = None,
                          table: str = TABLE) -> DataFrame:
    """Rebuild the lookup table and answer from it: one contract, or all."""
    stored = refresh_lookup(spark, data_dir, as_of, table)
    if merchant_id is None or contract_number is None:
        return stored
    return find_contract(spark, merchant_id, contract_number, table)


CONTRACT_OVERVIEW_SQL = """
WITH plans AS (SELECT DISTINCT * FROM installment_plan),
pays AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1),
p AS (SELECT merchant_id, contract_number, SUM(payment) AS paid,
        list({'date_payment': date_payment, 'payment': payment} ORDER BY date_payment, payment_id) AS payments
      FROM pays GROUP BY ALL),
t AS (SELECT *, 12 * (2020 - year(date_purch)) + 4 - month(date_purch) AS elapsed FROM plans)
SELECT t.merchant_id, t.contract_number, b.client_name, b.phone_number, ph.phone_name,
  CAST(coalesce(p.paid, 0) AS BIGINT) AS paid,
  CAST(CAST(t.qu_inst AS BIGINT) * t.inst - coalesce(p.paid, 0) AS BIGINT) AS balance,
  CAST(greatest(CAST(least(t.elapsed + 1, t.qu_inst) AS BIGINT) * t.inst - coalesce(p.paid, 0), 0) AS BIGINT) AS debt,
  (SELECT min(CAST(t.date_purch + to_months(CAST(k AS INTEGER)) AS DATE)) FROM range(0, 200) r(k)
   WHERE k < t.qu_inst AND CAST(t.date_purch + to_months(CAST(k AS INTEGER)) AS DATE) > DATE '2020-04-30') AS next_installment_date,
  coalesce([(x.date_payment, x.payment) FOR x IN p.payments], []) AS payments
FROM t LEFT JOIN p USING (merchant_id, contract_number)
LEFT JOIN buyers b ON b.client_id = t.client_id LEFT JOIN phones ph ON ph.phone_id = t.phone_id
"""
