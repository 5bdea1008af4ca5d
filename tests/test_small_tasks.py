"""Tasks stay small on large tables: rows are dealt over all partitions, and no step runs twice."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from portolan.plans import ingest, installments, profile
from portolan.sources.schemas import INSTALLMENT_PLAN, PAYMENTS

PARTITIONS = 8  # spark.sql.shuffle.partitions of the test session


def book(spark, contracts: int = 40):
    """Contracts of three installments of 100, each paid in the first two months."""
    day = dt.date(2020, 1, 15)
    plan = {"merchant_id": 1, "client_id": 1, "phone_id": 1, "color_id": 1, "date_purch": day, "qu_inst": 3, "inst": 100}
    plans = spark.createDataFrame([tuple((plan | {"contract_number": c})[f] for f in INSTALLMENT_PLAN.fieldNames()) for c in range(contracts)], INSTALLMENT_PLAN)
    paid = [{"payment_id": 2 * c + k, "merchant_id": 1, "contract_number": c, "date_payment": dt.date(2020, 1 + k, 20), "payment": 100 + 100 * k,
             "channel": "cash", "received_at": dt.datetime(2020, 1 + k, 21)} for c in range(contracts) for k in range(2)]
    return plans, spark.createDataFrame([tuple(p[f] for f in PAYMENTS.fieldNames()) for p in paid], PAYMENTS)


@pytest.fixture
def no_broadcasts(spark):
    """Joins as on large tables, which are never sent to every task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_early_payoff_deals_contracts_over_all_partitions(spark, no_broadcasts):
    found = installments.early_payoff(*book(spark))
    assert found.rdd.getNumPartitions() == PARTITIONS
    assert found.where("months_early = 1").count() == found.count() == 40


def test_allocation_deals_installments_over_all_partitions(spark, no_broadcasts):
    found = installments.installment_allocation(*book(spark))
    assert found.rdd.getNumPartitions() == PARTITIONS
    assert found.groupBy("k").agg(F.count("paid_date"), F.max("paid_date")).orderBy("k").collect() == [
        (0, 40, dt.date(2020, 1, 20)), (1, 40, dt.date(2020, 2, 20)), (2, 40, dt.date(2020, 2, 20))]


def test_month_end_book_deals_contracts_over_all_partitions(spark, no_broadcasts):
    found = installments.month_end_book(*book(spark), dt.date(2020, 1, 31), dt.date(2020, 3, 31))
    assert found.rdd.getNumPartitions() == PARTITIONS
    assert found.where("debt = 0").count() == found.count() == 120


def test_payment_months_deals_contracts_over_all_partitions(spark, no_broadcasts):
    found = installments.contract_payment_months(*book(spark))
    assert found.rdd.getNumPartitions() == PARTITIONS
    assert sorted(r.paid for r in found.collect()) == [100] * 40 + [200] * 40


def test_profile_deals_rows_before_values_are_counted(spark, capsys):
    found = profile.profile_columns(spark.range(1000).select((F.col("id") % 10).alias("n")).coalesce(1), "numbers")
    found.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert found.select("rows", "distinct_values", "largest_count").collect() == [(1000, 10, 100)]


def test_ingest_checks_each_payment_once(spark, tmp_path):
    plans, payments = book(spark)
    read = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def amount(value):
        read.add(1)
        return value

    payments = payments.withColumn("payment", amount("payment")).select(*PAYMENTS.fieldNames())
    stored = ingest.ingest_payments(spark, payments, plans.where("contract_number < 30"), str(tmp_path / "payments"))
    assert stored.count() == 60 and read.value == 80
    assert spark.read.parquet(str(tmp_path / "payments/quarantine/*")).count() == 20
